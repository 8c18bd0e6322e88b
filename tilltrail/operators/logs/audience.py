"""Active client counts, cohort retention and identity resolution. All functions take parsed hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import percentage
from tilltrail.functions.times import to_date, monday_of
from tilltrail.operators.graphs.components import connected_components
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint

ACTIVITY_WINDOW_DAYS = {"daily_clients": 1, "weekly_clients": 7, "monthly_clients": 28}


def active_clients(hits: DataFrame) -> DataFrame:
    """Return exact daily counts of new clients and of active clients per ``ACTIVITY_WINDOW_DAYS`` rolling window.

    A client is counted on its first active day in a window. Whether a day is the first depends only on the gap since
    the previous active day, so clients are pre-aggregated by day and gap, and only that small result is exploded
    across the windows.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    counts_by_gap = checkpoint(
        hits.select("ip", *aliased_columns(day=to_date("ts")))
        .distinct()
        .select(
            "day",
            *aliased_columns(
                pause="datediff(day, lag(day) OVER (PARTITION BY ip ORDER BY day))"
            ),
        )
        .groupBy("day", *aliased_columns(absence=f"least(pause, {max_window_days})"))
        .agg(*aliased_columns(clients="count(*)", newcomers="count_if(pause IS NULL)"))
    )
    window_aggs = {
        name: f"sum(if(age < {days} AND age + absence >= {days}, clients, 0))"
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    }
    daily_counts = (
        counts_by_gap.selectExpr(
            "*", f"explode(sequence(0, {max_window_days - 1})) AS age"
        )
        .groupBy(*aliased_columns(log_date="date_add(day, age)"))
        .agg(
            *aliased_columns(
                **window_aggs, new_clients="sum(if(age = 0, newcomers, 0))"
            )
        )
    )
    date_spine = counts_by_gap.selectExpr(
        "explode(sequence(min(unix_date(day)), max(unix_date(day)))) AS day_no"
    )
    return (
        date_spine.select(*aliased_columns(log_date="date_from_unix_date(day_no)"))
        .join(daily_counts, "log_date", "left")
        .fillna(0)
    )


def weekly_retention(hits: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of clients first seen in the same week."""
    cohort_activity = checkpoint(
        hits.select("ip", *aliased_columns(week=monday_of(to_date("ts"))))
        .distinct()
        .select(
            "week", *aliased_columns(cohort_week="min(week) OVER (PARTITION BY ip)")
        )
        .groupBy("cohort_week", "week")
        .agg(*aliased_columns(active_clients="count(*)"))
    )
    cohort_spine = (
        cohort_activity.filter("week = cohort_week")
        .selectExpr("cohort_week", "active_clients AS cohort_size")
        .withColumn("last_week", cohort_activity.select(F.max("week")).scalar())
        .selectExpr(
            "*",
            "explode(sequence(0, int(datediff(last_week, cohort_week) DIV 7))) AS week_offset",
        )
        .select("*", *aliased_columns(week="date_add(cohort_week, 7 * week_offset)"))
    )
    retention = aliased_columns(
        retention_pct=percentage("active_clients", "cohort_size")
    )
    weekly_counts = cohort_spine.join(
        cohort_activity, ["cohort_week", "week"], "left"
    ).fillna({"active_clients": 0})
    return weekly_counts.select(
        "cohort_week", "week_offset", "cohort_size", "active_clients", *retention
    )


def resolve_identity_groups(hits: DataFrame) -> DataFrame:
    """Group signed-in users and their IPs into connected components, each named after its smallest user name."""
    ip_user_pairs = (
        hits.filter("user_name IS NOT NULL").select("ip", "user_name").distinct()
    )
    edges = ip_user_pairs.select(
        *aliased_columns(
            source="concat('ip ', ip)", target="concat('user ', user_name)"
        )
    )
    member_columns = aliased_columns(
        kind="substring_index(vertex, ' ', 1)",
        member="substr(vertex, instr(vertex, ' ') + 1)",
    )
    members = checkpoint(
        connected_components(edges).select("component", *member_columns)
    )
    group_aggs = aliased_columns(
        group_name="min(if(kind = 'user', member, NULL))",
        group_ips="count_if(kind = 'ip')",
        group_users="count_if(kind = 'user')",
    )
    return join_lookup(
        members, members.groupBy("component").agg(*group_aggs), ["component"]
    ).drop("component")

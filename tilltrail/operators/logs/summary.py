"""Request summaries: error statistics, top clients and resources, and the status code distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT, ERROR_PCT, IS_ERROR
from tilltrail.functions.numbers import percentage
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import build_ordered_groups, rank
from tilltrail.plans.ranking import get_top_k

TOP_K = 5
SECTIONS = ("stats", "top_ips", "top_resources", "statuses")


def filter_error_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with an error status."""
    return requests.filter(IS_ERROR)


def request_stats(requests: DataFrame) -> DataFrame:
    """Return one row with the request count, error count and error percentage (all 0 for empty input)."""
    return requests.agg(
        *aliased_columns(
            total_requests="count(*)", error_requests=ERROR_COUNT, error_pct=ERROR_PCT
        )
    )


def count_requests_by(requests: DataFrame, column: str) -> DataFrame:
    """Count requests per value of ``column``, without normalizing the values."""
    return requests.groupBy(column).agg(*aliased_columns(requests="count(*)"))


def top_values(requests: DataFrame, column: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` values of ``column`` by request count, breaking ties by ascending value."""
    top_k = get_top_k(
        count_requests_by(requests, column), [desc("requests"), column], k
    )
    return top_k.select("position", column, "requests")


def status_distribution(requests: DataFrame) -> DataFrame:
    """Count requests per observed status code, ordered by status."""
    return _rank_by_status(count_requests_by(requests, "status")).orderBy("status")


def count_by_section(requests: DataFrame) -> DataFrame:
    """Count requests per ``section`` and ``item``, covering every client, resource and status in a single pass.

    Also supports streaming DataFrames.
    """
    unpivot_expr = "stack(3, 'top_ips', ip, 'top_resources', resource, 'statuses', string(status)) AS (section, item)"
    return (
        requests.selectExpr(unpivot_expr)
        .groupBy("section", "item")
        .agg(*aliased_columns(requests="count(*)"))
    )


def build_report_entries(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Build all report rows (``section``, ``position``, ``item``, ``figure``) from :func:`count_by_section` output."""
    counts = checkpoint(counts)
    statuses = counts.filter("section = 'statuses'").select(
        "*", *aliased_columns(status="try_cast(item AS int)")
    )
    top_k = get_top_k(
        counts.filter("section != 'statuses'"),
        [desc("requests"), "item"],
        k,
        per=["section"],
    )
    totals = statuses.agg(
        *aliased_columns(
            total="coalesce(sum(requests), 0)",
            errors=f"coalesce(sum(requests) FILTER (WHERE {IS_ERROR}), 0)",
        )
    )
    stats = totals.selectExpr(
        "'stats' AS section",
        f"""stack(3,
            1, 'total_requests', double(total),
            2, 'error_requests', double(errors),
            3, 'error_pct', {percentage("errors", "total")}
        ) AS (position, item, figure)""",
    )
    ranked_counts = top_k.unionByName(_rank_by_status(statuses).drop("status"))
    return stats.unionByName(
        ranked_counts.selectExpr(
            "section", "position", "item", "double(requests) AS figure"
        )
    )


def _rank_by_status(counts: DataFrame) -> DataFrame:
    ranked = build_ordered_groups(counts, [], ["status"]).measure(place=rank()).rows()
    return ranked.select(*counts.columns, *aliased_columns(position="int(place)"))

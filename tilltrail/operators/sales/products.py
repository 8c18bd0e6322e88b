"""Product revenue rankings and comparison of sales with page views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import cast_money, percentage
from tilltrail.functions.times import to_date, monday_of
from tilltrail.operators.logs.site import PRODUCT_PREFIX
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import group_sum, build_ordered_groups, rank, running_sum
from tilltrail.plans.ranking import get_top_k


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue per city and year, breaking ties by ascending product name."""
    totals = sales.groupBy(
        "city", *aliased_columns(year="year(sale_date)"), "product"
    ).agg(*aliased_columns(total=cast_money("sum(amount)"), sale_count="count(*)"))
    top_k = get_top_k(totals, [desc("total"), "product"], k, per=["city", "year"])
    return top_k.select("city", "year", "position", "product", "total", "sale_count")


def rank_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank all city and product pairs with a positive total by revenue, adding cumulative totals and percentages."""
    totals = (
        sales.groupBy("city", "product")
        .agg(*aliased_columns(total=cast_money("sum(amount)")))
        .filter("total > 0")
    )
    ranked = build_ordered_groups(totals, [], ["-total", "city", "product"]).measure(
        position=rank(), so_far=running_sum("total"), overall=group_sum("total")
    )
    cumulative_columns = aliased_columns(
        cumulative_total=cast_money("so_far"),
        cumulative_pct=percentage("so_far", "overall"),
    )
    return ranked.rows().select(
        "city", "product", "total", "position", *cumulative_columns
    )


def views_vs_sales(hits: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each product's weekly page views with its clean sales, over the date range that the log covers."""
    is_product_view = f"is_page_view AND startswith(path, '{PRODUCT_PREFIX}') AND path != '{PRODUCT_PREFIX}'"
    view_columns = aliased_columns(
        product=f"if({is_product_view}, substr(path, {len(PRODUCT_PREFIX) + 1}), NULL)",
        day=to_date("ts"),
    )
    # Keep the other hits under a null product so that the same pass also finds the log's date range.
    weekly_aggs = aliased_columns(
        views="count(*)",
        viewers="count(DISTINCT if(product IS NULL, NULL, ip))",
        first_day="min(day)",
        last_day="max(day)",
    )
    weekly_views = checkpoint(
        hits.select("ip", *view_columns)
        .groupBy("product", *aliased_columns(week_start=monday_of("day")))
        .agg(*weekly_aggs)
    )
    first_day, last_day = weekly_views.selectExpr(
        "min(first_day)", "max(last_day)"
    ).first()

    weekly_sales = (
        sales.filter(col("sale_date").between(first_day, last_day))
        .groupBy("product", *aliased_columns(week_start=monday_of("sale_date")))
        .agg(*aliased_columns(sale_count="count(*)", total="sum(amount)"))
    )
    metric_columns = aliased_columns(
        views="coalesce(views, 0)",
        viewers="coalesce(viewers, 0)",
        sale_count="coalesce(sale_count, 0)",
        total=cast_money("coalesce(total, 0)"),
        sales_per_view="coalesce(sale_count, 0) / views",
    )
    joined = weekly_views.filter("product IS NOT NULL").join(
        weekly_sales, ["product", "week_start"], "full"
    )
    return joined.select("product", "week_start", *metric_columns)

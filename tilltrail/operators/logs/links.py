"""Graph analysis of the internal links that visitors followed. All functions take parsed hits."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import evaluate_once, aliased_columns
from tilltrail.functions.urls import strip_query
from tilltrail.operators.graphs.pagerank import pagerank
from tilltrail.operators.graphs.search import breadth_first
from tilltrail.operators.logs import site


def followed_links(hits: DataFrame) -> DataFrame:
    """Build internal link edges (``source``, ``target``, ``weight``), weighted by page views and without self-loops."""
    source_path = strip_query(f"substr(referrer, {len(site.ORIGIN) + 1})")
    return (
        hits.filter("is_page_view")
        .select(*aliased_columns(target="path"), evaluate_once("referrer", "referrer"))
        .filter(f"startswith(referrer, '{site.ORIGIN}/')")
        .groupBy(*aliased_columns(source=source_path), "target")
        .agg(*aliased_columns(weight="count(*)"))
        .filter("source != target")
    )


def rank_pages(hits: DataFrame) -> DataFrame:
    """Compute each page's inbound link count and weighted PageRank."""
    return pagerank(followed_links(hits)).selectExpr(
        "vertex AS path", "in_degree AS in_links", "score"
    )


def click_depth(hits: DataFrame) -> DataFrame:
    """Compute each page's click depth and parent on a shortest path from the home page, or nulls if unreachable."""
    return breadth_first(followed_links(hits), site.HOME_PATH).toDF(
        "path", "depth", "parent_path"
    )

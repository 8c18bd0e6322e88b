"""Maintain the latest revision of each sales file, regardless of arrival order.

Corrections are small but scattered across the table, so rewriting it for each batch would be disproportionately
expensive. Instead, a batch appends its sales and records the superseded revisions in the same commit.
Readers filter those out (merge-on-read), and :func:`purge_superseded` can delete their rows at any later time.
"""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.operators.sales.parsing import clean_sales
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.sources.store import Change, Store, Table

_EXPORT_KEY = ["file_id", "revision"]
_LINE_KEY = [*_EXPORT_KEY, "line_no"]

# Partition by file_id range, with a modulus to cap the partition count. A correction touches only its file's partition.
_SALES = Table(
    "revised_sales",
    "file_id bigint, line_no bigint, revision int, sale_date date, city string, product string, amount decimal(14, 2)",
    partition_by="pmod(file_id div 1024, 4096)",
    cluster_by=("file_id",),
)
# A revision with no clean sales has no rows in the sales table, so revisions are tracked separately.
_LATEST_REVISIONS = Table("newest_revisions", "file_id bigint, revision int")
_SUPERSEDED_REVISIONS = Table(
    "superseded_revisions", "file_id bigint, stored_revision int"
)


def upsert_revisions(change: Change, lines: DataFrame) -> None:
    """Apply a batch of exports; lines without a ``revision`` column are first exports, revision 0.

    A newer revision replaces all of a file's sales, an older one is ignored, and of the stored one only lines that
    are still missing are added.
    """
    is_initial_export = "revision" not in lines.columns
    if is_initial_export:
        lines = lines.selectExpr("*", "0 AS revision")
    file_revisions = checkpoint(
        lines.selectExpr("file_id", "revision AS offered")
        .unionByName(change.read(_LATEST_REVISIONS), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                offered_revision="max(offered)", stored_revision="max(revision)"
            )
        )
        .select(
            "*",
            *aliased_columns(revision="greatest(offered_revision, stored_revision)"),
        )
    )
    accepted_revisions = file_revisions.filter("offered_revision = revision").select(
        *_EXPORT_KEY
    )
    sales = join_lookup(
        clean_sales(lines), accepted_revisions, _EXPORT_KEY, "left_semi"
    )
    if not is_initial_export:
        # Deduplicate by line key. Only corrected exports can contain duplicates.
        dedup_aggregations = aliased_columns(
            sale="min(struct(sale_date, city, product, amount))"
        )
        sales = (
            sales.groupBy(*_LINE_KEY)
            .agg(*dedup_aggregations)
            .select(*_LINE_KEY, "sale.*")
        )
    existing_revisions = file_revisions.filter(
        "offered_revision = stored_revision"
    ).select(*_EXPORT_KEY)
    if partitions := _SALES.partitions_of(existing_revisions):
        existing_sales = join_lookup(
            change.read(_SALES, partitions),
            existing_revisions,
            _EXPORT_KEY,
            "left_semi",
        )
        sales = sales.join(existing_sales, _LINE_KEY, "left_anti")

    change.append(_SALES, sales)
    change.drop(_LATEST_REVISIONS)
    change.route(
        file_revisions,
        {
            _LATEST_REVISIONS: "true",
            _SUPERSEDED_REVISIONS: "stored_revision < revision",
        },
    )


def read_current_sales(store: Store) -> DataFrame:
    """Return the clean sales from each file's latest revision."""
    return _join_superseded(store, store.read(_SALES), "left_anti")


def purge_superseded(store: Store) -> None:
    """Rewrite affected partitions without their superseded sales. :func:`read_current_sales` is unaffected."""
    if not store.partitions(_SUPERSEDED_REVISIONS):
        return
    affected_partitions = _SALES.partitions_of(store.read(_SUPERSEDED_REVISIONS))
    change = store.begin()
    change.drop(_SALES, affected_partitions)
    change.append(
        _SALES,
        _join_superseded(store, store.read(_SALES, affected_partitions), "left_anti"),
    )
    change.drop(_SUPERSEDED_REVISIONS)
    store.commit(change)


def _join_superseded(store: Store, sales: DataFrame, how: str) -> DataFrame:
    """Filter sales to superseded rows (``left_semi``) or current rows (``left_anti``)."""
    return join_lookup(
        sales, store.read(_SUPERSEDED_REVISIONS).toDF(*_EXPORT_KEY), _EXPORT_KEY, how
    ).select(*sales.columns)

"""Sessionization and clickstream analysis of hits.

A visit (session) is a sequence of a client's hits, ordered by time and then ``line_id``, that ends after more than
30 minutes of inactivity. A gateway IP can account for a large share of all hits and never go idle, so to avoid skew
nothing here sorts all hits of a client or visit. Hits are first pre-aggregated per *slot*, a 30-minute tumbling
window: a client's hits in one slot always belong to the same visit, and the time range bounds the slots per client.
"""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT, IS_SUCCESS
from tilltrail.functions.numbers import percentage
from tilltrail.functions.times import MINUTE, to_date, epoch_seconds, from_epoch
from tilltrail.operators.graphs.companions import top_companions
from tilltrail.operators.logs import site
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint
from tilltrail.plans.ordering import CHUNK_COLUMN, build_ordered_groups

VISIT_GAP_SECONDS = 30 * MINUTE

# Aggregations that reduce a slot's hits to the time span that with_visit_start expects.
SPAN_AGGS = {"first_second": "min(second)", "last_second": "max(second)"}

FUNNEL_STAGES = {
    "reached_product": f"method = 'GET' AND startswith(path, '{site.PRODUCT_PREFIX}')",
    "reached_basket": f"method = 'GET' AND path = '{site.BASKET_PATH}'",
    "reached_checkout": f"method = 'GET' AND path = '{site.CHECKOUT_PATH}'",
    "reached_payment": f"method = 'POST' AND path = '{site.PAYMENT_PATH}'",
}

_PAGE = "if(is_page_view, path, NULL)"
_VIEW = "if(page IS NULL, NULL, struct(second, line_id, page))"
_FIRST_LAST_VIEW_AGGS = {"first_view": f"min({_VIEW})", "last_view": f"max({_VIEW})"}
_SPAN_MERGE_AGGS = {"first_second": "min(second)", "last_second": "max(last_second)"}
_SEGMENT_KEYS = ["ip", "slot", CHUNK_COLUMN]


def assign_time_slots(hits: DataFrame, **columns: str) -> DataFrame:
    """Return each hit's ``ip``, ``line_id``, epoch ``second`` and time ``slot``, plus the given column expressions."""
    timestamped = hits.select(
        "ip", "line_id", *aliased_columns(second=epoch_seconds("ts"), **columns)
    )
    return timestamped.select(
        "*", *aliased_columns(slot=f"floor(second / {VISIT_GAP_SECONDS})")
    )


def with_visit_start(spans: DataFrame) -> DataFrame:
    """Add the visit start time as ``start_second``. Each time span must fall within a single visit of its ``ip``."""
    ip_window = "PARTITION BY ip ORDER BY first_second"
    previous_end = f"max(last_second) OVER ({ip_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.select(
            "*",
            *aliased_columns(
                opens_at=f"if(first_second - {previous_end} <= {VISIT_GAP_SECONDS}, NULL, first_second)"
            ),
        )
        .select("*", *aliased_columns(start_second=f"max(opens_at) OVER ({ip_window})"))
        .drop("opens_at")
    )


def sessionize_hits(hits: DataFrame) -> DataFrame:
    """Return one row per visit, with its request, page view and error counts and its entry and exit pages."""
    slots = (
        assign_time_slots(hits, status="status", page=_PAGE)
        .groupBy("ip", "slot")
        .agg(
            *aliased_columns(
                **SPAN_AGGS,
                **_FIRST_LAST_VIEW_AGGS,
                hits="count(*)",
                views="count(page)",
                failures=ERROR_COUNT,
            )
        )
    )
    aggs = aliased_columns(
        visit_start=from_epoch("start_second"),
        visit_end=from_epoch("max(last_second)"),
        requests="sum(hits)",
        page_views="sum(views)",
        errors="sum(failures)",
        entry_path="min(first_view).page",
        exit_path="max(last_view).page",
    )
    return (
        with_visit_start(slots)
        .groupBy("ip", "start_second")
        .agg(*aggs)
        .drop("start_second")
    )


def landing_pages(hits: DataFrame) -> DataFrame:
    """Compute visits, bounces, bounce rate, mean page views and mean visit duration per landing page."""
    aggs = aliased_columns(
        visits="count(*)",
        bounces="count_if(page_views = 1)",
        bounce_pct=percentage("count_if(page_views = 1)", "count(*)"),
        mean_page_views="avg(page_views)",
        mean_seconds=f"avg({epoch_seconds('visit_end')} - {epoch_seconds('visit_start')})",
    )
    return (
        sessionize_hits(hits).filter("page_views > 0").groupBy("entry_path").agg(*aggs)
    )


def page_transitions(hits: DataFrame) -> DataFrame:
    """Count page-to-page transitions within visits.

    Each pair also has its share of the source page's outgoing transitions and the mean time between the two views.
    """

    def build_transition_columns(from_view: str, to_view: str) -> list:
        return aliased_columns(
            from_path=f"{from_view}.page",
            to_path=f"{to_view}.page",
            seconds=f"{to_view}.second - {from_view}.second",
        )

    segmented_hits = _split_into_segments(hits, "page", _PAGE)
    within_segments = (
        segmented_hits.filter("page IS NOT NULL")
        .select(*_SEGMENT_KEYS, *aliased_columns(view=_VIEW))
        .select(
            "view",
            *aliased_columns(
                before=f"lag(view) OVER (PARTITION BY {', '.join(_SEGMENT_KEYS)} ORDER BY view)"
            ),
        )
        .select(*build_transition_columns("before", "view"))
    )
    preceding_window = f"PARTITION BY ip, start_second ORDER BY slot, {CHUNK_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    across_segments = (
        with_visit_start(
            segmented_hits.groupBy(*_SEGMENT_KEYS).agg(
                *aliased_columns(**_SPAN_MERGE_AGGS, **_FIRST_LAST_VIEW_AGGS)
            )
        )
        .select(
            "first_view",
            *aliased_columns(before=f"last(last_view, true) OVER ({preceding_window})"),
        )
        .select(*build_transition_columns("before", "first_view"))
    )
    transitions = checkpoint(
        within_segments.unionByName(across_segments)
        .filter("seconds IS NOT NULL")
        .groupBy("from_path", "to_path")
        .agg(*aliased_columns(transitions="count(*)", mean_seconds="avg(seconds)"))
    )
    outgoing_counts = transitions.groupBy("from_path").agg(
        *aliased_columns(exits="sum(transitions)")
    )
    return join_lookup(transitions, outgoing_counts, ["from_path"]).selectExpr(
        "from_path",
        "to_path",
        "transitions",
        "transitions / exits AS share",
        "mean_seconds",
    )


def checkout_funnel(hits: DataFrame) -> DataFrame:
    """Count visits per start date, along with how many reach each of the ``FUNNEL_STAGES`` in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {stage}"
        for stage, condition in enumerate(FUNNEL_STAGES.values(), start=1)
    )
    segmented_hits = _split_into_segments(
        hits, "stage", f"if({IS_SUCCESS}, CASE {when_clauses} END, NULL)"
    )

    # Reduce each segment to a five-entry state transition table that maps each entry stage to its exit stage.
    exit_stage = "aggregate(steps, entered, (reached, step) -> if(step.stage = reached + 1, step.stage, reached))"
    sorted_steps = "sort_array(collect_list(if(stage IS NULL, NULL, struct(second, line_id, stage))))"
    segments = (
        segmented_hits.groupBy(*_SEGMENT_KEYS)
        .agg(*aliased_columns(**_SPAN_MERGE_AGGS, steps=sorted_steps))
        .selectExpr(
            *_SEGMENT_KEYS,
            *SPAN_AGGS,
            f"transform(sequence(0, {len(FUNNEL_STAGES)}), entered -> {exit_stage}) AS leaves_at",
        )
    )
    sorted_segments = (
        f"sort_array(collect_list(struct(slot, {CHUNK_COLUMN}, leaves_at)))"
    )
    stage_aggs = {
        name: f"count_if(reached >= {stage})"
        for stage, name in enumerate(FUNNEL_STAGES, start=1)
    }
    return (
        with_visit_start(segments)
        .groupBy("ip", "start_second")
        .agg(
            *aliased_columns(
                reached=f"aggregate({sorted_segments}, 0, (stage, stretch) -> stretch.leaves_at[stage])"
            )
        )
        .groupBy(*aliased_columns(log_date=to_date(from_epoch("start_second"))))
        .agg(*aliased_columns(visits="count(*)", **stage_aggs))
    )


def pages_viewed_together(
    hits: DataFrame, k: int = 5, min_shared_visits: int = 2
) -> DataFrame:
    """Return the top ``k`` co-viewed product pages for each product page by shared visits, with confidence and lift."""
    visit_products = checkpoint(_products_by_visit(hits))
    item_counts = checkpoint(
        visit_products.groupBy("item").agg(*aliased_columns(item_visits="count(*)"))
    )
    (total_visits,) = visit_products.selectExpr("count(DISTINCT basket)").first()

    top_pairs = join_lookup(
        top_companions(visit_products, k, min_shared_visits), item_counts, ["item"]
    )
    top_pairs = join_lookup(
        top_pairs, item_counts.toDF("companion", "companion_visits"), ["companion"]
    )
    return top_pairs.selectExpr(
        "item AS path",
        "position",
        "companion AS companion_path",
        "shared AS shared_visits",
        "shared / item_visits AS confidence",
        f"shared / item_visits / (companion_visits / {total_visits}) AS lift",
    )


def _split_into_segments(
    hits: DataFrame, step_column: str, step_expr: str
) -> DataFrame:
    """Split hits into bounded-size *segments*: a whole slot, or consecutive chunks of an oversized slot.

    Hits with a null ``step_expr`` only extend the visit, so they are collapsed to one row per client and slot,
    spanning ``second`` to ``last_second``.
    """
    collapsed_hits = (
        assign_time_slots(hits, **{step_column: step_expr})
        .groupBy(
            "ip",
            "slot",
            step_column,
            *aliased_columns(line_id=f"if({step_column} IS NULL, NULL, line_id)"),
        )
        .agg(*aliased_columns(second="min(second)", last_second="max(second)"))
    )
    return build_ordered_groups(
        collapsed_hits, ["ip", "slot"], ["second", "line_id"]
    ).chunks()


def _products_by_visit(hits: DataFrame) -> DataFrame:
    """Return the distinct product pages (``item``) per visit, keyed by the visit's minimum ``line_id`` (``basket``)."""
    product_expr = (
        f"if(is_page_view AND startswith(path, '{site.PRODUCT_PREFIX}'), path, NULL)"
    )
    slot_items = checkpoint(
        assign_time_slots(hits, item=product_expr)
        .groupBy("ip", "slot", "item")
        .agg(*aliased_columns(**SPAN_AGGS, least_id="min(line_id)"))
    )
    slots = slot_items.groupBy("ip", "slot").agg(
        *aliased_columns(
            first_second="min(first_second)",
            last_second="max(last_second)",
            least_id="min(least_id)",
        )
    )
    visit_ids = with_visit_start(slots).select(
        "ip",
        "slot",
        *aliased_columns(basket="min(least_id) OVER (PARTITION BY ip, start_second)"),
    )
    return (
        join_lookup(slot_items.filter("item IS NOT NULL"), visit_ids, ["ip", "slot"])
        .select("basket", "item")
        .distinct()
    )

"""Detection of request floods and brute-force sign-in attempts. All functions take parsed hits."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_SUCCESS
from tilltrail.functions.times import MINUTE, epoch_seconds, from_epoch
from tilltrail.operators.logs.site import SIGNIN_PATH
from tilltrail.plans.ordering import build_ordered_groups, previous_non_null
from tilltrail.plans.sliding import with_sliding_sums


def client_peak_rates(hits: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each client's total hits, peak hits in a sliding window, and the start of the earliest peak window."""
    hits_per_second = hits.groupBy(
        "ip", *aliased_columns(second=epoch_seconds("ts"))
    ).agg(*aliased_columns(hits="count(*)"))
    aggs = aliased_columns(
        requests="sum(hits)",
        peak_requests="max(span_hits)",
        peak_start=from_epoch("min_by(second, struct(-span_hits, second))"),
    )
    return (
        with_sliding_sums(
            hits_per_second, ["ip"], 0, window_seconds - 1, span_hits="hits"
        )
        .groupBy("ip")
        .agg(*aggs)
    )


def detect_signin_attacks(
    hits: DataFrame, min_failures: int = 5, max_gap_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find runs of at least ``min_failures`` failed sign-ins per client and flag those that end in a success.

    A run ends at a successful sign-in or at a gap longer than ``max_gap_seconds``.
    """
    is_failure = "status IN (401, 403)"
    attempts = hits.filter(
        f"method = 'POST' AND path = '{SIGNIN_PATH}' AND ({is_failure} OR {IS_SUCCESS})"
    ).select(
        "line_id", "ip", *aliased_columns(second=epoch_seconds("ts"), failed=is_failure)
    )
    # An attempt within the maximum gap after a failure extends that run, so a success can only end a run.
    continues_run = f"coalesce(before.failed AND second - before.second <= {max_gap_seconds}, false)"
    run_attempts = (
        build_ordered_groups(attempts, ["ip"], ["second", "line_id"])
        .measure(before=previous_non_null("struct(failed, second)"))
        .measure(opened_by=previous_non_null(f"if({continues_run}, NULL, line_id)"))
        .rows()
        .filter(f"failed OR {continues_run}")
    )
    aggs = aliased_columns(
        run_start=from_epoch("min(second)"),
        run_end=from_epoch("max(if(failed, second, NULL))"),
        failures="count_if(failed)",
        broke_in="bool_or(NOT failed)",
    )
    runs = run_attempts.groupBy(
        *aliased_columns(first_line_id=f"if({continues_run}, opened_by, line_id)"), "ip"
    ).agg(*aggs)
    return runs.filter(f"failures >= {min_failures}")

"""Referrer attribution and site search analysis. All functions take parsed hits."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import evaluate_once, aliased_columns
from tilltrail.functions.http import ERROR_COUNT, IS_SUCCESS
from tilltrail.functions.times import DAY, epoch_seconds
from tilltrail.functions.urls import url_decode, extract_host, extract_query_parameter
from tilltrail.operators.logs import site
from tilltrail.plans.ordering import build_ordered_groups, previous_non_null

DIRECT = "(direct)"


def referrer_attribution(hits: DataFrame, lookback_seconds: int = 7 * DAY) -> DataFrame:
    """Count referrals, referred clients and payments per external host, using last-touch attribution.

    A payment with no referral in the preceding ``lookback_seconds`` is attributed to direct traffic.
    """
    is_payment = f"method = 'POST' AND path = '{site.PAYMENT_PATH}' AND {IS_SUCCESS}"
    # A hit can be both a referral and a payment, so emit one candidate event of each type.
    candidate_events = f"stack(2, false, {extract_host('referrer')}, {is_payment}, NULL) AS (is_payment, sender)"
    events = (
        hits.selectExpr("ip", "line_id", "ts", candidate_events)
        .filter(f"is_payment OR sender NOT IN ('', '{site.HOST}')")
        .select(
            "ip",
            "line_id",
            "is_payment",
            "sender",
            *aliased_columns(second=epoch_seconds("ts")),
        )
    )
    attributed_events = build_ordered_groups(
        events, ["ip"], ["second", "is_payment", "line_id"]
    ).measure(
        referral=previous_non_null("if(is_payment, NULL, struct(sender, second))")
    )
    host = f"coalesce(sender, if(second - referral.second <= {lookback_seconds}, referral.sender, '{DIRECT}'))"
    aggs = aliased_columns(
        referrals="count(sender)",
        clients="count(DISTINCT if(is_payment, NULL, ip))",
        payments="count_if(is_payment)",
    )
    return attributed_events.rows().groupBy(*aliased_columns(host=host)).agg(*aggs)


def search_terms(hits: DataFrame) -> DataFrame:
    """Count searches, clients and errors per search term, after URL-decoding, lowercasing and normalizing spaces."""
    searches = hits.filter(f"path = '{site.SEARCH_PATH}'").select(
        "ip",
        "status",
        *aliased_columns(
            value=extract_query_parameter("resource", site.SEARCH_PARAMETER)
        ),
    )
    normalized_term = f"trim(regexp_replace(lower({url_decode('value')}), ' +', ' '))"
    return (
        searches.select("ip", "status", evaluate_once(normalized_term, "term"))
        .filter("term != ''")
        .groupBy("term")
        .agg(
            *aliased_columns(
                searches="count(*)", clients="count(DISTINCT ip)", errors=ERROR_COUNT
            )
        )
    )

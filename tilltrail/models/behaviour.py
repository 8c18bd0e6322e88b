"""Feature engineering for client behaviour models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_CLIENT_ERROR
from tilltrail.operators.logs import site

# Each feature is the fraction of a client's hits that match the condition.
_RATIO_CONDITIONS = {
    "client_error_share": IS_CLIENT_ERROR,
    "page_view_share": "is_page_view",
    "file_share": "contains(path, '.')",
    "api_share": f"startswith(path, '{site.API_PREFIX}')",
    "signin_share": f"path = '{site.SIGNIN_PATH}'",
    "non_get_share": "method != 'GET'",
    "signed_in_share": "user_name IS NOT NULL",
    "no_referrer_share": "referrer IS NULL",
    "tool_agent_share": "agent RLIKE '(?i)bot|crawl|spider|http'",
}

RATIO_FEATURES = ("variety", *_RATIO_CONDITIONS)
FEATURES = ("log_requests", *RATIO_FEATURES)


def build_behaviour_features(
    hits: DataFrame, group_keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate hits into a ``requests`` count and the ``FEATURES`` per key; ``variety`` is distinct paths per hit."""
    ratio_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in _RATIO_CONDITIONS.items()
    }
    volume_exprs = {
        "requests": "count(*)",
        "log_requests": "ln(count(*))",
        "variety": "count(DISTINCT path) / count(*)",
    }
    return hits.groupBy(*group_keys).agg(
        *aliased_columns(**volume_exprs, **ratio_exprs)
    )

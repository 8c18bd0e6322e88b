"""HTTP status class predicates and aggregate metrics over the ``status`` and ``response_size`` columns."""

from tilltrail.functions.numbers import try_cast_bigint, percentage, decimal_sum

FIRST_ERROR_STATUS = 400

IS_ERROR = f"status >= {FIRST_ERROR_STATUS}"
IS_SUCCESS = "(status >= 200 AND status < 400)"
IS_CLIENT_ERROR = "(status >= 400 AND status < 500)"
IS_SERVER_ERROR = "(status >= 500 AND status < 600)"

ERROR_COUNT = f"count_if({IS_ERROR})"
ERROR_PCT = percentage(ERROR_COUNT, "count(*)")
TOTAL_BYTES = try_cast_bigint(decimal_sum("response_size"))

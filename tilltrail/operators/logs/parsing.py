"""Parses access log lines in this format::

    IP - USER [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD RESOURCE PROTOCOL" STATUS SIZE "REFERRER" "AGENT"

A *request* (:func:`parse_requests`) covers the fields up to the size, with the timestamp left as a string. A *hit*
(:func:`parse_hits`) covers the whole line, with the timestamp validated and converted to UTC. Both functions take a
batch or streaming DataFrame with a ``line`` column, preserve its columns and drop lines they cannot parse.

Each line is validated with a single regex match and then split on spaces, which is several times cheaper than
re-running the regex to extract each field.
"""

import calendar

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_SUCCESS
from tilltrail.functions.numbers import bounded_int_pattern
from tilltrail.functions.times import DAY, HOUR, MINUTE, YEAR_PATTERN, YEARS, from_epoch
from tilltrail.operators.logs.site import API_PREFIX

REQUEST_FIELDS = ("ip", "date_time", "method", "resource", "status", "response_size")
HIT_FIELDS = (
    "ip",
    "user_name",
    "ts",
    "method",
    "resource",
    "path",
    "status",
    "response_size",
    "referrer",
    "agent",
    "is_page_view",
)

# Index of each field in the space-separated tokens of a valid line.
_IP = 0
_USER = 2
_TIME = 3
_OFFSET = 4
_METHOD = 5
_RESOURCE = 6
_STATUS = 8
_SIZE = 9

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_LEAP_YEARS = "|".join(str(year) for year in YEARS if calendar.isleap(year))
_INVALID_DATE_PATTERN = f"30/Feb|31/(?:Feb|Apr|Jun|Sep|Nov)|29/Feb/(?!{_LEAP_YEARS})"
_VALID_DATE_PATTERN = (
    rf"(?!{_INVALID_DATE_PATTERN})(?:0[1-9]|[12]\d|3[01])/(?:{_MONTHS})/{YEAR_PATTERN}"
)
_VALID_TIMESTAMP_PATTERN = rf"{_VALID_DATE_PATTERN}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"

_INT_STATUS = bounded_int_pattern(2**31 - 1)
_LONG_SIZE = (
    rf"(?:\+?{bounded_int_pattern(2**63 - 1)}|-{bounded_int_pattern(2**63)}|-)(?!\S)"
)

# Within quotes, a backslash escapes the next character.
_QUOTED = r'"([^"\\]*(?s:\\.[^"\\]*)*+)"'
REFERRER_AND_AGENT = f" {_QUOTED} {_QUOTED}"
_SIZE_REFERRER_AGENT = rf"^\S++{REFERRER_AND_AGENT}"


def _line_match_expr(
    timestamp: str, status: str = _INT_STATUS, size: str = _LONG_SIZE
) -> str:
    return rf"""line RLIKE r'^\S++ - \S++ \[{timestamp}\] "\S++ \S++ \S+" {status} {size}'"""


IS_REQUEST = _line_match_expr(r"\S++ \+\d{4}")
IS_REQUEST_IN_ANY_ZONE = _line_match_expr(r"\S++ [+-]\d{4}")
IS_HIT = _line_match_expr(_VALID_TIMESTAMP_PATTERN)
_MATCHES_LOG_FORMAT = _line_match_expr(r"\S++ [+-]\d{4}", status=r"\d++", size=r"\S")

# Labels each line as accepted or with the reason parse_requests rejects it.
REQUEST_OUTCOME = rf"""CASE
    WHEN {IS_REQUEST} THEN 'accepted'
    WHEN {IS_REQUEST_IN_ANY_ZONE} THEN 'negative_offset'
    WHEN {_MATCHES_LOG_FORMAT} THEN 'bad_number'
    WHEN line RLIKE r'\S' THEN 'bad_layout'
    ELSE 'blank'
END"""


def parse_requests(lines: DataFrame, allow_negative_offset: bool = False) -> DataFrame:
    """Add the ``REQUEST_FIELDS``. A size of ``-`` becomes 0; lines whose status or size overflows are dropped.

    By default only ``+`` UTC offsets are accepted, so every line logged in a time zone behind UTC is dropped.
    """

    def extract_tokens(first: int, last: int) -> str:
        return f"substring_index(substring_index(line, ' ', {last + 1}), ' ', {first - last - 1})"

    fields = aliased_columns(
        ip="substring_index(line, ' ', 1)",
        date_time=f"substr(trim(TRAILING ']' FROM {extract_tokens(_TIME, _OFFSET)}), 2)",
        method=f"substr({extract_tokens(_METHOD, _METHOD)}, 2)",
        resource=extract_tokens(_RESOURCE, _RESOURCE),
        status=f"try_cast({extract_tokens(_STATUS, _STATUS)} AS int)",
        response_size=_parse_leading_size(extract_tokens(_SIZE, _SIZE)),
    )
    return lines.filter(
        IS_REQUEST_IN_ANY_ZONE if allow_negative_offset else IS_REQUEST
    ).select("*", *fields)


def parse_hits(lines: DataFrame) -> DataFrame:
    """Add the ``HIT_FIELDS``. A missing user, referrer or user agent becomes null.

    A page view is a successful GET of a path that is neither a file nor part of the API.
    """
    return _with_hit_fields(lines, "explode")


def try_parse_hits(lines: DataFrame) -> DataFrame:
    """Parse like :func:`parse_hits`, but keep malformed lines with null fields."""
    return _with_hit_fields(lines, "explode_outer")


def parse_log_date(date_time: str) -> str:
    """Return a SQL expression for the local date at the start of a request's ``date_time``, or null if invalid."""
    return f"if({date_time} RLIKE r'^{_VALID_DATE_PATTERN}', {_parse_date_at(date_time, 1)}, NULL)"


def _with_hit_fields(lines: DataFrame, generator: str) -> DataFrame:
    # The generator prevents Spark from inlining the regex match and split into every downstream filter.
    tokens = f"{generator}(if({IS_HIT}, array(split(line, ' ', {_SIZE + 1})), NULL)) AS words"
    remainder = f"words[{_SIZE}]"
    fields = aliased_columns(
        ip=f"words[{_IP}]",
        user_name=f"nullif(words[{_USER}], '-')",
        ts=_parse_utc_timestamp(f"words[{_TIME}]", f"words[{_OFFSET}]"),
        method=f"substr(words[{_METHOD}], 2)",
        resource=f"words[{_RESOURCE}]",
        path=f"substring_index(words[{_RESOURCE}], '?', 1)",
        status=f"int(words[{_STATUS}])",
        response_size=_parse_leading_size(remainder),
        referrer=f"nullif(nullif(regexp_extract({remainder}, r'{_SIZE_REFERRER_AGENT}', 1), ''), '-')",
        agent=f"nullif(nullif(regexp_extract({remainder}, r'{_SIZE_REFERRER_AGENT}', 2), ''), '-')",
    )
    is_page = f"NOT contains(path, '.') AND NOT startswith(path, '{API_PREFIX}')"
    is_page_view = f"method = 'GET' AND {IS_SUCCESS} AND {is_page}"
    return (
        lines.selectExpr("*", tokens)
        .select(*lines.columns, *fields)
        .select("*", *aliased_columns(is_page_view=is_page_view))
    )


def _parse_leading_size(text: str) -> str:
    return rf"coalesce(try_cast(regexp_substr({text}, r'^[+-]?\d+') AS bigint), 0)"


def _parse_int_at(text: str, start: int, digits: int = 2) -> str:
    return f"int(substr({text}, {start}, {digits}))"


def _parse_date_at(text: str, start: int) -> str:
    """Return a SQL expression that parses a ``dd/MMM/yyyy`` date at the 1-based position ``start``."""
    month = (
        f"find_in_set(substr({text}, {start + 3}, 3), '{_MONTHS.replace('|', ',')}')"
    )
    return f"make_date({_parse_int_at(text, start + 7, 4)}, {month}, {_parse_int_at(text, start)})"


def _parse_utc_timestamp(time: str, offset: str) -> str:
    """Return a SQL expression that parses the tokens ``[dd/MMM/yyyy:HH:mm:ss`` and ``+hhmm]`` into a UTC timestamp."""
    seconds_of_day = f"{_parse_int_at(time, 14)} * {HOUR} + {_parse_int_at(time, 17)} * {MINUTE} + {_parse_int_at(time, 20)}"
    offset_seconds = (
        f"{_parse_int_at(offset, 2)} * {HOUR} + {_parse_int_at(offset, 4)} * {MINUTE}"
    )
    midnight_epoch = f"bigint(unix_date({_parse_date_at(time, 2)})) * {DAY}"
    return from_epoch(
        f"{midnight_epoch} + {seconds_of_day} + ({offset_seconds}) * if(startswith({offset}, '-'), 1, -1)"
    )

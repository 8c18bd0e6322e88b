"""Reads sales lines of the form ``date city product price``, in two ways.

The lenient reading, :func:`parse_sales`, gets a figure out of every line and feeds the city reports. The strict
one, :func:`classify_lines` and :func:`clean_sales`, takes only real dates and exact amounts and feeds the rest.
Each takes a batch or streaming frame with a ``line`` column and keeps all of its columns.

Nine lines in ten are *tidy*: flawless and with single spaces. One pattern match finds those, and they skip all
trimming and further checks.
"""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import evaluate_once, aliased_columns
from tilltrail.functions.text import trim_controls
from tilltrail.functions.times import YEAR_PATTERN

UNKNOWN_CITY = "UNKNOWN"

SKIPPED_OUTCOMES = ("blank", "header")
REJECTED_OUTCOMES = ("short_line", "bad_date", "bad_price")

_AMOUNT = r"[+-]?\d{1,12}(?:\.\d\d?)?"
# JVM floating-point literals. Spark's cast is more permissive and also accepts values such as "inf" and "nan".
_DECIMAL_FLOAT = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEX_FLOAT = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_PRICE = rf"[+-]?(?:(?:{_DECIMAL_FLOAT}|{_HEX_FLOAT})[dDfF]?|NaN|Infinity)"
_MONTH_DAY_PATTERN = (
    r"(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_WELL_FORMED_LINE_PATTERN = (
    rf"^{YEAR_PATTERN}-{_MONTH_DAY_PATTERN} \S++ \S++ {_AMOUNT}\z"
)

_IS_BLANK = r"(line IS NULL OR line RLIKE r'^[\x00-\x20]*+\z')"
_IS_HEADER = r"line RLIKE r'^[\x00-\x20]*+(?i)date'"
_IS_SKIPPED = f"({_IS_BLANK} OR {_IS_HEADER})"

_DATE_TOKEN, _CITY_TOKEN, _PRODUCT_TOKEN, _PRICE_TOKEN = (
    f"get(tokens, {index})" for index in range(4)
)
_IS_SHORT = "size(tokens) < 4"
_VALID_DATE_EXPR = rf"if({_DATE_TOKEN} RLIKE r'^\d{{4}}-\d\d-\d\d\z', try_cast({_DATE_TOKEN} AS date), NULL)"

_OUTCOME = rf"""CASE
    WHEN is_tidy THEN 'clean'
    WHEN {_IS_BLANK} THEN 'blank'
    WHEN {_IS_HEADER} THEN 'header'
    WHEN {_IS_SHORT} THEN 'short_line'
    WHEN {_VALID_DATE_EXPR} IS NULL OR NOT {_DATE_TOKEN} RLIKE r'^{YEAR_PATTERN}' THEN 'bad_date'
    WHEN NOT {_PRICE_TOKEN} RLIKE r'^{_AMOUNT}\z' THEN 'bad_price'
    ELSE 'clean'
END"""

_CLEAN_FIELDS = {
    "sale_date": f"try_cast({_DATE_TOKEN} AS date)",
    "city": _CITY_TOKEN,
    "product": _PRODUCT_TOKEN,
    "amount": f"try_cast({_PRICE_TOKEN} AS decimal(14, 2))",
}


def content_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank and header lines, and add the trimmed line as ``text``.

    Exports get concatenated, so any line that starts with "date" (case-insensitive) is treated as a header.
    """
    return lines.filter(f"NOT {_IS_SKIPPED}").select(
        "*", *aliased_columns(text=trim_controls("line"))
    )


def count_skipped(lines: DataFrame) -> int:
    """Count the blank and header lines."""
    return lines.filter(_IS_SKIPPED).count()


def parse_sales(lines: DataFrame) -> DataFrame:
    """Add ``date_text``, ``city``, ``product``, ``price``, ``year`` and ``reject_reason`` to each content line.

    An unparseable price defaults to 0. The year comes from the ISO date, falling back to the date's first four
    characters if they are digits; lines with no year are tagged ``bad_date``. Lines with fewer than four tokens are
    tagged ``short_line`` and assigned ``UNKNOWN_CITY`` and a price of 0.
    """
    has_year = rf"(is_tidy OR NOT {_IS_SHORT} AND {_DATE_TOKEN} RLIKE r'^\d{{4}}')"
    # The year of a valid date matches its first four digits, unless they have leading zeros.
    unpadded_year = (
        f"if(startswith({_DATE_TOKEN}, '0'), string(year({_VALID_DATE_EXPR})), NULL)"
    )
    fields = aliased_columns(
        date_text=f"if({_IS_SHORT}, NULL, {_DATE_TOKEN})",
        city=f"if({_IS_SHORT}, '{UNKNOWN_CITY}', {_CITY_TOKEN})",
        product=f"if({_IS_SHORT}, NULL, {_PRODUCT_TOKEN})",
        price=rf"if(is_tidy OR {_PRICE_TOKEN} RLIKE r'^{_PRICE}\z', try_cast({_PRICE_TOKEN} AS double), 0)",
        year=f"if({has_year}, coalesce({unpadded_year}, left({_DATE_TOKEN}, 4)), NULL)",
        reject_reason=f"CASE WHEN {has_year} THEN NULL WHEN {_IS_SHORT} THEN 'short_line' ELSE 'bad_date' END",
    )
    return (
        _tokenize_lines(lines)
        .filter(f"is_tidy OR NOT {_IS_SKIPPED}")
        .select(*lines.columns, *fields)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the trimmed ``text`` and ``outcome`` to every line, plus the :func:`clean_sales` fields for clean lines.

    The outcome is the first match among ``blank``, ``header``, ``short_line``, ``bad_date``, ``bad_price``
    and ``clean``.
    """
    fields = {
        name: f"if(outcome = 'clean', {sql}, NULL)"
        for name, sql in _CLEAN_FIELDS.items()
    }
    outcome_columns = aliased_columns(
        text=f"if(is_tidy, line, {trim_controls('line')})", outcome=_OUTCOME
    )
    return (
        _tokenize_lines(lines)
        .select("*", *outcome_columns)
        .select(*lines.columns, "text", "outcome", *aliased_columns(**fields))
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid ISO date and exact amount, adding ``sale_date``, ``city``, ``product`` and ``amount``."""
    return (
        _tokenize_lines(lines)
        .filter(f"{_OUTCOME} = 'clean'")
        .select(*lines.columns, *aliased_columns(**_CLEAN_FIELDS))
    )


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    tokens_expr = (
        rf"if(is_tidy, split(line, ' '), split({trim_controls('line')}, r'\s+', 5))"
    )
    flagged_lines = lines.select(
        "*", evaluate_once(f"line RLIKE r'{_WELL_FORMED_LINE_PATTERN}'", "is_tidy")
    )
    return flagged_lines.select("*", evaluate_once(tokens_expr, "tokens"))

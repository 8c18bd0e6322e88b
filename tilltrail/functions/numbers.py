"""SQL expressions for percentages, exact sums and number formatting."""


def percentage(numerator: str, denominator: str) -> str:
    """Compute ``numerator`` as a percentage of ``denominator``, or 0 if ``denominator`` is 0."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})) * 100, 0)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for exact totals in all reports."""
    return f"CAST({amount} AS decimal(24, 2))"


def decimal_sum(value: str) -> str:
    """Sum 64-bit integers as decimals so that extreme outliers cannot cause an overflow."""
    return f"sum(CAST({value} AS decimal(28, 0)))"


def try_cast_bigint(total: str) -> str:
    """Cast a :func:`decimal_sum` result to bigint, or null on overflow."""
    return f"try_cast({total} AS bigint)"


def format_two_decimals(value: str) -> str:
    """Format a double to two decimal places, rounded half up, without thousands separators or an exponent."""
    return f"format_string('%.2f', {value})"


def bounded_int_pattern(max_value: int) -> str:
    """Build a regex matching ASCII digit strings with a value of at most ``max_value``. Leading zeros are allowed.

    Encoding the range in the pattern lets a single match validate a line, so Spark does not have to extract
    and cast numbers that a query never reads.
    """
    digits = str(max_value)
    shorter_patterns = [rf"\d{{1,{len(digits) - 1}}}"] if len(digits) > 1 else []
    same_length_patterns = [
        rf"{digits[:position]}[0-{int(digit) - 1}]\d{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([*shorter_patterns, *same_length_patterns, digits])})"

"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Dates outside these years are treated as invalid. This also bounds the size of any group with one row per period.
YEARS = range(1970, 2100)
YEAR_PATTERN = r"(?:20\d\d|19[7-9]\d)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return f"CAST({timestamp} - {_EPOCH} AS bigint)"


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a timestamp. This is the inverse of :func:`epoch_seconds`."""
    return f"({_EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Compute the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return f"floor({epoch_seconds(timestamp)} / {bucket_seconds})"


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS date)"


def monday_of(date: str) -> str:
    """Truncate a date to the Monday on or before it."""
    return f"trunc({date}, 'week')"

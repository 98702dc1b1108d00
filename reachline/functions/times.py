"""SQL expression builders for ``TIMESTAMP_NTZ`` arithmetic.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert these values through the session
time zone, which shifts them around daylight saving transitions. These helpers use subtraction
instead, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` literal."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a UTC time without zone, got {value}")
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def lookback_start_literal(value: datetime, days: int) -> str:
    """Return a timestamp literal for the start of a lookback window ending at ``value``."""
    return timestamp_literal(value - timedelta(days=days))


def seconds_between(start: str, end: str) -> str:
    """Compute the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return f"CAST(({end}) - ({start}) AS decimal(18, 6))"


def periods_since_epoch(timestamp: str, seconds: int = 1) -> str:
    """Count the periods of length ``seconds`` since the Unix epoch, rounded down."""
    epoch_seconds = f"CAST(floor({seconds_between(_EPOCH, timestamp)}) AS bigint)"
    return epoch_seconds if seconds == 1 else f"floor({epoch_seconds} / {seconds})"


def count_period_boundaries(start: str, end: str, seconds: int = 1) -> str:
    """Count the period boundaries between two timestamps by flooring both and subtracting."""
    return (
        f"({periods_since_epoch(end, seconds)} - {periods_since_epoch(start, seconds)})"
    )


def whole_seconds_between(start: str, end: str) -> str:
    """Compute the elapsed time, rounded down to whole seconds."""
    return f"CAST(floor({seconds_between(start, end)}) AS bigint)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS date), 'month')"

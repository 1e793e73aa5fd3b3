"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    regexp_replace,
    replace,
    rpad,
    sequence,
    substring,
    translate,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MILLISECOND_SQL = "INTERVAL '0.001' SECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def time_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole milliseconds since the Unix epoch."""
    return call_function(
        "div", _to_column(timestamp) - expr(_EPOCH_SQL), expr(_MILLISECOND_SQL)
    )


def from_millis(millis: Column | str) -> Column:
    return expr(_EPOCH_SQL) + _to_column(millis) * expr(_MILLISECOND_SQL)


def from_instant(instant: Column | str) -> Column:
    return from_millis(unix_millis(instant))


def utc_now() -> Column:
    """Return the current UTC timestamp of the query or micro-batch, at millisecond precision."""
    return from_instant(current_timestamp())


def floor_to_interval(millis: Column | str, width_ms: Column | int) -> Column:
    """Round ``millis`` down to the start of its ``width_ms`` time bucket."""
    return _to_column(millis) - pmod(millis, lit(width_ms))


def truncate_time(timestamp: Column | str, width_ms: int) -> Column:
    """Truncate a timestamp to a fixed interval, such as a minute, hour or day."""
    return from_millis(floor_to_interval(to_millis(timestamp), width_ms))


def explode_time_buckets(
    start_ms: Column | str, end_ms: Column | str, width_ms: Column | int
) -> Column:
    """Generate one row with the start of each time bucket that overlaps the inclusive range."""
    first_bucket = floor_to_interval(start_ms, width_ms)
    last_bucket = floor_to_interval(end_ms, width_ms)
    return explode(sequence(first_bucket, last_bucket, lit(width_ms)))


def parse_iso_time(text: Column, fraction_digits: int) -> Column:
    """Parse a timestamp such as 2026-04-15T08:00:00.250, returning null if it is invalid.

    Fractional seconds are optional and are truncated, not rounded, to ``fraction_digits``.
    """
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z")
    max_length = len("2026-04-15T08:00:00.") + fraction_digits
    return when(
        is_well_formed, substring(text, 1, max_length).try_cast("timestamp_ntz")
    )


def normalize_iso_time(text: Column) -> Column:
    """Normalize an ISO-8601 calendar timestamp with no time zone for ``parse_iso_time``.

    The input may omit separators, seconds or minutes, and may use a comma as the decimal
    separator. Any other format returns null.
    """
    extended_pattern = r"\d{4}-\d\d-\d\dT\d\d(:\d\d(:\d\d([.,]\d+)?)?)?"
    basic_pattern = extended_pattern.replace("-", "").replace(":", "")
    digits = rpad(translate(text, "-T:.,", ""), len("20260415080000") + 9, "0")
    normalized = regexp_replace(
        digits, r"(.{4})(..)(..)(..)(..)(..)(.+)", "$1-$2-$3T$4:$5:$6.$7"
    )
    return when(text.rlike(rf"\A({extended_pattern}|{basic_pattern})\z"), normalized)


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with no time zone, omitting fractional seconds if zero."""
    return replace(_to_column(timestamp).cast("string"), lit(" "), lit("T"))

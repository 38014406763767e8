"""Wall-clock arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hour_floor(time_column: str) -> Column:
    """Truncate a timestamp to the hour, preserving nulls.

    ``date_trunc`` converts through the session time zone and shifts times in a daylight saving
    gap. A tumbling window uses plain integer arithmetic and is several times faster. It drops
    rows with null timestamps, so those are coalesced to a placeholder first.
    """
    non_null_time = F.coalesce(time_column, timestamp_ntz_lit(date(1970, 1, 1)))
    return F.when(F.isnotnull(time_column), F.window(non_null_time, "1 hour")["start"])


def _is_whole_second_sql(time_column: str) -> str:
    """Build a SQL predicate that checks whether a timestamp has no fractional seconds.

    Spark hashes timestamps as epoch microseconds, on which ``xxhash64`` is collision-free.
    If that hashing ever changes, the predicate is false and only the fast path is lost.
    """
    return f"xxhash64(`{time_column}`) = xxhash64(unix_timestamp(`{time_column}`) * 1000000)"


def minutes_between(start: str, end: str) -> Column:
    """Return fractional minutes from ``start`` to ``end``, negative if ``end`` is earlier.

    Meters record whole seconds, which allows integer subtraction. Timestamp subtraction makes a
    scan of the trips about 50% slower, so it is only used for times with fractional seconds.
    """
    is_whole_second = f"{_is_whole_second_sql(start)} AND {_is_whole_second_sql(end)}"
    integer_diff = f"double(unix_timestamp(`{end}`) - unix_timestamp(`{start}`))"
    fractional_diff = f"double(try_cast(`{end}` - `{start}` AS DECIMAL(18, 6)))"
    return F.expr(f"if({is_whole_second}, {integer_diff}, {fractional_diff}) / 60")


def to_epoch_micros(time_column: str) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01, with no time zone adjustment."""
    seconds = f"CAST(`{time_column}` - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
    return F.expr(f"bigint({seconds} * 1000000)")


def from_epoch_micros(micros_column: str) -> Column:
    """Convert epoch microseconds to a wall-clock time; the inverse of ``to_epoch_micros``."""
    return F.expr(
        f"timestampadd(MICROSECOND, `{micros_column}`, TIMESTAMP_NTZ '1970-01-01')"
    )


def format_month(time_column: str) -> Column:
    """Format a date or wall-clock time as ``yyyy-MM``."""
    return F.expr(f"left(string(date(`{time_column}`)), 7)")

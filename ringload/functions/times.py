"""Timestamp arithmetic that is independent of the session time zone.

``timestamp_ntz`` values are interpreted as UTC. Spark's built-in date functions would first convert them
through the session time zone, which shifts values and loses the hour skipped by daylight saving time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

TIME_TYPES = (TimestampType, TimestampNTZType)

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_micros(timestamp: Column, data_type: DataType) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(timestamp)
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH_SQL), F.expr(_MICROSECOND_SQL)
    )


def from_epoch_micros(micros: Column, data_type: DataType) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(micros)
    return F.expr(_EPOCH_SQL) + F.expr(_MICROSECOND_SQL) * micros


def floor_to_millis(timestamp: Column, data_type: DataType) -> Column:
    """Round a timestamp down to millisecond precision, including timestamps before 1970."""
    return timestamp - F.expr(_MICROSECOND_SQL) * F.pmod(
        epoch_micros(timestamp, data_type), F.lit(MICROS_PER_MILLI)
    )


def utc_date(timestamp: Column, data_type: DataType) -> Column:
    """Return the timestamp's date in UTC."""
    if isinstance(data_type, TimestampType):
        return F.date_from_unix_date(
            floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
        )
    return timestamp.cast("date")


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a Python datetime to whole seconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(seconds=1)

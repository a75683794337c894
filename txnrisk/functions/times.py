"""UTC calendar periods and time differences, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    timestamp_diff,
    trunc,
    try_subtract,
    unix_micros,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def as_number(value: Column, dtype: DataType) -> Column:
    """Convert a timestamp to epoch seconds; return a numeric column unchanged."""
    if isinstance(dtype, NumericType):
        return value
    if isinstance(dtype, TimestampType):
        return unix_micros(value) / MICROS_PER_SECOND
    if isinstance(dtype, TimestampNTZType):
        epoch = lit("1970-01-01").cast(dtype)
        return timestamp_diff("MICROSECOND", epoch, value) / MICROS_PER_SECOND
    raise TypeError(f"Expected a number or a timestamp, not {dtype.simpleString()}")


def elapsed(start: Column, end: Column) -> Column:
    """Return ``end - start`` as a double. Integer subtraction is exact unless it overflows."""
    exact_diff = try_subtract(end, start).cast("double")
    return coalesce(exact_diff, end.cast("double") - start.cast("double"))

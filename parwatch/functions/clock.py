"""UTC date and time helpers, independent of the session time zone."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parwatch.config import DAY

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"

# Epoch seconds from the start of 1900 to the end of 9998.
_VALID_EPOCH_RANGE = (-2_208_988_800, 253_370_764_799)


def ceil_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to epoch seconds, rounding up. Naive datetimes are treated as UTC."""
    return math.ceil(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains the given epoch seconds."""
    return F.floor(seconds / period_seconds)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``."""
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the valid range."""
    return F.when(
        seconds.between(*_VALID_EPOCH_RANGE),
        epoch_day_to_date(period_index(seconds, DAY)),
    )


def utc_datetime(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds, rounding down."""
    # Measure from year 1 so that truncating fractional seconds always rounds down.
    return (utc_time - F.expr(_YEAR_ONE)).cast("bigint") - F.expr(
        f"bigint({_EPOCH} - {_YEAR_ONE})"
    )


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as a UTC string, e.g. ``2024-03-01 13:05:09``."""
    return utc_datetime(seconds).cast("string")

"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket_index(
    timestamp: Column | str, interval: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp + offset``."""
    epoch_micros = F.unix_micros(timestamp) + micros(offset)
    bucket_micros = F.lit(micros(interval))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(time_bucket_index(timestamp, timedelta(minutes=1)) * 60)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket_index(timestamp, timedelta(days=1)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")

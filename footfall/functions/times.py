"""Date and time expressions. All use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = DAY * 1_000_000


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def time_slot(time: Column | str, seconds: Column | int) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``seconds`` from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def slot_start(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(time_slot(time, seconds) * seconds)


def event_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(time, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_key(date: Column | str) -> Column:
    """Return a date's month as a YYYYMM integer, the partition key of the tables."""
    return F.year(date) * 100 + F.month(date)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def shift_time(time: Column | str, *, years: int = 0, seconds: int = 0) -> Column:
    """Shift a timestamp by calendar years and seconds; February 29 may become February 28."""
    micros = F.unix_micros(time) + seconds * 1_000_000
    if years:
        date = event_day(time)
        micros += F.datediff(F.add_months(date, 12 * years), date) * _MICROS_PER_DAY
    return F.timestamp_micros(micros)

"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_millis,
    trunc,
    unix_millis,
    weekofyear,
    when,
    year,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A timestamp is a signed 64-bit count of microseconds.
_MAX_MILLIS = (2**63 - 1) // 1_000


def _null_if_out_of_range(millis: Column | str) -> Column:
    """Null where no timestamp can hold the value, so that one wild clock can't fail a job."""
    millis = col(millis) if isinstance(millis, str) else millis
    return when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis)


def millis_to_timestamp(millis: Column | str) -> Column:
    """The timestamp ``millis`` milliseconds after the epoch."""
    return timestamp_millis(_null_if_out_of_range(millis))


def format_utc(millis: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus any fraction without its trailing zeros."""
    elapsed = _null_if_out_of_range(millis) * expr("INTERVAL '0.001' SECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast("string")


def period_number(millis: Column | str, length: int) -> Column:
    """How many whole periods of ``length`` milliseconds lie between the epoch and the time."""
    return floor(_null_if_out_of_range(millis) / length)


def epoch_day_to_date(day_number: Column) -> Column:
    """The date ``day_number`` days after 1970-01-01."""
    return date_from_unix_date(day_number.cast("int"))


def utc_date(millis: Column | str) -> Column:
    """The UTC date."""
    return epoch_day_to_date(period_number(millis, DAY))


def utc_hour(millis: Column | str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return pmod(period_number(millis, HOUR), lit(24)).cast("int")


def week_start(millis: Column | str) -> Column:
    """The Monday of the UTC week."""
    return trunc(utc_date(millis), "week")


def month_start(millis: Column | str) -> Column:
    """The first day of the UTC month."""
    return trunc(utc_date(millis), "month")


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """UTC hour, day of the month, ISO week, month, year and weekday ('0' is Sunday)."""
    millis = unix_millis(timestamp)
    date = utc_date(millis)
    return {
        "hour": utc_hour(millis),
        "day": dayofmonth(date),
        "week": weekofyear(date),
        "month": month(date),
        "year": year(date),
        "weekday": (dayofweek(date) - 1).cast("string"),
    }

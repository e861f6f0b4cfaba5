"""Column expressions for dates and wall-clock timestamps.

All timestamps are ``timestamp_ntz``, including intermediate values, so results never depend on
the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    substring_index,
    timestamp_add,
    to_date,
    weekday,
    when,
)

from adloom.functions.columns import ColumnOrName, as_column

UTC = "UTC"
ONE_DAY = timedelta(days=1)
MONDAY, WEDNESDAY = 0, 2

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EPOCH = datetime(1970, 1, 1)
# Epoch values are valid only in the years 1678 to 2261, which nanosecond timestamps can represent.
_EPOCH_RANGE = (datetime(1678, 1, 1), datetime(2262, 1, 1))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_local(utc_time: ColumnOrName, zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, an IANA time zone ID or a column of IDs."""
    return convert_timezone(lit(UTC), lit(zone), utc_time)


def local_day_start_utc(day: date, zone: Column | str) -> Column:
    """Return the start of a local date in UTC, even when a clock change such as DST skips midnight."""
    return convert_timezone(lit(zone), lit(UTC), timestamp_ntz_literal(day))


def start_of_day(time: ColumnOrName) -> Column:
    return to_date(time).cast("timestamp_ntz")


def start_of_hour(time: ColumnOrName) -> Column:
    return start_of_day(time) + make_dt_interval(lit(0), hour(time))


def start_of_week(day: ColumnOrName, first_weekday: int = MONDAY) -> Column:
    """Return the latest ``first_weekday`` (0 is Monday) on or before ``day``."""
    return date_sub(day, pmod(weekday(day) - first_weekday, lit(7)))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole hours from ``start`` to ``end``, assuming ``end`` is later."""
    return floor(elapsed_seconds(start, end) / 3600)


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date strictly as ``yyyy-MM-dd``, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse strictly as ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator), returning null for invalid input."""
    text = as_column(text)
    pattern = rf"\A{_DATE_PATTERN}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def from_epoch_micros(epoch_micros: ColumnOrName) -> Column:
    """Convert Unix epoch microseconds to a UTC timestamp, returning null for out-of-range values."""
    micros = as_column(epoch_micros).try_cast("bigint")
    low, high = (
        (bound - _EPOCH) // timedelta(microseconds=1) for bound in _EPOCH_RANGE
    )
    valid_micros = when((micros >= low) & (micros < high), micros)
    return timestamp_add("MICROSECOND", valid_micros, timestamp_ntz_literal(_EPOCH))


def format_seconds(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def zone_safe_bucket(time: ColumnOrName) -> Column:
    """Floor a UTC timestamp to a 15-minute bucket, preserving its local hour in every time zone.

    Since 2012, all UTC offsets and transitions have aligned to quarter hours. Earlier timestamps are unchanged.
    """
    time = as_column(time)
    bucket_start = start_of_hour(time) + make_dt_interval(
        mins=floor(minute(time) / 15) * 15
    )
    return when(
        time >= timestamp_ntz_literal(date(2012, 1, 1)), bucket_start
    ).otherwise(time)

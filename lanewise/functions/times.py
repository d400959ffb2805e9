"""Dates and wall-clock times derived from the integer fields of a reading.

All expressions are independent of the session time zone and return null for invalid values.

Jobs group and sort raw readings by *epoch hour* or *epoch second*: wall-clock hours or seconds
since 1970. These are much cheaper to compute than timestamps, so timestamps are built only after
aggregation.
"""

from calendar import monthrange

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_WEEK = 168

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _valid_date_sql(year: int) -> str:
    month_lengths = ", ".join(str(monthrange(year, month)[1]) for month in range(1, 13))
    return f"(day >= 1 and day <= get(array(0, {month_lengths}), month))"


def _date_sql(year: int) -> str:
    return f"if({_valid_date_sql(year)}, make_date({year}, month, day), null)"


def _valid_clock_sql(time_col: str) -> str:
    return f"({time_col} between 0 and 235959 and {time_col} % 10000 < 6000 and {time_col} % 100 < 60)"


def clock_seconds_sql(time_col: str) -> str:
    """Return SQL that converts an ``HHmmss`` column to seconds since midnight."""
    seconds = f"{time_col} div 10000 * 3600 + {time_col} div 100 % 100 * 60 + {time_col} % 100"
    return f"if({_valid_clock_sql(time_col)}, {seconds}, null)"


def has_valid_date(year: int) -> Column:
    """True if ``month`` and ``day`` form a valid date in ``year``; otherwise false or null."""
    return F.expr(_valid_date_sql(year))


def is_valid_clock(time_col: str) -> Column:
    """True if an ``HHmmss`` column is a valid time of day; otherwise false or null."""
    return F.expr(_valid_clock_sql(time_col))


def format_clock(time_col: str) -> Column:
    """Format an ``HHmmss`` column as ``HH:mm:ss``, e.g. 500 becomes ``00:05:00``."""
    # An array lookup is several times faster than string formatting.
    padded_lookup = F.split(
        F.lit(" ".join(f"{number:02d}" for number in range(60))), " "
    )
    numbers = (
        F.expr(f"int({time_col} div {divisor} % 100)") for divisor in (10000, 100, 1)
    )
    parts = (F.get(padded_lookup, number) for number in numbers)
    return F.when(is_valid_clock(time_col), F.concat_ws(":", *parts))


def reading_date(year: int) -> Column:
    """Return the start date of a reading."""
    return F.expr(_date_sql(year))


def month_day() -> Column:
    """Combine ``month`` and ``day`` into an unvalidated sort key, e.g. 1 December is 1201."""
    return F.expr("month * 100L + day")


def start_epoch_hour(year: int) -> Column:
    """Return the epoch hour in which a reading starts."""
    hours = f"unix_date({_date_sql(year)}) * 24L + start_time div 10000"
    return F.when(is_valid_clock("start_time"), F.expr(hours))


def start_epoch_second(year: int) -> Column:
    """Return the epoch second at which a reading starts."""
    midnight = f"unix_date({_date_sql(year)}) * {SECONDS_PER_DAY}L"
    return F.expr(f"{midnight} + {clock_seconds_sql('start_time')}")


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the start of an epoch hour as a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + epoch_hour.cast("interval hour")


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Convert an epoch hour to a date."""
    return F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))


def hour_of_day(epoch_hour: Column) -> Column:
    """Return the hour of day (0-23) for an epoch hour."""
    return F.pmod(epoch_hour, 24)


def hour_of_week(epoch_hour: Column) -> Column:
    """Return an index (0-167) that identifies the weekday and hour of day of an epoch hour."""
    return F.pmod(epoch_hour, HOURS_PER_WEEK)


def epoch_second_to_timestamp(epoch_second: Column) -> Column:
    """Convert an epoch second to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + epoch_second.cast("interval second")


def timestamp_to_epoch_second(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to an epoch second."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(date_col) + 1


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or wall-clock timestamp."""
    return F.trunc(timestamp.cast("date"), "week")

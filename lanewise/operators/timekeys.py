"""Format clock times and derive the hour and day keys that reports group by."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions import times
from lanewise.schema import DEFAULT_YEAR

_CLOCK_COLUMNS = {"start_time": "start_clock", "end_time": "end_clock"}


def decode_clock_times(readings: DataFrame) -> DataFrame:
    """Replace integer times with ``start_clock`` and ``end_clock`` strings, null if invalid."""
    decoded = readings.withColumns(
        {column: times.format_clock(column) for column in _CLOCK_COLUMNS}
    )
    return decoded.withColumnsRenamed(_CLOCK_COLUMNS)


def day_bucket(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add ``reading_date``, null if the month or day is missing or invalid."""
    return readings.withColumn("reading_date", times.reading_date(year))


def hour_bucket(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add ``hour_start``, the start time truncated to the hour, null if missing or invalid."""
    return readings.withColumn(
        "hour_start", times.epoch_hour_to_timestamp(times.start_epoch_hour(year))
    )


def month_day_key(readings: DataFrame) -> DataFrame:
    """Add ``month_day``, such as 1201 for 1 December."""
    return readings.withColumn("month_day", times.month_day())


def clean_clock_times(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add day, hour and month-day keys to every reading and format its clock times as strings."""
    keyed_readings = readings.transform(day_bucket, year).transform(hour_bucket, year)
    return keyed_readings.transform(month_day_key).transform(decode_clock_times)


def filter_valid_dates(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Filter to readings with a valid date and add ``reading_date``."""
    return day_bucket(readings.filter(times.has_valid_date(year)), year)


def filter_valid_start_times(
    readings: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Filter to readings with a valid date and start time.

    Adds ``reading_date``, ``hour_of_day``, and the start time as ``hour_no`` and ``second_no`` (see
    ``functions.times``). Spark prunes any of these columns that are unused.
    """
    return filter_valid_dates(
        readings.filter(times.is_valid_clock("start_time")), year
    ).withColumns(
        {
            "hour_of_day": F.expr("int(start_time div 10000)"),
            "hour_no": times.start_epoch_hour(year),
            "second_no": times.start_epoch_second(year),
        }
    )


def sort_by_time(
    df: DataFrame, time_column: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``time_column`` with nulls last, using the ``ties`` columns as tiebreakers."""
    return df.orderBy(F.asc_nulls_last(time_column), *ties)

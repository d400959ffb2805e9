"""Reports that profile the readings' columns or add derived keys."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import columns, sites, timekeys
from lanewise.plans.sql_terms import (
    READING_DATE,
    SITE_KEY,
    START_TIMESTAMP,
    parse_clock_sql,
)
from lanewise.schema import DEFAULT_YEAR, FEED_FIELDS
from lanewise.sources.tables import load_readings, table_path

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
        count(*) - count("{name}") AS n_null FROM lane_readings"""
    for name, dtype in FEED_FIELDS.items()
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data type and null count of each column in the readings."""
    return columns.column_profile(
        spark.read.parquet(table_path(data_dir, "lane_readings"))
    )


TIME_COLUMNS_SQL = """
SELECT date, time, start_time, end_time, cst_time, month, day FROM lane_readings"""


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven date and time columns from the readings."""
    return columns.time_columns(load_readings(spark, data_dir))


_CLOCK_TEXT = f"""reading_id, device_id, detector_id, lane_id, link_direction, status, date, time,
    ({parse_clock_sql("start_time")})::VARCHAR AS start_clock, ({parse_clock_sql("end_time")})::VARCHAR AS end_clock,
    cst_time, month, day, lane_count, lane_occupancy, lane_speed,
    small_class_count, medium_class_count, large_class_count, received_at"""
_DAY_KEY = f"{READING_DATE} AS reading_date"
_HOUR_KEY = f"date_trunc('hour', {START_TIMESTAMP}) AS hour_start"
_MONTH_DAY_KEY = "month::BIGINT * 100 + day AS month_day"

DECODE_CLOCK_TIMES_SQL = f"SELECT {_CLOCK_TEXT} FROM lane_readings"


def decode_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the readings' integer-encoded start and end times to time strings."""
    return timekeys.decode_clock_times(load_readings(spark, data_dir))


DAY_BUCKET_SQL = f"SELECT *, {_DAY_KEY} FROM lane_readings"


def day_bucket(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Add a ``reading_date`` column to the readings."""
    return timekeys.day_bucket(load_readings(spark, data_dir), year)


HOUR_BUCKET_SQL = f"SELECT *, {_HOUR_KEY} FROM lane_readings"


def hour_bucket(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Add ``hour_start``, each reading's start timestamp truncated to the hour."""
    return timekeys.hour_bucket(load_readings(spark, data_dir), year)


MONTH_DAY_KEY_SQL = f"SELECT *, {_MONTH_DAY_KEY} FROM lane_readings"


def month_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``month_day``, a sortable MMDD integer key, to the readings."""
    return timekeys.month_day_key(load_readings(spark, data_dir))


CLEAN_CLOCK_TIMES_SQL = f"""
SELECT {_CLOCK_TEXT}, {_DAY_KEY}, {_HOUR_KEY}, {_MONTH_DAY_KEY} FROM lane_readings"""


def clean_clock_times(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Convert start and end times to strings and add the date, hour and month-day keys."""
    return timekeys.clean_clock_times(load_readings(spark, data_dir), year)


DEVICE_SITE_KEY_SQL = f"""
SELECT *, string_split(device_id, '-')[1] AS device_part_0,
    string_split(device_id, '-')[2] AS device_part_1,
    string_split(device_id, '-')[3] AS device_part_2, {SITE_KEY} AS site_key
FROM lane_readings"""


def device_site_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the device ID components and site key to the readings."""
    return sites.with_site_key(load_readings(spark, data_dir))

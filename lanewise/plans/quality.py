"""Data quality reports on internally inconsistent readings."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import audits
from lanewise.plans.sql_terms import (
    CLASS_MISMATCH,
    FAILED,
    KEYED_READINGS,
    OCCUPANCY_MISMATCH,
    parse_clock_sql,
)
from lanewise.schema import DEFAULT_YEAR
from lanewise.sources.tables import load_readings

_CLASS_MEANS = """avg(small_class_count) AS avg_small, avg(medium_class_count) AS avg_medium,
    avg(large_class_count) AS avg_large"""

ZERO_OCCUPANCY_SQL = "SELECT * FROM lane_readings WHERE lane_occupancy = 0"


def zero_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with zero occupancy."""
    return audits.zero_occupancy(load_readings(spark, data_dir))


ZERO_COUNT_SQL = "SELECT * FROM lane_readings WHERE lane_count = 0"


def zero_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a vehicle count of zero."""
    return audits.zero_count(load_readings(spark, data_dir))


OCCUPANCY_MISMATCHES_SQL = f"SELECT * FROM lane_readings WHERE {OCCUPANCY_MISMATCH}"


def occupancy_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that report vehicles but zero occupancy."""
    return audits.filter_occupancy_mismatches(load_readings(spark, data_dir))


CLASS_MISMATCHES_SQL = f"SELECT * FROM lane_readings WHERE {CLASS_MISMATCH}"


def class_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that report size-class counts but a vehicle count of zero."""
    return audits.filter_class_mismatches(load_readings(spark, data_dir))


SUSPECT_READINGS_SQL = f"""
SELECT *, coalesce(lane_occupancy = 0, false) AS zero_occupancy,
    coalesce(lane_count = 0, false) AS zero_count, {OCCUPANCY_MISMATCH} AS occupancy_mismatch,
    {CLASS_MISMATCH} AS class_mismatch, {FAILED} AS sensor_failure
FROM lane_readings
WHERE zero_occupancy OR zero_count OR occupancy_mismatch OR class_mismatch OR sensor_failure"""


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that fail a data quality check, with a flag column for each check."""
    return audits.suspect_readings(load_readings(spark, data_dir))


ZERO_OCCUPANCY_BY_COUNT_SQL = f"""
SELECT lane_count, count(*) AS n FROM ({ZERO_OCCUPANCY_SQL}) GROUP BY ALL"""


def zero_occupancy_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-occupancy readings, grouped by vehicle count."""
    return audits.zero_occupancy_by_count(load_readings(spark, data_dir))


ZERO_OCCUPANCY_BY_DIRECTION_SQL = f"""
SELECT link_direction, count(*) AS n FROM ({ZERO_OCCUPANCY_SQL}) GROUP BY ALL"""


def zero_occupancy_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-occupancy readings per direction."""
    return audits.zero_occupancy_by_direction(load_readings(spark, data_dir))


OCCUPANCY_MISMATCH_BY_DEVICE_SQL = f"""
SELECT device_id, count(*) AS n FROM ({OCCUPANCY_MISMATCHES_SQL}) GROUP BY ALL"""


def occupancy_mismatch_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupancy mismatches (vehicles with zero occupancy) per device."""
    return audits.occupancy_mismatch_by_device(load_readings(spark, data_dir))


MISMATCH_DEVICE_COUNT_SQL = f"""
SELECT count(*) AS n_devices FROM ({OCCUPANCY_MISMATCH_BY_DEVICE_SQL})"""


def mismatch_device_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices with at least one occupancy mismatch."""
    return audits.mismatch_device_count(load_readings(spark, data_dir))


TOP_MISMATCH_DEVICES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, device_id NULLS LAST))::INTEGER AS rank, device_id, n,
    count(*) OVER () AS n_devices
FROM ({OCCUPANCY_MISMATCH_BY_DEVICE_SQL}) QUALIFY rank <= 10"""


def top_mismatch_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the most occupancy mismatches."""
    return audits.top_mismatch_devices(load_readings(spark, data_dir))


ZERO_OCCUPANCY_AUDIT_SQL = f"""
SELECT 'lane_count' AS breakdown, lane_count::VARCHAR AS group_value, n
FROM ({ZERO_OCCUPANCY_BY_COUNT_SQL})
UNION ALL SELECT 'link_direction', * FROM ({ZERO_OCCUPANCY_BY_DIRECTION_SQL})
UNION ALL SELECT 'device_id', * FROM ({OCCUPANCY_MISMATCH_BY_DEVICE_SQL})"""


def zero_occupancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-occupancy readings by vehicle count and by direction, and mismatches by device."""
    return audits.zero_occupancy_audit(load_readings(spark, data_dir))


ZERO_COUNT_CLASS_MEANS_SQL = f"""
SELECT link_direction, {_CLASS_MEANS} FROM ({ZERO_COUNT_SQL}) GROUP BY ALL"""


def zero_count_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean size-class counts per direction for readings with a vehicle count of zero."""
    return audits.zero_count_class_means(load_readings(spark, data_dir))


CLASS_MISMATCH_BY_DEVICE_SQL = f"""
SELECT device_id, count(*) AS n FROM ({CLASS_MISMATCHES_SQL}) GROUP BY ALL"""


def class_mismatch_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count size-class mismatches per device, sorted by count in descending order."""
    return audits.class_mismatch_by_device(load_readings(spark, data_dir))


ZERO_COUNT_AUDIT_SQL = f"""
SELECT 'link_direction' AS breakdown, link_direction AS group_value, count(*) AS n, {_CLASS_MEANS}
FROM ({ZERO_COUNT_SQL}) GROUP BY link_direction
UNION ALL
SELECT 'device_id', device_id, count(*), {_CLASS_MEANS}
FROM ({CLASS_MISMATCHES_SQL}) GROUP BY device_id"""


def zero_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize zero-count readings by direction and size-class mismatches by device."""
    return audits.zero_count_audit(load_readings(spark, data_dir))


DEVICE_QUALITY_SCORECARD_SQL = f"""
WITH flagged AS (
    SELECT reading_id, device_id, {FAILED} AS failed, {OCCUPANCY_MISMATCH} AS no_occupancy,
        {CLASS_MISMATCH} AS no_count,
        lane_count IS NULL OR lane_occupancy IS NULL OR lane_speed IS NULL AS incomplete
    FROM lane_readings)
SELECT device_id, count(DISTINCT reading_id) AS n_readings, count(*) - n_readings AS n_copies,
    count(DISTINCT reading_id) FILTER (failed) AS n_failed,
    count(DISTINCT reading_id) FILTER (no_occupancy) AS n_occupancy_mismatch,
    count(DISTINCT reading_id) FILTER (no_count) AS n_class_mismatch,
    count(DISTINCT reading_id) FILTER (incomplete) AS n_incomplete,
    count(DISTINCT reading_id) FILTER (NOT (failed OR no_occupancy OR no_count OR incomplete))
        / n_readings AS clean_share
FROM flagged GROUP BY device_id"""


def device_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-device maintenance scorecard of duplicates, failures, mismatches and nulls."""
    return audits.device_quality_scorecard(load_readings(spark, data_dir))


TIME_FIELD_AUDIT_SQL = f"""
SELECT device_id, count(*) AS n, count(*) FILTER (reading_date IS NULL) AS n_bad_date,
    count(*) FILTER ({parse_clock_sql("start_time")} IS NULL OR {parse_clock_sql("end_time")} IS NULL) AS n_bad_clock,
    count(start) FILTER (date <> strftime(start, '%Y%m%d')::INTEGER OR time <> start_time)
        AS n_date_time_off,
    count(*) FILTER (date_trunc('second', cst_time) <> start) AS n_stamp_off,
    count(*) FILTER (received_at > start + INTERVAL 24 HOUR) AS n_late
FROM {KEYED_READINGS} GROUP BY device_id"""


def time_field_audit(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count invalid or inconsistent dates and times, and late-arriving readings, per device."""
    return audits.time_field_audit(load_readings(spark, data_dir), year)

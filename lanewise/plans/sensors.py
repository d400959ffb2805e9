"""Reports on sensor failures and outages."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import reliability
from lanewise.plans.sql_terms import (
    VALID_DATE_READINGS,
    FAILED,
    KEYED_READINGS,
    VALID_START_READINGS,
)
from lanewise.schema import DEFAULT_YEAR
from lanewise.sources.tables import load_readings

SENSOR_FAILURES_SQL = f"SELECT * FROM lane_readings WHERE {FAILED}"


def sensor_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that report a sensor failure."""
    return reliability.sensor_failures(load_readings(spark, data_dir))


STATUS_DISTRIBUTION_SQL = "SELECT status, count(*) AS n FROM lane_readings GROUP BY ALL"


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per status."""
    return reliability.status_distribution(load_readings(spark, data_dir))


FAILURES_PER_DAY_SQL = f"""
SELECT month::BIGINT * 100 + day AS month_day, count(*) AS n
FROM ({SENSOR_FAILURES_SQL}) GROUP BY ALL"""


def failures_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed readings per day, in calendar order."""
    return reliability.failures_per_day(load_readings(spark, data_dir))


SENSOR_FAILURE_REPORT_SQL = f"""
SELECT 'failure_day' AS breakdown, status, month, day, count(*) AS n
FROM ({SENSOR_FAILURES_SQL}) GROUP BY status, month, day
UNION ALL SELECT 'status', status, NULL, NULL, n FROM ({STATUS_DISTRIBUTION_SQL})"""


def sensor_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per status and failed readings per day."""
    return reliability.sensor_failure_report(load_readings(spark, data_dir))


FAILURE_RATE_BY_SITE_SQL = f"""
SELECT grain, group_key, count(*) AS n, count(*) FILTER ({FAILED}) AS n_failed,
    n_failed / n AS failure_rate
FROM (SELECT 'site' AS grain, site_key AS group_key, status FROM {KEYED_READINGS}
      UNION ALL SELECT 'unit_type', string_split(site_key, '-')[1], status FROM {KEYED_READINGS})
GROUP BY grain, group_key"""


def failure_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per site and per unit type."""
    return reliability.failure_rate_by_site(load_readings(spark, data_dir))


SENSOR_HEALTH_TREND_SQL = f"""
WITH days AS (
    SELECT device_id, reading_date - DATE '1970-01-01' AS day_no, count(*) AS n,
        count(*) FILTER ({FAILED}) AS n_failed
    FROM {VALID_DATE_READINGS} GROUP BY ALL),
devices AS (
    SELECT device_id, count(*) AS n_days, sum(n_failed) / sum(n) AS failure_rate,
        regr_slope(n_failed / n, day_no) AS fitted
    FROM days GROUP BY ALL)
SELECT * EXCLUDE (fitted),
    CASE WHEN n_days < 2 THEN NULL WHEN abs(fitted) < 1e-12 THEN 0 ELSE fitted END AS slope,
    coalesce(slope > 0.001, false) AS needs_maintenance
FROM devices"""


def sensor_health_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Flag devices for maintenance when their daily failure rate is rising."""
    return reliability.sensor_health_trend(load_readings(spark, data_dir), year)


def approx_failing_detectors(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate distinct counts of reporting and failing detectors per day, week and month."""
    return reliability.approx_failing_detectors(load_readings(spark, data_dir), year)


def _lane_runs_sql(state: str) -> str:
    """Build gaps-and-islands SQL over each lane's readings, ordered by start time.

    Within a lane, ``state`` and ``run`` together identify a run of consecutive readings.
    """
    return f"""(
    SELECT *, lead(start) OVER lane AS next_start,
        row_number() OVER lane
        - row_number() OVER (PARTITION BY detector_id, lane_id, {state} ORDER BY start) AS run
    FROM (FROM {VALID_START_READINGS} WHERE detector_id IS NOT NULL AND lane_id IS NOT NULL
          QUALIFY row_number()
              OVER (PARTITION BY detector_id, lane_id, start ORDER BY reading_id DESC) = 1)
    WINDOW lane AS (PARTITION BY detector_id, lane_id ORDER BY start))"""


_RUN_COLUMNS = """detector_id, lane_id, min(start) AS first_start, max(start) AS last_start,
    count(*) AS n_readings"""

FAILURE_EPISODES_SQL = f"""
SELECT {_RUN_COLUMNS}, last(next_start ORDER BY start) AS recovered_at
FROM {_lane_runs_sql(FAILED)} WHERE {FAILED} GROUP BY detector_id, lane_id, run"""


def failure_episodes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return runs of consecutive failures per lane, with their length and recovery time."""
    return reliability.failure_episodes(load_readings(spark, data_dir), year)


_MEASURES = "lane_count, lane_occupancy, lane_speed"

STUCK_SENSOR_RUNS_SQL = f"""
SELECT {_RUN_COLUMNS}, {_MEASURES} FROM {_lane_runs_sql(_MEASURES)}
WHERE lane_count > 0 AND lane_occupancy IS NOT NULL AND lane_speed IS NOT NULL
GROUP BY detector_id, lane_id, run, {_MEASURES} HAVING count(*) >= 6"""


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find periods in which a lane's sensor was stuck reporting the same values."""
    return reliability.stuck_sensor_runs(load_readings(spark, data_dir), year)


REPORTING_GAPS_SQL = f"""
SELECT device_id, start AS last_seen,
    lead(start) OVER (PARTITION BY device_id ORDER BY start) AS next_seen,
    date_diff('second', last_seen, next_seen) AS gap_seconds
FROM {VALID_START_READINGS} WHERE device_id IS NOT NULL QUALIFY gap_seconds > 7200"""


def reporting_gaps(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find gaps of over two hours in a device's readings to detect outages ``status`` misses."""
    return reliability.reporting_gaps(load_readings(spark, data_dir), year)

"""Reports that run the incremental and streaming jobs on archived data, each with fresh state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs import backfill
from lanewise.jobs.corrections import CorrectedReadings
from lanewise.jobs.day_totals import DayTotals
from lanewise.jobs.incremental import IncrementalJob, split_by_arrival_time
from lanewise.plans.forecasts import detector_hours_sql
from lanewise.plans.loading import CHECKED_LINES, LOAD_READING_FILES_SQL
from lanewise.plans.sql_terms import (
    VALID_DATE_READINGS,
    FAILED,
    HAS_MEASURED_SPEED,
    DISTINCT_VALID_START_READINGS,
    WEIGHTED_MEAN_SPEED,
)
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR, MEASUREMENT_KEY
from lanewise.sources.tables import load_readings, load_table, table_path
from lanewise.sources.workspace import scratch_dir
from lanewise.streaming.congestion import SiteCongestion
from lanewise.streaming.failures import DeviceHealth, FailureAlerts
from lanewise.streaming.feed import replay, stream_deliveries, stream_readings
from lanewise.streaming.ingest import FileIngest
from lanewise.streaming.volume import ForecastDeviation, HourlyTrend

BATCHES = 3

_KEY = ", ".join(MEASUREMENT_KEY)
_IDENTIFIED = " AND ".join(f"{name} IS NOT NULL" for name in MEASUREMENT_KEY)


def _replay_readings(job: IncrementalJob, data_dir: str) -> DataFrame:
    return replay(job, stream_readings, table_path(data_dir, "lane_readings"), BATCHES)


UPSERT_CORRECTED_READINGS_SQL = f"""
SELECT * FROM lane_readings WHERE {_IDENTIFIED}
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, reading_id DESC) = 1"""


def upsert_corrected_readings(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Upsert batches in arrival order and return the latest version of each measurement."""
    job = CorrectedReadings(spark, scratch_dir(spark, "corrected-readings"), year)
    return job.apply(*split_by_arrival_time(load_readings(spark, data_dir), BATCHES))


BACKFILL_FROM_FILES_SQL = f"""
SELECT lines.* FROM ({LOAD_READING_FILES_SQL}) AS lines
JOIN reading_files USING (file_id) ANTI JOIN lane_readings USING ({_KEY}) WHERE {_IDENTIFIED}
QUALIFY row_number()
    OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1"""


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements from the downloaded logs that are missing from the live feed."""
    return backfill.backfill_from_files(
        load_table(spark, data_dir, "reading_files"),
        load_readings(spark, data_dir),
        scratch_dir(spark, "backfill"),
    )


INCREMENTAL_DAY_TOTALS_SQL = f"""
SELECT detector_id, reading_date, count(*) AS n_readings, sum(lane_speed)::BIGINT AS total_speed,
    sum(lane_count)::BIGINT AS total_count, sum(lane_occupancy)::BIGINT AS total_occupancy,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM {VALID_DATE_READINGS}) GROUP BY ALL"""


def incremental_day_totals(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Incrementally aggregate daily totals per detector, processing batches in arrival order."""
    job = DayTotals(spark, scratch_dir(spark, "day-totals"), year)
    return job.apply(*split_by_arrival_time(load_readings(spark, data_dir), BATCHES))


STREAM_FILE_INGEST_SQL = f"""
WITH contents AS (
    SELECT file_name, min(file_id) AS file_id, count(*) AS n FROM reading_files
    GROUP BY file_name, content),
counts AS (
    SELECT file_id, count(*) FILTER (is_accepted) AS good, count(*) FILTER (NOT is_accepted) AS bad,
        sum(lane_count) FILTER (is_accepted) AS vehicles
    FROM {CHECKED_LINES} GROUP BY ALL)
SELECT file_name, sum(n)::BIGINT AS n_deliveries, count(*) AS n_loaded,
    coalesce(sum(good), 0)::BIGINT AS n_accepted, coalesce(sum(bad), 0)::BIGINT AS n_rejected,
    sum(vehicles)::BIGINT AS total_count
FROM contents LEFT JOIN counts USING (file_id) GROUP BY file_name"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports, skipping duplicate deliveries, and return the load log per file name."""
    job = FileIngest(spark, scratch_dir(spark, "file-ingest"))
    return replay(
        job, stream_deliveries, table_path(data_dir, "reading_files"), BATCHES
    )


STREAM_HOURLY_TREND_SQL = f"""
SELECT hour_start, count(DISTINCT [detector_id]) AS n_detectors,
    sum(lane_count)::BIGINT AS total_count, total_count / n_detectors AS avg_total_count
FROM {DISTINCT_VALID_START_READINGS} WHERE lane_count IS NOT NULL GROUP BY hour_start"""


def stream_hourly_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Stream the readings and return the final hourly volume trend."""
    job = HourlyTrend(spark, scratch_dir(spark, "hourly-trend"), year)
    return _replay_readings(job, data_dir)


STREAM_DEVICE_HEALTH_SQL = f"""
SELECT device_id, count(*) AS n_readings, count(*) FILTER ({FAILED}) AS n_failed,
    max(start) AS last_start, last(status ORDER BY start, reading_id) AS last_status,
    max(start) FILTER (NOT {FAILED}) AS last_healthy_start
FROM {DISTINCT_VALID_START_READINGS} WHERE device_id IS NOT NULL GROUP BY device_id"""


def stream_device_health(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Stream the readings and return the final health status of each device."""
    job = DeviceHealth(spark, scratch_dir(spark, "device-health"), year)
    return _replay_readings(job, data_dir)


STREAM_FAILURE_ALERTS_SQL = f"""
WITH failures AS (
    SELECT device_id, start, coalesce(start > INTERVAL 90 MINUTE
        + lag(start) OVER (PARTITION BY device_id ORDER BY start), true) AS begins
    FROM {DISTINCT_VALID_START_READINGS} WHERE {FAILED} AND device_id IS NOT NULL)
SELECT device_id, first_start, max(start) AS last_start, count(*) AS n_failed
FROM (SELECT *, max(if(begins, start, NULL)) OVER (PARTITION BY device_id ORDER BY start)
      AS first_start FROM failures)
GROUP BY ALL"""


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sessionize streamed failures into incidents so that each fault raises only one alert."""
    job = FailureAlerts(spark, scratch_dir(spark, "failure-alerts"), year)
    return _replay_readings(job, data_dir)


STREAM_SITE_CONGESTION_SQL = f"""
WITH periods AS (
    SELECT *, hour_start - to_hours(unnest([0, 1, 2])) AS period_start FROM {DISTINCT_VALID_START_READINGS}
    WHERE {HAS_MEASURED_SPEED} AND site_key IS NOT NULL),
positions AS (
    SELECT DISTINCT ON (site_id) * FROM site_locations
    WHERE isfinite(latitude) AND isfinite(longitude) ORDER BY latitude, longitude)
SELECT site_key, period_start, {WEIGHTED_MEAN_SPEED} AS avg_speed,
    sum(lane_count)::BIGINT AS total_count, latitude, longitude
FROM periods LEFT JOIN positions ON site_key = site_id GROUP BY ALL HAVING avg_speed < 45"""


def stream_site_congestion(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return congested sites and their coordinates per three-hour sliding window of the stream."""
    locations = load_table(spark, data_dir, "site_locations")
    job = SiteCongestion(
        spark, scratch_dir(spark, "site-congestion"), year, locations=locations
    )
    return _replay_readings(job, data_dir)


STREAM_FORECAST_DEVIATION_SQL = f"""
WITH hours AS {detector_hours_sql(DISTINCT_VALID_START_READINGS)}
SELECT detector_id, hour_start, actual, expected, if(actual < expected, 'low', 'high') AS deviation
FROM hours
JOIN (SELECT detector_id, slot, avg(actual) AS expected FROM hours WHERE is_history GROUP BY ALL)
    USING (detector_id, slot)
WHERE NOT is_history AND expected > 0 AND actual NOT BETWEEN expected / 2 AND expected * 2"""


def stream_forecast_deviation(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
    history_dir: str | None = None,
) -> DataFrame:
    """Return streamed hourly detector volumes far above or below the calendar forecast.

    Set ``history_dir`` to load the readings before the cutoff from a separate data directory.
    """
    job = ForecastDeviation(
        spark, scratch_dir(spark, "forecast-deviation"), year, cutoff
    )
    job.learn(load_readings(spark, history_dir or data_dir))
    return _replay_readings(job, data_dir)

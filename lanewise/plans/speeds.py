"""Reports on speed and congestion."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import congestion
from lanewise.plans.sql_terms import (
    VALID_DATE_READINGS,
    KEYED_READINGS,
    HAS_MEASURED_SPEED,
    VALID_START_READINGS,
    WEIGHTED_MEAN_SPEED,
)
from lanewise.schema import DEFAULT_YEAR
from lanewise.sources.tables import load_readings

PERSISTENT_CONGESTION_SQL = f"""
SELECT site_key, count(*) AS n_days, count(*) FILTER (speed < 45) AS n_slow_days,
    2 * n_slow_days >= n_days AS is_persistent
FROM (SELECT site_key, reading_date, {WEIGHTED_MEAN_SPEED} AS speed
      FROM {VALID_DATE_READINGS} WHERE {HAS_MEASURED_SPEED} GROUP BY ALL)
GROUP BY site_key"""


def persistent_congestion(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Flag sites that are congested on at least half of their observed days."""
    return congestion.persistent_congestion(load_readings(spark, data_dir), year)


CONGESTION_EPISODES_SQL = f"""
WITH slow AS (
    SELECT site_key, hour_start, {WEIGHTED_MEAN_SPEED} AS speed, sum(lane_count) AS vehicles
    FROM {VALID_START_READINGS} WHERE {HAS_MEASURED_SPEED} AND site_key IS NOT NULL GROUP BY ALL HAVING speed < 45),
beginnings AS (
    SELECT site_key, hour_start AS first_hour FROM slow
    EXCEPT SELECT site_key, hour_start + INTERVAL 1 HOUR FROM slow)
SELECT slow.site_key, first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
    sum(vehicles)::BIGINT AS total_count, min(speed) AS min_speed
FROM slow ASOF JOIN beginnings ON slow.site_key = beginnings.site_key AND hour_start >= first_hour
GROUP BY ALL"""


def congestion_episodes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each site's congestion episodes with their time range, duration and vehicle count."""
    return congestion.congestion_episodes(load_readings(spark, data_dir), year)


SPEED_OCCUPANCY_CURVE_SQL = f"""
SELECT site_key, lane_occupancy // 5 * 5 AS occupancy_band, count(*) AS n,
    quantile_cont(lane_speed::DOUBLE, 0.25) AS speed_q1, median(lane_speed::DOUBLE) AS speed_median,
    quantile_cont(lane_speed::DOUBLE, 0.75) AS speed_q3
FROM {KEYED_READINGS} WHERE {HAS_MEASURED_SPEED} AND lane_occupancy BETWEEN 0 AND 100 GROUP BY ALL"""


def speed_occupancy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed quartiles per site and occupancy band."""
    return congestion.speed_occupancy_curve(load_readings(spark, data_dir))


def approx_site_speed_quantiles(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute approximate speed quantiles per site and day."""
    return congestion.approx_site_speed_quantiles(load_readings(spark, data_dir), year)


SPEED_VOLUME_CORRELATION_SQL = """
SELECT CASE grouping(lane_id) WHEN 0 THEN 'lane' ELSE 'all' END AS scope, detector_id, lane_id,
    count(*) AS n,
    CASE WHEN count(DISTINCT lane_speed) > 1 AND count(DISTINCT lane_count) > 1
        THEN corr(lane_speed, lane_count) END AS pearson_r
FROM lane_readings WHERE lane_speed IS NOT NULL AND lane_count IS NOT NULL
GROUP BY GROUPING SETS ((detector_id, lane_id), ())"""


def speed_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between speed and vehicle count, per lane and overall."""
    return congestion.speed_volume_correlation(load_readings(spark, data_dir))

"""Reports on traffic volume over time and its recurring patterns."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import patterns, timekeys, trends
from lanewise.plans.spread import flag_outliers_sql
from lanewise.plans.sql_terms import (
    CLASS_MISMATCH,
    CLASSIFIED_TOTAL,
    VALID_DATE_READINGS,
    DAY_TOTALS,
    FAILED,
    KEYED_READINGS,
    OCCUPANCY_MISMATCH,
    VALID_START_READINGS,
)
from lanewise.schema import CLASS_COUNTS, DEFAULT_YEAR
from lanewise.sources.tables import load_readings

HOURLY_DETECTOR_VOLUME_SQL = f"""
SELECT hour_start, detector_id, sum(lane_count)::BIGINT AS total_count FROM {KEYED_READINGS} GROUP BY ALL"""


def hourly_detector_volume(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum vehicle counts by detector and hour."""
    return trends.hourly_detector_volume(load_readings(spark, data_dir), year)


HOURLY_VOLUME_TREND_SQL = f"""
SELECT hour_start, avg(total_count) AS avg_total_count FROM ({HOURLY_DETECTOR_VOLUME_SQL})
WHERE hour_start IS NOT NULL GROUP BY ALL ORDER BY hour_start"""


def hourly_volume_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Average the hourly vehicle counts across detectors."""
    return trends.hourly_volume_trend(load_readings(spark, data_dir), year)


DETECTOR_DAY_TOTALS_SQL = f"SELECT * FROM {DAY_TOTALS}"


def detector_day_totals(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum speed, vehicle count and occupancy by detector and day."""
    return trends.detector_day_totals(load_readings(spark, data_dir), year)


CHRONOLOGICAL_SQL = (
    f"SELECT * FROM {DAY_TOTALS} ORDER BY reading_date, detector_id NULLS FIRST"
)


def chronological(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return detector-day totals sorted by date for time series charts."""
    totals = detector_day_totals(spark, data_dir, year)
    return timekeys.sort_by_time(totals, "reading_date", ties=["detector_id"])


def _daily_trend_sql(*kinds: str) -> str:
    sums = ", ".join(f"sum({trends.TOTALS[kind]}) AS total_{kind}" for kind in kinds)
    means = ", ".join(f"avg(total_{kind}) AS avg_total_{kind}" for kind in kinds)
    return f"""SELECT reading_date, {means}
    FROM (SELECT reading_date, detector_id, {sums} FROM {KEYED_READINGS} GROUP BY ALL) GROUP BY ALL"""


DAILY_TRAFFIC_TRENDS_SQL = _daily_trend_sql(
    "count", "small", "medium", "large", "occupancy", "speed"
)


def daily_traffic_trends(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Average the daily vehicle, size class, occupancy and speed totals across detectors."""
    return trends.daily_traffic_trends(load_readings(spark, data_dir), year)


DAILY_VOLUME_TREND_SQL = _daily_trend_sql("count")


def daily_volume_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Average the daily vehicle counts across detectors."""
    return trends.daily_traffic_trends(load_readings(spark, data_dir), year, ["count"])


DAILY_CLASS_TREND_SQL = _daily_trend_sql("small", "medium", "large")


def daily_class_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Average the daily small, medium and large vehicle counts across detectors."""
    return trends.daily_traffic_trends(
        load_readings(spark, data_dir), year, list(CLASS_COUNTS)
    )


DAILY_OCCUPANCY_TREND_SQL = _daily_trend_sql("occupancy")


def daily_occupancy_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Average the daily occupancy totals across detectors."""
    return trends.daily_traffic_trends(
        load_readings(spark, data_dir), year, ["occupancy"]
    )


DAILY_SPEED_TREND_SQL = _daily_trend_sql("speed")


def daily_speed_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Average the daily speed totals across detectors."""
    return trends.daily_traffic_trends(load_readings(spark, data_dir), year, ["speed"])


CLEANED_DAILY_TREND_SQL = f"""
WITH sound AS (
    SELECT DISTINCT * FROM {VALID_DATE_READINGS}
    WHERE NOT ({FAILED} OR {OCCUPANCY_MISMATCH} OR {CLASS_MISMATCH})),
totals AS (
    SELECT stage, reading_date, detector_id, count(*) AS n, sum(lane_count) AS total
    FROM (SELECT 'raw' AS stage, reading_date, detector_id, lane_count FROM {VALID_DATE_READINGS}
          UNION ALL SELECT 'clean', reading_date, detector_id, lane_count
          FROM ({flag_outliers_sql("sound")}) WHERE total_outliers = 0)
    GROUP BY ALL)
SELECT reading_date, (sum(n) FILTER (stage = 'raw'))::BIGINT AS n_raw,
    coalesce(sum(n) FILTER (stage = 'clean'), 0)::BIGINT AS n_clean,
    avg(total) FILTER (stage = 'raw') AS raw_avg_total_count,
    avg(total) FILTER (stage = 'clean') AS clean_avg_total_count
FROM totals GROUP BY reading_date"""


def cleaned_daily_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare the daily volume trend before and after removing duplicates, faults and outliers."""
    return trends.cleaned_daily_trend(load_readings(spark, data_dir), year)


SITE_WEEKLY_TREND_SQL = f"""
WITH days AS (
    SELECT site_key, reading_date, sum(lane_count)::BIGINT AS total_count FROM {VALID_DATE_READINGS}
    WHERE site_key IS NOT NULL AND lane_count IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT days.*, days.reading_date - other.reading_date AS back, other.total_count AS earlier
    FROM days JOIN days AS other USING (site_key))
SELECT site_key, reading_date, total_count, avg(earlier) FILTER (back BETWEEN 0 AND 6) AS avg_7d,
    (count(*) FILTER (back BETWEEN 0 AND 6))::INTEGER AS n_days_7d,
    total_count / nullif(max(earlier) FILTER (back = 7), 0) AS week_ratio
FROM pairs GROUP BY site_key, reading_date, total_count"""


def site_weekly_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute each site's daily volume, 7-day rolling average and week-over-week ratio."""
    return trends.site_weekly_trend(load_readings(spark, data_dir), year)


CALENDAR_VOLUME_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {part}(start)::INTEGER AS bucket, count(*) AS n,
        avg(lane_count) AS avg_count FROM {VALID_START_READINGS} GROUP BY bucket"""
    for grain, part in {"hour": "hour", "weekday": "isodow", "month": "month"}.items()
)


def calendar_volume_profile(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the average lane count by hour of day, by weekday and by month."""
    return patterns.calendar_volume_profile(load_readings(spark, data_dir), year)


OCCUPANCY_PROFILE_SQL = f"""
SELECT isodow(start)::INTEGER AS iso_weekday, hour(start)::INTEGER AS hour_of_day,
    avg(lane_occupancy) AS avg_occupancy
FROM {VALID_START_READINGS} GROUP BY ALL"""


def occupancy_profile(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the average occupancy for each weekday and hour of day."""
    return patterns.occupancy_profile(load_readings(spark, data_dir), year)


PEAK_OCCUPANCY_HOURS_SQL = f"""
SELECT DISTINCT ON (detector_id, lane_id) * FROM (
    SELECT detector_id, lane_id, hour(start)::INTEGER AS hour_of_day,
        sum(lane_occupancy) / count(*) AS avg_occupancy
    FROM {VALID_START_READINGS} WHERE lane_occupancy IS NOT NULL GROUP BY ALL)
ORDER BY avg_occupancy DESC, hour_of_day"""


def peak_occupancy_hours(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the hour of day with the highest average occupancy for each lane."""
    return patterns.peak_occupancy_hours(load_readings(spark, data_dir), year)


VEHICLE_MIX_BY_HOUR_SQL = f"""
SELECT hour(start)::INTEGER AS hour_of_day,
    coalesce(sum(small_class_count), 0) / nullif({CLASSIFIED_TOTAL}, 0) AS small_share,
    coalesce(sum(medium_class_count), 0) / nullif({CLASSIFIED_TOTAL}, 0) AS medium_share,
    coalesce(sum(large_class_count), 0) / nullif({CLASSIFIED_TOTAL}, 0) AS large_share
FROM {VALID_START_READINGS} GROUP BY hour_of_day"""


def vehicle_mix_by_hour(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the shares of small, medium and large vehicles by hour of day."""
    return patterns.vehicle_mix_by_hour(load_readings(spark, data_dir), year)


LARGE_VEHICLE_SITES_SQL = f"""
SELECT (row_number() OVER (ORDER BY large_share DESC, site_key))::INTEGER AS rank, * FROM (
    SELECT site_key, coalesce(sum(large_class_count), 0)::BIGINT AS n_large,
        {CLASSIFIED_TOTAL}::BIGINT AS n_classified, n_large / n_classified AS large_share
    FROM {KEYED_READINGS} WHERE site_key IS NOT NULL GROUP BY site_key HAVING n_classified > 0)
QUALIFY rank <= 10"""


def large_vehicle_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sites by share of large vehicles."""
    return patterns.large_vehicle_sites(load_readings(spark, data_dir))

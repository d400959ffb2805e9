"""Traffic trends: per-detector totals and their averages across detectors.

A trend is the mean of per-detector *sums*, not of individual readings. Detectors with no readings
in a period are excluded rather than counted as zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import times
from lanewise.functions.conditions import null_as_false, is_faulty
from lanewise.functions.devices import site_key
from lanewise.operators.outliers import flag_outliers, iqr_fences
from lanewise.operators.timekeys import (
    sort_by_time,
    filter_valid_dates,
    day_bucket,
    filter_valid_start_times,
)
from lanewise.schema import CLASS_COUNTS, DEFAULT_YEAR, MEASURES

# Source column to sum for each kind of total.
TOTALS = {
    "count": "lane_count",
    **CLASS_COUNTS,
    "occupancy": "lane_occupancy",
    "speed": "lane_speed",
}
MAIN_TOTALS = ("speed", "count", "occupancy")


def total_columns(kinds: Sequence[str] = MAIN_TOTALS) -> list[Column]:
    """Build sum expressions aliased ``total_<kind>`` for the given keys of ``TOTALS``."""
    return [F.sum(TOTALS[kind]).alias(f"total_{kind}") for kind in kinds]


def hourly_detector_volume(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum vehicle counts per hour and detector. Readings with no valid start get a null hour."""
    return (
        readings.groupBy(
            times.start_epoch_hour(year).alias("hour_start"), "detector_id"
        )
        .agg(*total_columns(["count"]))
        .withColumn("hour_start", times.epoch_hour_to_timestamp(F.col("hour_start")))
    )


def hourly_volume_trend(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Average hourly volume across detectors, in chronological order."""
    trend = (
        filter_valid_start_times(readings, year)
        .groupBy("hour_no", "detector_id")
        .agg(*total_columns(["count"]))
        .groupBy("hour_no")
        .agg(F.avg("total_count").alias("avg_total_count"))
        .select(
            times.epoch_hour_to_timestamp(F.col("hour_no")).alias("hour_start"),
            "avg_total_count",
        )
    )
    return sort_by_time(trend, "hour_start")


def detector_day_totals(
    readings: DataFrame, year: int = DEFAULT_YEAR, kinds: Sequence[str] = MAIN_TOTALS
) -> DataFrame:
    """Compute totals per detector and day. Readings with no valid date get a null date."""
    by_detector_day = day_bucket(readings, year).groupBy("detector_id", "reading_date")
    return by_detector_day.agg(*total_columns(kinds))


def daily_traffic_trends(
    readings: DataFrame, year: int = DEFAULT_YEAR, kinds: Sequence[str] = tuple(TOTALS)
) -> DataFrame:
    """Average daily totals across detectors, computing all ``kinds`` in a single pass."""
    means = (F.avg(f"total_{kind}").alias(f"avg_total_{kind}") for kind in kinds)
    return (
        detector_day_totals(readings, year, kinds).groupBy("reading_date").agg(*means)
    )


def cleaned_daily_trend(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute the daily volume trend with and without duplicates, faulty readings and outliers.

    IQR fences are computed after removing duplicates and faulty readings.
    """
    dated_readings = filter_valid_dates(readings, year).withColumn(
        "faulty", null_as_false(is_faulty())
    )
    # A filter on these two counts cannot be pushed below the aggregation. The fences and the trend
    # therefore share the aggregation, and the readings are scanned and deduplicated once.
    deduplicated = dated_readings.groupBy(
        "reading_id", "reading_date", "detector_id", *MEASURES
    ).agg(F.count("*").alias("copies"), F.count_if("faulty").alias("faulty_copies"))
    is_valid = F.expr("faulty_copies < copies")
    flagged = flag_outliers(
        deduplicated, fences=iqr_fences(deduplicated.filter(is_valid))
    )
    is_clean = is_valid & F.expr("total_outliers = 0")
    return (
        flagged.groupBy("reading_date", "detector_id")
        .agg(
            F.sum("copies").alias("n_raw"),
            F.count_if(is_clean).alias("n_clean"),
            F.expr("sum(lane_count * copies) as raw_total"),
            F.sum(F.when(is_clean, F.col("lane_count"))).alias("clean_total"),
        )
        .groupBy("reading_date")
        .agg(
            F.sum("n_raw").alias("n_raw"),
            F.sum("n_clean").alias("n_clean"),
            F.avg("raw_total").alias("raw_avg_total_count"),
            F.avg("clean_total").alias("clean_avg_total_count"),
        )
    )


def site_weekly_trend(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute each site's daily volume, seven-day rolling average and week-over-week ratio."""
    site_window = Window.partitionBy("site_key").orderBy("day_no")
    rolling_window = site_window.rangeBetween(-6, 0)
    volume_7d_ago = F.max("total_count").over(site_window.rangeBetween(-7, -7))
    return (
        filter_valid_dates(readings, year)
        .withColumn("site_key", site_key())
        .filter("site_key is not null and lane_count is not null")
        .groupBy("site_key", "reading_date")
        .agg(*total_columns(["count"]))
        .withColumn("day_no", F.unix_date("reading_date"))
        .withColumns(
            {
                "avg_7d": F.avg("total_count").over(rolling_window),
                "n_days_7d": F.count("*").over(rolling_window).cast("int"),
                "week_ratio": F.try_divide("total_count", volume_7d_ago),
            }
        )
        .drop("day_no")
    )

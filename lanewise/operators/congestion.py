"""Congestion detection and analysis of the relationship between speed and traffic load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.conditions import has_measured_speed
from lanewise.functions.devices import site_key
from lanewise.functions.numeric import mean_vehicle_speed, pearson
from lanewise.functions.times import epoch_hour_to_timestamp
from lanewise.operators.grouping import aggregate_with_grand_total
from lanewise.operators.quantiles import interpolated_quantiles, value_counts
from lanewise.operators.timekeys import filter_valid_dates, filter_valid_start_times
from lanewise.schema import DEFAULT_YEAR, LANE_KEY, SLOW_SPEED


def filter_speed_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a measured speed and add their ``site_key``."""
    return readings.filter(has_measured_speed()).withColumn("site_key", site_key())


def persistent_congestion(
    readings: DataFrame,
    year: int = DEFAULT_YEAR,
    speed_threshold: float = SLOW_SPEED,
    min_fraction: float = 0.5,
) -> DataFrame:
    """Count slow days per site and flag sites that are slow on at least ``min_fraction`` of days."""
    return (
        filter_speed_readings(filter_valid_dates(readings, year))
        .groupBy("site_key", "reading_date")
        .agg((mean_vehicle_speed() < speed_threshold).alias("is_slow"))
        .groupBy("site_key")
        .agg(F.count("*").alias("n_days"), F.count_if("is_slow").alias("n_slow_days"))
        .withColumn(
            "is_persistent", F.col("n_slow_days") >= F.col("n_days") * min_fraction
        )
    )


def congestion_episodes(
    readings: DataFrame, year: int = DEFAULT_YEAR, speed_threshold: float = SLOW_SPEED
) -> DataFrame:
    """Group each site's consecutive slow hours into episodes and count the vehicles affected."""
    slow_hours = (
        filter_speed_readings(filter_valid_start_times(readings, year))
        .filter("site_key is not null")
        .groupBy("site_key", "hour_no")
        .agg(
            mean_vehicle_speed().alias("speed"),
            F.sum("lane_count").alias("total_count"),
        )
        .filter(F.col("speed") < speed_threshold)
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive slow hours.
    row_number = F.row_number().over(Window.partitionBy("site_key").orderBy("hour_no"))
    return (
        slow_hours.withColumn("episode", F.col("hour_no") - row_number)
        .groupBy("site_key", "episode")
        .agg(
            epoch_hour_to_timestamp(F.min("hour_no")).alias("first_hour"),
            epoch_hour_to_timestamp(F.max("hour_no")).alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.sum("total_count").alias("total_count"),
            F.min("speed").alias("min_speed"),
        )
        .drop("episode")
    )


def speed_occupancy_curve(readings: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute exact speed quartiles per site and occupancy band."""
    speeds = (
        filter_speed_readings(readings)
        .filter("lane_occupancy between 0 and 100")
        .selectExpr(
            "site_key",
            f"int(lane_occupancy - lane_occupancy % {band_width}) as occupancy_band",
            "lane_speed as value",
        )
    )
    group_cols = ["site_key", "occupancy_band"]
    quartiles = {"speed_q1": 0.25, "speed_median": 0.5, "speed_q3": 0.75}
    return interpolated_quantiles(
        value_counts(speeds, group_cols), group_cols, quartiles
    )


def approx_site_speed_quantiles(
    readings: DataFrame, year: int = DEFAULT_YEAR, accuracy: int = 500
) -> DataFrame:
    """Compute approximate 15th, 50th and 85th percentile speeds per site and day.

    The rank error is at most n / ``accuracy``.
    """
    quantiles = {"speed_p15": 0.15, "speed_p50": 0.5, "speed_p85": 0.85}
    speeds = F.percentile_approx("lane_speed", list(quantiles.values()), accuracy)
    return (
        filter_speed_readings(filter_valid_dates(readings, year))
        .groupBy("site_key", "reading_date")
        .agg(
            F.count("*").alias("n"),
            *(speeds[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def speed_volume_correlation(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of speed and vehicle count, per lane and overall."""
    non_null_df = readings.filter("lane_speed is not null and lane_count is not null")
    agg_exprs = [
        F.count("lane_speed").alias("n"),
        pearson("lane_speed", "lane_count").alias("pearson_r"),
    ]
    return aggregate_with_grand_total(non_null_df, LANE_KEY, "lane", agg_exprs)

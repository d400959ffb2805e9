"""Time-of-day and calendar patterns in volume, occupancy and vehicle mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.devices import site_key
from lanewise.functions.numeric import class_total, classified_total
from lanewise.functions.times import iso_weekday
from lanewise.operators.grouping import rank_top_k, explode_breakdowns
from lanewise.operators.timekeys import filter_valid_start_times
from lanewise.schema import CLASS_COUNTS, DEFAULT_YEAR, LANE_KEY


def calendar_volume_profile(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute the mean vehicle count per reading by hour of day, by weekday and by month."""
    hourly_totals = (
        filter_valid_start_times(readings, year)
        .groupBy("reading_date", "hour_of_day")
        .agg(
            F.count("*").alias("n"),
            F.count("lane_count").alias("n_counted"),
            F.sum("lane_count").alias("total_count"),
        )
    )
    grains = {
        "hour": F.col("hour_of_day"),
        "weekday": iso_weekday("reading_date"),
        "month": F.month("reading_date"),
    }
    return (
        explode_breakdowns(hourly_totals, grains, "grain", "bucket")
        .groupBy("grain", "bucket")
        .agg(
            F.sum("n").alias("n"),
            F.expr("try_divide(sum(total_count), sum(n_counted)) as avg_count"),
        )
    )


def occupancy_profile(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute the mean occupancy for each weekday and hour of day."""
    return (
        filter_valid_start_times(readings, year)
        .groupBy(iso_weekday("reading_date").alias("iso_weekday"), "hour_of_day")
        .agg(F.avg("lane_occupancy").alias("avg_occupancy"))
    )


def peak_occupancy_hours(
    readings: DataFrame, year: int = DEFAULT_YEAR, k: int = 1
) -> DataFrame:
    """Return each lane's top ``k`` hours of day by mean occupancy; ties go to the earlier hour."""
    rank_window = Window.partitionBy(*LANE_KEY).orderBy(
        F.desc("avg_occupancy"), "hour_of_day"
    )
    return (
        filter_valid_start_times(readings, year)
        .filter("lane_occupancy is not null")
        .groupBy(*LANE_KEY, "hour_of_day")
        .agg(F.avg("lane_occupancy").alias("avg_occupancy"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .drop("place")
    )


def vehicle_mix_by_hour(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute each size class's share of all classified vehicles, by hour of day."""
    shares = (
        F.try_divide(class_total(size), classified_total()).alias(f"{size}_share")
        for size in CLASS_COUNTS
    )
    return filter_valid_start_times(readings, year).groupBy("hour_of_day").agg(*shares)


def large_vehicle_sites(readings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` sites with the highest share of large vehicles."""
    sites = (
        readings.groupBy(site_key().alias("site_key"))
        .agg(
            class_total("large").alias("n_large"),
            classified_total().alias("n_classified"),
        )
        .filter("site_key is not null and n_classified > 0")
        .withColumn("large_share", F.expr("n_large / n_classified"))
    )
    return rank_top_k(sites, [F.desc("large_share"), F.asc("site_key")], k)

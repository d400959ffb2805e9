"""Streaming detection of sites with sustained congestion, with coordinates for mapping."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numeric import is_finite, vehicle_speed_sum
from lanewise.functions.times import epoch_hour_to_timestamp
from lanewise.jobs.incremental import AdditiveAggregationJob
from lanewise.operators.congestion import filter_speed_readings
from lanewise.operators.grouping import sum_by
from lanewise.operators.sizing import repartition_by_row_count
from lanewise.operators.timekeys import filter_valid_start_times
from lanewise.schema import SLOW_SPEED
from lanewise.sources.store import TableStore
from lanewise.streaming.feed import week_partition


def _deduplicate_site_locations(locations: DataFrame) -> DataFrame:
    """Return one position per site, keeping the smallest finite (latitude, longitude) pair."""
    return (
        locations.filter(is_finite("latitude") & is_finite("longitude"))
        .groupBy(F.col("site_id").alias("site_key"))
        .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
    )


@dataclass
class SiteCongestion(AdditiveAggregationJob):
    """Report sliding windows in which a site's average speed is low, with the site's position.

    Windows are ``hours`` long and slide by one hour. A window is retracted if late readings raise
    its average to ``slow_speed`` or above. Only hourly sums are stored. Windows and positions are
    computed at read time, so corrections to ``locations`` also apply to past windows.
    """

    table = "site_hours"
    dealt_by = ("site_key", "hour_no")

    locations: DataFrame = field(kw_only=True, compare=False)
    hours: int = 3
    slow_speed: float = SLOW_SPEED

    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        speeds = filter_speed_readings(
            filter_valid_start_times(readings, self.year)
        ).filter("site_key is not null")
        return speeds, ["site_key", "hour_no", "lane_count", "lane_speed"]

    def add(self, store: TableStore, readings: DataFrame) -> None:
        hourly_totals = readings.groupBy("site_key", "hour_no").agg(
            vehicle_speed_sum().alias("speed_sum"),
            F.sum("lane_count").alias("total_count"),
        )
        store.accumulate(
            self.table,
            hourly_totals,
            lambda df: sum_by(df, "site_key", "hour_no"),
            week_partition("hour_no"),
        )

    def result(self) -> DataFrame:
        window_starts = F.expr(
            f"explode(sequence(hour_no - {self.hours - 1}, hour_no))"
        )
        hourly_totals = super().result()
        # Hours per site are bounded, which limits skew, and the window sums need no further shuffle.
        by_site = repartition_by_row_count(
            hourly_totals, ["site_key"], hourly_totals.count() * self.hours
        )
        windows = by_site.withColumn("period_no", window_starts).drop("hour_no")
        congested = (
            sum_by(windows, "site_key", "period_no")
            .withColumn("avg_speed", F.expr("speed_sum / total_count"))
            .filter(F.col("avg_speed") < self.slow_speed)
        )
        return congested.join(
            _deduplicate_site_locations(self.locations), "site_key", "left"
        ).select(
            "site_key",
            epoch_hour_to_timestamp(F.col("period_no")).alias("period_start"),
            "avg_speed",
            "total_count",
            "position.*",
        )

"""Streaming hourly volumes: the trend across detectors and deviations from the forecast."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.times import hour_of_week
from lanewise.jobs.incremental import AdditiveAggregationJob
from lanewise.operators.forecasting import is_before, with_hour_start
from lanewise.operators.grouping import sum_by
from lanewise.operators.joins import null_safe_anti_join
from lanewise.operators.timekeys import filter_valid_start_times
from lanewise.schema import DEFAULT_CUTOFF
from lanewise.sources.store import TableStore, get_partition_values
from lanewise.streaming.feed import week_partition

_COLUMNS = ["detector_id", "hour_no", "lane_count"]


def _sum_by_detector_hour(rows: DataFrame) -> DataFrame:
    return sum_by(rows.select(*_COLUMNS), "detector_id", "hour_no")


def _sum_by_hour(rows: DataFrame) -> DataFrame:
    return sum_by(rows, "hour_no")


class HourlyTrend(AdditiveAggregationJob):
    """Track the average hourly vehicle count per detector, updating it as late readings arrive."""

    table = "trend"
    dealt_by = ("detector_id", "hour_no")

    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        return (
            filter_valid_start_times(readings, self.year).filter(
                "lane_count is not null"
            ),
            _COLUMNS,
        )

    def add(self, store: TableStore, readings: DataFrame) -> None:
        week = week_partition("hour_no")
        previous_snapshot = self.store()
        new_detector_hours = totals = store.accumulate(
            "totals", readings, _sum_by_detector_hour, week
        )
        if "totals" in previous_snapshot:
            existing_totals = previous_snapshot.read(
                "totals", get_partition_values(totals, week)
            )
            new_detector_hours = null_safe_anti_join(
                existing_totals, totals, ["detector_id", "hour_no"]
            )
        deltas = new_detector_hours.selectExpr(
            "hour_no", "1L as n_detectors", "0L as total_count"
        ).union(totals.selectExpr("hour_no", "0L", "lane_count"))
        store.accumulate(self.table, deltas, _sum_by_hour)

    def result(self) -> DataFrame:
        trend = with_hour_start(_sum_by_hour(super().result()))
        return trend.withColumn("avg_total_count", F.expr("total_count / n_detectors"))


@dataclass
class ForecastDeviation(AdditiveAggregationJob):
    """Flag detector-hours whose volume deviates from the baseline for that weekday and hour.

    Hours from ``cutoff`` onward are flagged if they are more than ``factor`` times higher or lower
    than the baseline. Stored totals are evaluated at read time, so late readings can retract a
    flag. Call ``learn`` first.
    """

    table = "totals"
    dealt_by = ("detector_id", "hour_no")

    cutoff: date = DEFAULT_CUTOFF
    factor: float = 2.0

    def learn(self, history: DataFrame) -> None:
        """Store each detector's pre-cutoff mean volume per hour of week, unless already stored."""
        training_df = self._counts(history).filter(is_before(self.cutoff))
        baseline = (
            _sum_by_detector_hour(
                training_df.select("reading_id", *_COLUMNS).distinct()
            )
            .groupBy(
                "detector_id", hour_of_week(F.col("hour_no")).alias("hour_of_week")
            )
            .agg(F.avg("lane_count").alias("expected"))
        )
        self.claim_root()
        with self.store() as store:
            if "expected" not in store:
                store.append("expected", baseline.filter("expected > 0"))

    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        return self._counts(readings).filter(~is_before(self.cutoff)), _COLUMNS

    def add(self, store: TableStore, readings: DataFrame) -> None:
        store.accumulate(
            self.table, readings, _sum_by_detector_hour, week_partition("hour_no")
        )

    def result(self) -> DataFrame:
        actual = F.col("lane_count")
        expected = F.col("expected")
        deviation = F.when(actual < expected / self.factor, "low").when(
            actual > expected * self.factor, "high"
        )
        return (
            _sum_by_detector_hour(super().result())
            .withColumn("hour_of_week", hour_of_week(F.col("hour_no")))
            .join(self.store().read("expected"), ["detector_id", "hour_of_week"])
            .withColumns({"actual": actual, "deviation": deviation})
            .filter("deviation is not null")
            .select("detector_id", "hour_no", "actual", "expected", "deviation")
            .transform(with_hour_start)
        )

    def _counts(self, readings: DataFrame) -> DataFrame:
        return filter_valid_start_times(readings, self.year).dropna(
            subset=["detector_id", "lane_count"]
        )

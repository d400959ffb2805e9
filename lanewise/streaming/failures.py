"""Streaming sensor health monitoring: per-device status and failure incidents."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.conditions import null_as_false, is_failed, is_healthy
from lanewise.functions.times import SECONDS_PER_HOUR, epoch_second_to_timestamp
from lanewise.jobs.incremental import AdditiveAggregationJob
from lanewise.operators.runs import aggregate_event_spans, merge_spans
from lanewise.operators.timekeys import filter_valid_start_times
from lanewise.sources.store import TableStore
from lanewise.streaming.feed import week_partition


def _merge_device_health(entries: DataFrame) -> DataFrame:
    return entries.groupBy("device_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_failed").alias("n_failed"),
        F.max("latest").alias("latest"),
        F.max("last_healthy").alias("last_healthy"),
    )


class DeviceHealth(AdditiveAggregationJob):
    """Track each device's latest status, last healthy time and failure count.

    Readings are ordered by event time (their start), so late data never overwrites a newer status.
    """

    table = "board"
    # Salt the key to spread a hot device across tasks without a partial aggregate in every task.
    dealt_by = ("device_id", "pmod(xxhash64(reading_id), 32)")

    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        valid_readings = filter_valid_start_times(readings, self.year).filter(
            "device_id is not null"
        )
        return valid_readings, ["device_id", "second_no", "status"]

    def add(self, store: TableStore, readings: DataFrame) -> None:
        updates = readings.select(
            "device_id",
            F.lit(1).alias("n_readings"),
            null_as_false(is_failed()).cast("int").alias("n_failed"),
            F.struct("second_no", "reading_id", "status").alias("latest"),
            F.when(is_healthy(), F.col("second_no")).alias("last_healthy"),
        )
        store.accumulate(self.table, updates, _merge_device_health)

    def result(self) -> DataFrame:
        device_health = _merge_device_health(super().result())
        return device_health.select(
            "device_id",
            "n_readings",
            "n_failed",
            epoch_second_to_timestamp(F.col("latest.second_no")).alias("last_start"),
            F.col("latest.status").alias("last_status"),
            epoch_second_to_timestamp(F.col("last_healthy")).alias(
                "last_healthy_start"
            ),
        )


@dataclass
class FailureAlerts(AdditiveAggregationJob):
    """Sessionize each device's failures into incidents, so that one fault raises one alert.

    An incident ends after more than ``quiet_time`` without a failure. Only its time span and count
    are stored, which is enough to extend it or to merge two incidents bridged by a late failure.
    """

    table = "incidents"

    quiet_time: timedelta = timedelta(minutes=90)

    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        failures = (
            filter_valid_start_times(readings, self.year)
            .filter(is_failed())
            .filter("device_id is not null")
        )
        return failures, ["device_id", "second_no"]

    def add(self, store: TableStore, readings: DataFrame) -> None:
        spans = aggregate_event_spans(readings, ["device_id"], self._max_gap)
        end_week = week_partition(f"last_second / {SECONDS_PER_HOUR}")
        store.accumulate(self.table, spans, self._united, end_week)

    def result(self) -> DataFrame:
        incidents = self._united(super().result())
        return incidents.select(
            "device_id",
            epoch_second_to_timestamp(F.col("first_second")).alias("first_start"),
            epoch_second_to_timestamp(F.col("last_second")).alias("last_start"),
            F.col("n").alias("n_failed"),
        )

    @property
    def _max_gap(self) -> int:
        return int(self.quiet_time.total_seconds())

    def _united(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["device_id"], self._max_gap)

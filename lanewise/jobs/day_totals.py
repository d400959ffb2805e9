"""Daily totals per detector, updated incrementally from new and late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.jobs.incremental import AdditiveAggregationJob
from lanewise.operators.timekeys import filter_valid_dates
from lanewise.operators.trends import total_columns
from lanewise.schema import MEASURES
from lanewise.sources.store import TableStore

_KEY_COLUMNS = ("detector_id", "reading_date")
_SUM_COLUMNS = ("n_readings", "total_speed", "total_count", "total_occupancy")


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return totals.groupBy(*_KEY_COLUMNS).agg(
        *sums, F.max("last_received_at").alias("last_received_at")
    )


class DayTotals(AdditiveAggregationJob):
    """Maintains totals per detector and day. Each batch updates only the dates it contains."""

    table = "day_totals"

    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        return filter_valid_dates(readings, self.year), [*_KEY_COLUMNS, *MEASURES]

    def add(self, store: TableStore, readings: DataFrame) -> None:
        totals = readings.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("n_readings"),
            *total_columns(),
            F.max("received_at").alias("last_received_at"),
        )
        store.accumulate(self.table, totals, _aggregate_totals, F.col("reading_date"))

    def result(self) -> DataFrame:
        return _aggregate_totals(super().result())

"""Base classes and helpers for jobs that update stored tables incrementally, batch by batch."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, fields
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.conditions import null_as_false
from lanewise.functions.times import (
    timestamp_to_epoch_second,
    epoch_second_to_timestamp,
)
from lanewise.operators import sizing
from lanewise.schema import DEFAULT_YEAR
from lanewise.sources.filesystem import Folder
from lanewise.sources.store import TableStore


def _get_arrival_bounds(df: DataFrame, *extra_aggs: Column) -> tuple:
    """Return the ``received_at`` bounds in epoch seconds, followed by the ``extra_aggs`` values.

    The bounds are padded by one second on each side.
    """
    bounds = (
        timestamp_to_epoch_second(agg_func("received_at"))
        for agg_func in (F.min, F.max)
    )
    min_second, max_second, *agg_values = df.agg(*bounds, *extra_aggs).first()
    return (
        (0, 0, *agg_values)
        if min_second is None
        else (min_second - 1, max_second + 1, *agg_values)
    )


def _filter_received_between(df: DataFrame, start: int, end: int) -> DataFrame:
    start_ts, end_ts = (
        epoch_second_to_timestamp(F.lit(second)) for second in (start, end)
    )
    return df.filter(
        (F.col("received_at") >= start_ts) & (F.col("received_at") < end_ts)
    )


def deduplicate_across_batches(
    store: TableStore, state_table: str, df: DataFrame, key: str
) -> DataFrame:
    """Return rows whose ``key`` is in no earlier batch, and record their keys in ``state_table``.

    Rows with the same key are exact duplicates, so they share ``received_at``. The state table
    stores only these two columns and is partitioned by each batch's arrival time range. A batch is
    checked only against overlapping partitions, so the cost does not grow with the table's history.
    """
    return _deduplicate_with_size_hint(store, state_table, df, key)[0]


def _deduplicate_with_size_hint(
    store: TableStore, state_table: str, df: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Like ``deduplicate_across_batches``, but also return a row count for sizing partitions."""
    extra_aggs = F.count("*"), F.expr(f"approx_top_k(`{key}`, 100)")
    batch_start, batch_end, n_rows, top_keys = _get_arrival_bounds(df, *extra_aggs)
    if hot_keys := [value for value, count in top_keys if count > sizing.TASK_ROWS]:
        # Hot keys would skew their partitions, so deduplicate them map-side first.
        is_hot_key = null_as_false(F.col(key).isin(hot_keys))
        df = df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())

    def overlaps_batch(partition: str) -> bool:
        start, end = map(int, partition.split("_"))
        return start < batch_end and end > batch_start

    if overlapping := list(filter(overlaps_batch, store.partitions(state_table))):
        seen_keys = _filter_received_between(
            store.read(state_table, overlapping), batch_start, batch_end
        ).select(key)
        # Adjacent batches overlap by only a few keys; broadcast them to avoid shuffling the batch.
        if (n_seen := seen_keys.count()) <= sizing.TASK_ROWS:
            seen_keys = F.broadcast(seen_keys)
        else:
            n_rows = max(n_rows, n_seen)
            df = sizing.repartition_by_row_count(df, [key], n_rows)
            seen_keys = sizing.repartition_by_row_count(seen_keys, [key], n_rows).hint(
                "shuffle_hash"
            )
        df = df.join(seen_keys, key, "left_anti").select(*df.columns)
    new_keys = sizing.repartition_by_row_count(
        df.select(key, "received_at"), [key], n_rows
    )
    store.append(
        state_table, new_keys.distinct(), partition=f"{batch_start}_{batch_end}"
    )
    return df, n_rows


def split_by_arrival_time(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` equal ``received_at`` ranges using pushdown filters."""
    lower_bound, upper_bound = _get_arrival_bounds(df)
    boundaries = [
        lower_bound + (upper_bound - lower_bound) * index // n_batches
        for index in range(n_batches + 1)
    ]
    return [
        _filter_received_between(df, start, end) for start, end in pairwise(boundaries)
    ]


@dataclass
class IncrementalJob(ABC):
    """Base class for jobs that maintain tables in the store at ``root``. Batches commit atomically.

    Subclasses must make ``update`` idempotent. A job can then be stopped at any point and any
    batch can be replayed, either manually or by ``streaming.feed.start_stream``.
    """

    table: ClassVar[str]

    spark: SparkSession = field(compare=False)
    root: str = field(compare=False)
    year: int = DEFAULT_YEAR

    def claim_root(self) -> None:
        """Fail if the stored tables were built by another job type or with different settings."""
        settings = {
            job_field.name: getattr(self, job_field.name)
            for job_field in fields(self)
            if job_field.compare
        }
        Folder(self.spark, self.root).claim(job=type(self).__name__, **settings)

    def store(self) -> TableStore:
        """Return the job's table store as of the last committed batch."""
        return TableStore(self.spark, self.root)

    def has_started(self) -> bool:
        """Return whether a batch has been committed, so that ``result`` is available."""
        return self.table in self.store()

    def result(self) -> DataFrame:
        """Return the job's main output table."""
        return self.store().read(self.table)

    def select(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Stateless, so it also works on a stream."""
        return df

    @abstractmethod
    def update(self, store: TableStore, batch: DataFrame) -> None:
        """Merge a batch returned by ``select`` into the tables."""

    def commit(self, batch: DataFrame) -> None:
        """Run ``update`` in a single transaction."""
        self.claim_root()
        with self.store() as store:
            self.update(store, batch)

    def apply(self, *batches: DataFrame) -> DataFrame:
        """Merge the source batches in order and return the ``result``."""
        for batch in batches:
            self.commit(self.select(batch))
        return self.result()


class AdditiveAggregationJob(IncrementalJob):
    """Base class for additive aggregations, which must count each ``reading_id`` exactly once.

    ``dealt_by`` lists the SQL expressions used to repartition readings before ``add``. The
    partition count scales with batch size, so ``add`` can group by them in bounded memory.
    """

    dealt_by: ClassVar[tuple[str, ...]] = ()

    def select(self, df: DataFrame) -> DataFrame:
        filtered_df, columns = self.inputs(df)
        return filtered_df.select("reading_id", "received_at", *columns)

    def update(self, store: TableStore, batch: DataFrame) -> None:
        new_df, n_rows = _deduplicate_with_size_hint(
            store, "counted_readings", batch, "reading_id"
        )
        deduplicated_df = sizing.repartition_by_row_count(
            new_df, ["reading_id"], n_rows
        ).distinct()
        if self.dealt_by:
            deduplicated_df = sizing.repartition_by_row_count(
                deduplicated_df, list(map(F.expr, self.dealt_by)), n_rows
            )
        self.add(store, deduplicated_df)

    @abstractmethod
    def inputs(self, readings: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the readings to aggregate and the names of the columns that ``add`` uses."""

    @abstractmethod
    def add(self, store: TableStore, readings: DataFrame) -> None:
        """Merge new, deduplicated readings into the tables."""

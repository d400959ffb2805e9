"""Utilities for running Python in Spark tasks with a small, stable memory footprint."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
Built = TypeVar("Built")

SLICE_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MiB, unless a limit is already configured.

    Each batch is copied several times in transit to Python. All copies are off-heap, where executor
    memory is most constrained.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``use_small_batches`` to jobs run inside the context, restoring the config on exit."""
    was_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    use_small_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def release_memory() -> None:
    """Release this worker's unused memory to the operating system.

    Spark reuses Python workers, so memory their allocators retain from one job counts against the
    executor in all later jobs. Arrow's default memory pool retains the most, so it is replaced with
    the system pool.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def iter_slices(batch: Batch, max_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        middle = len(batch) // 2
        yield from iter_slices(batch.slice(0, middle), max_bytes)
        yield from iter_slices(batch.slice(middle), max_bytes)
    elif len(batch):
        yield batch


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or combine the input batches into batches of up to ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in iter_slices(batch, max_bytes)
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on input slices of about 1 MiB."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.array(func(chunk), arrow_type)
        release_memory()

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF in every filter using it.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Built:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_resource

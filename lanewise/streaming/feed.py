"""Streaming sources for readings and delivered files, and helpers to run jobs on them."""

import math
import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lanewise.functions.times import epoch_hour_to_date, week_start
from lanewise.jobs.incremental import IncrementalJob
from lanewise.schema import FEED_FIELDS, to_ddl
from lanewise.sources.files import MAX_WHOLE_FILE_BYTES, read_file_splits

FILES_PER_BATCH = 1000
# Spark skips files more than maxFileAge older than the newest, so make it effectively unlimited.
_MAX_FILE_AGE = f"{100_000 * 366}d"

StreamSource = Callable[[SparkSession, str, int], DataFrame]


def week_partition(epoch_hour_sql: str) -> Column:
    """Return the weekly state partition for an epoch hour given as a SQL expression.

    Late readings touch recent weeks in every batch anyway, so daily partitions would only add files.
    """
    return week_start(epoch_hour_to_date(F.expr(epoch_hour_sql)))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def stream_readings(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream readings from the Parquet files that land in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(FEED_FIELDS))
        .parquet(folder)
    )


def stream_deliveries(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream files of any size as they land in ``folder``; see ``sources.files.read_file_splits``."""
    return read_file_splits(
        _create_stream_reader(spark, files_per_batch), folder, whole_bytes
    )


def start_stream(
    job: IncrementalJob,
    stream: DataFrame,
    trigger_interval: str | None = None,
    name: str = "feed",
) -> StreamingQuery:
    """Start a query that runs ``job`` on ``stream``, resuming from its checkpoint for ``name``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    ends after processing all available data. If it stops after committing a batch but before
    checkpointing it, the batch is replayed and the job deduplicates its rows.
    """
    job.claim_root()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        job.select(stream)
        .writeStream.foreachBatch(lambda batch, _: job.commit(batch))
        .option("checkpointLocation", f"{job.root}/{name}_progress")
        .trigger(**trigger)
        .start()
    )


def replay(
    job: IncrementalJob, source: StreamSource, path: str, batches: int = 3
) -> DataFrame:
    """Replay the archived table at ``path`` through ``job`` in at most ``batches`` micro-batches.

    Use this to backfill a new view before running ``start_stream`` on the live feed. ``source`` is
    ``stream_readings`` or ``stream_deliveries``. Returns the job's result.
    """
    files = job.spark.read.parquet(path).inputFiles()
    parent_dir, basename = posixpath.split(path)
    if [unquote(posixpath.basename(file)) for file in files] == [basename]:
        # The file stream source rejects a single file path but accepts a glob that matches it.
        path = posixpath.join(parent_dir, f"[{basename[0]}]{basename[1:]}")
    stream = source(job.spark, path, math.ceil(len(files) / batches))
    start_stream(job, stream, name="archive").awaitTermination()
    return job.result()

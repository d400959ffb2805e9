"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local_mode = sc.master == "local" or sc.master.startswith("local[")
        if not shared_dir and not is_local_mode:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="lanewise-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage.

    Shuffle files are cleaned up immediately. Spark would otherwise leave them on executor disks
    until a later garbage collection, letting them accumulate across the steps of a job.
    """
    _checkpoint_dir(rows.sparkSession)
    source_df = rows.select("*")
    checkpointed_df = source_df.checkpoint()
    source_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table.

    This is a compressed, columnar alternative to ``checkpoint`` for large rows. Extra arguments to
    the function are partition columns. Tables are written to a new scratch directory, which is
    deleted when the context exits.
    """
    temp_dir = scratch_dir(spark, "tables")

    def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        # By default, Parquet buffers 100 rows, however large, before its first page size check.
        writer = rows.write.option("parquet.page.size.row.check.min", 1)
        writer.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

"""Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses rows if a job fails midway. Instead, every write goes to a new
directory, and a small versioned manifest then lists the directories in each table. A job that
fails before publishing its manifest leaves the tables unchanged. Only one writer at a time is
supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.sources.filesystem import Folder

_PARTITION_COLUMN = "partition"
_MAX_VERSIONS = 2**24
MERGE_AFTER = 16


def _manifest_name(version: int) -> str:
    return f"manifest-{version:08d}.json"


def get_partition_values(rows: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition values of ``rows`` as sorted strings."""
    values_df = (
        rows.select(partition.alias("label")).distinct().selectExpr("string(label)")
    )
    return sorted(value for (value,) in values_df.collect())


class TableStore:
    """A store of named, partitioned tables under one root directory.

    Changes are visible to this instance immediately. They are committed, and become visible to
    other readers, when the ``with`` block exits without an exception::

        with TableStore(spark, root) as store:
            store.append("readings", accepted)
            store.append("quarantine", rejected)

    ``partition`` is either a literal partition value (a label) or an expression that computes one
    per row. Values must be low-cardinality, non-null and safe in a directory name, such as dates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._next_version = self._first_free_version()
        self._changed = False
        self._tables: dict[str, dict] = {}
        if self._next_version:
            latest_manifest = self._folder.read_text(
                _manifest_name(self._next_version - 1)
            )
            self._tables = json.loads(latest_manifest)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None and self._changed:
            self._folder.publish_text(
                _manifest_name(self._next_version), json.dumps(self._tables)
            )
            self._next_version += 1
            self._changed = False

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Map each partition value of a table to its directories, relative to the root."""
        return self._tables[name]["partitions"] if name in self else {}

    def read(self, name: str, labels: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions in ``labels``."""
        if name not in self:
            raise KeyError(f"No table {name!r} has been stored in {self._folder.path}")
        return self._scan(name, self._folders(name, labels))

    def append(
        self, name: str, rows: DataFrame, partition: Column | str = "all"
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        return self._swap(name, rows, partition, superseded=set())

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | str = "all",
        labels: Iterable[str] | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in ``labels`` (all by default) and return the written rows."""
        return self._swap(name, rows, partition, set(self._folders(name, labels)))

    def accumulate(
        self,
        name: str,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partition: Column | str = "all",
    ) -> DataFrame:
        """Append ``combine(updates)``, compact the table if needed, and return the appended rows.

        The table holds partial aggregates and must be read as ``combine(read(name))``. ``combine``
        must be associative (e.g. a sum or the latest record per key) and must not move rows between
        partitions.

        Compaction is tiered: once a partition has ``MERGE_AFTER`` directories of one generation,
        they are merged into one directory of the next. A batch therefore writes only its own
        updates, each row is rewritten only a few times, and a partition stays within a few dozen
        directories.
        """
        appended = self.append(name, combine(updates), partition)
        for generation in count():
            if not (to_compact := self._due_for_merging(name, generation)):
                return appended
            merged = combine(self._scan(name, sorted(to_compact)))
            if isinstance(partition, Column):
                # Rebalance to coalesce a small partition into one file and split a large one across tasks.
                merged = merged.withColumn(_PARTITION_COLUMN, partition).hint(
                    "rebalance", _PARTITION_COLUMN
                )
            self._swap(
                name,
                merged.drop(_PARTITION_COLUMN),
                partition,
                to_compact,
                generation + 1,
            )

    def unused_folders(self) -> list[str]:
        """List the data directories that are no longer referenced by any table.

        The store never deletes data, since a reader may still be using an older version. A
        retention job can delete these directories while no batch is being written.
        """
        unused = []
        for name in self._tables:
            referenced = {
                folder
                for folders in self.partitions(name).values()
                for folder in folders
            }
            for write_dir in self._folder.names_in(name):
                folders = self._partitions_in(f"{name}/{write_dir}").values() or [
                    f"{name}/{write_dir}"
                ]
                unused += [
                    self._folder.child(folder)
                    for folder in folders
                    if folder not in referenced
                ]
        return unused

    def _folders(self, name: str, labels: Iterable[str] | None) -> list[str]:
        partitions = self.partitions(name)
        selected_labels = partitions if labels is None else labels
        return [
            folder for label in selected_labels for folder in partitions.get(label, [])
        ]

    def _due_for_merging(self, name: str, generation: int) -> set[str]:
        to_compact = set()
        for folders in self.partitions(name).values():
            candidates = [
                folder
                for folder in folders
                if folder.startswith(f"{name}/{generation}-")
            ]
            if len(candidates) >= MERGE_AFTER:
                to_compact.update(candidates)
        return to_compact

    def _swap(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | str,
        superseded: set[str],
        generation: int = 0,
    ) -> DataFrame:
        written = self._write(
            f"{name}/{generation}-{uuid.uuid4().hex}", rows, partition
        )
        active_partitions = {
            label: remaining
            for label, folders in self.partitions(name).items()
            if (remaining := [folder for folder in folders if folder not in superseded])
        }
        for label, folder in written.items():
            active_partitions.setdefault(label, []).append(folder)
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "partitions": active_partitions,
        }
        self._changed = True
        return self._scan(name, written.values())

    def _scan(self, name: str, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self._spark.read.schema(schema).parquet(
            *map(self._folder.child, folders)
        )

    def _write(
        self, folder: str, rows: DataFrame, partition: Column | str
    ) -> dict[str, str]:
        if isinstance(partition, str):
            rows.write.parquet(self._folder.child(folder))
            return {partition: folder}
        output_df = rows.withColumn(_PARTITION_COLUMN, partition)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.child(folder)
        )
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        return {
            entry.removeprefix(prefix): f"{folder}/{entry}"
            for entry in self._folder.names_in(folder)
            if entry.startswith(prefix)
        }

    def _first_free_version(self) -> int:
        # Versions are consecutive, so a binary search finds the latest without listing all manifests.
        return bisect_left(
            range(_MAX_VERSIONS),
            True,
            key=lambda v: not self._folder.exists(_manifest_name(v)),
        )

"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import json
import logging
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_SETTINGS_FILE = "job.json"
_COMPLETE_MARKER = "_COMPLETE"


class Folder:
    """A folder on local disk, HDFS or an object store. Nothing in it is overwritten or removed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._files.exists(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in the subfolder ``name``."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` with a staging path, then rename that path to ``name`` on success."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write(self.child(staging_name))
        if self.exists(name) or not self._files.rename(
            self._resolve(staging_name), self._resolve(name)
        ):
            raise FileExistsError(
                f"Another writer has already published {self.child(name)}"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""

        def write(path: str) -> None:
            with closing(self._files.create(self._hadoop_path(path), False)) as stream:
                stream.write(text.encode())

        self.publish(name, write)

    def is_complete(self, name: str) -> bool:
        """Return whether ``name`` has the completion marker written by ``publish_folder``."""
        return self.exists(f"{name}/{_COMPLETE_MARKER}")

    def publish_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Write a folder with ``publish``, then add its completion marker.

        Folder renames are not atomic on object stores, so an interrupted job can leave partial
        output at the final path. An existing folder without the marker is preserved by renaming
        it with an ``_unfinished`` prefix.
        """
        if self.exists(name) and not self.is_complete(name):
            backup_name = f"_unfinished-{uuid.uuid4().hex}-{name}"
            logger.warning(
                "%s is not marked as complete; keeping it as %s", name, backup_name
            )
            self._files.rename(self._resolve(name), self._resolve(backup_name))
        self.publish(name, write)
        self._files.create(self._resolve(f"{name}/{_COMPLETE_MARKER}"), False).close()

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table ``name``, first building and publishing it unless complete."""
        if self.is_complete(name):
            logger.info("Keeping %s", name)
        else:
            logger.info("Making %s", name)
            self.publish_folder(name, build().write.parquet)
        return self._spark.read.parquet(self.child(name))

    def claim(self, **settings) -> None:
        """Save the job settings on first use, or raise if they differ from those already saved."""
        expected = json.dumps(settings, default=str)
        if not self.exists(_SETTINGS_FILE):
            self.publish_text(_SETTINGS_FILE, expected)
        elif (existing := self.read_text(_SETTINGS_FILE)) != expected:
            raise ValueError(
                f"{self.path} belongs to another job: found {existing}, wanted {expected}"
            )

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))

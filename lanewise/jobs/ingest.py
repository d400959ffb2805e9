"""Ingest delivered CSV exports into a readings table and quarantine rejected lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.jobs.incremental import IncrementalJob
from lanewise.sources.deliveries import (
    filter_valid_lines,
    parse_reading_lines,
    rejected_lines,
)
from lanewise.sources.files import assemble_file_parts
from lanewise.sources.store import TableStore


class ReadingFileLoad(IncrementalJob):
    """Load each ``file_id`` once. Duplicate lines and files redelivered under a new id are kept."""

    table = "lines"

    def commit(self, batch: DataFrame) -> None:
        super().commit(assemble_file_parts(batch))

    def update(self, store: TableStore, batch: DataFrame) -> None:
        if "loaded_files" in store:
            batch = batch.join(store.read("loaded_files"), "file_id", "left_anti")
        # Read the ids from the stored lines so the source files are scanned only once.
        store.append(
            "loaded_files", self._load(store, batch).select("file_id").distinct()
        )

    def result(self) -> DataFrame:
        return self.readings()

    def readings(self) -> DataFrame:
        """Return the accepted lines as typed readings, with their ``file_id`` and ``line_no``."""
        return filter_valid_lines(self.store().read(self.table, ["accepted"]))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file, line number and rejection reason."""
        return rejected_lines(self.store().read(self.table, ["quarantine"]))

    def _load(self, store: TableStore, files_df: DataFrame) -> DataFrame:
        """Append the accepted and quarantine partitions in one write, parsing each file once."""
        partition_col = F.expr("if(reason is null, 'accepted', 'quarantine')")
        return store.append(self.table, self._parse(files_df), partition_col)

    def _parse(self, files_df: DataFrame) -> DataFrame:
        return parse_reading_lines(files_df)

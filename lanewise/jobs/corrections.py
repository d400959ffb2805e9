"""Keep the latest version of each measurement as duplicates, corrections and late rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.jobs.incremental import IncrementalJob, deduplicate_across_batches
from lanewise.operators.grouping import latest_by, split_possible_duplicates
from lanewise.schema import MEASUREMENT_KEY
from lanewise.sources.store import TableStore


def latest_versions(readings: DataFrame) -> DataFrame:
    """Return the last received row per measurement, breaking ties by highest ``reading_id``."""
    # Most measurements have only one version, so their wide rows can skip the sort and shuffle.
    unique_df, possible_duplicates = split_possible_duplicates(
        readings, MEASUREMENT_KEY
    )
    return unique_df.union(
        latest_by(
            possible_duplicates, MEASUREMENT_KEY, order=["received_at", "reading_id"]
        )
    )


class CorrectedReadings(IncrementalJob):
    """Upserts readings by measurement key. Each batch writes only its own versions.

    Selecting the latest version is idempotent and independent of processing order.
    Superseded versions are filtered out on read and permanently removed during compaction.
    """

    table = "readings"

    def update(self, store: TableStore, batch: DataFrame) -> None:
        new_df = deduplicate_across_batches(
            store, "applied_readings", batch, "reading_id"
        )
        has_null_key = F.expr(
            " or ".join(f"{name} is null" for name in MEASUREMENT_KEY)
        )
        store.accumulate(
            "unidentified", new_df.filter(has_null_key), lambda df: df.distinct()
        )
        # Unpartitioned: the table is always read in full, and partitioning adds a sort per task.
        store.accumulate(self.table, new_df.filter(~has_null_key), latest_versions)

    def result(self) -> DataFrame:
        return latest_versions(super().result())

    def set_aside(self) -> DataFrame:
        """Return the readings that have a null in any measurement key column."""
        return self.store().read("unidentified")

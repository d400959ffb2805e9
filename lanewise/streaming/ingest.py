"""Streaming ingestion of CSV exports, with a load log keyed by file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.jobs.incremental import deduplicate_across_batches
from lanewise.jobs.ingest import ReadingFileLoad
from lanewise.operators.grouping import sum_by
from lanewise.operators.joins import null_safe_anti_join
from lanewise.sources.deliveries import content_digests
from lanewise.sources.store import TableStore


def _sum_by_file_name(entries: DataFrame) -> DataFrame:
    return sum_by(entries, "file_name")


class FileIngest(ReadingFileLoad):
    """Load files idempotently, deduplicating deliveries by file name and content digest."""

    def update(self, store: TableStore, batch: DataFrame) -> None:
        new_files = deduplicate_across_batches(
            store, "delivered_files", batch, "file_id"
        )
        deliveries = store.append("deliveries", content_digests(new_files))

        files_to_load = deliveries.groupBy("file_name", "digest").agg(
            F.min("file_id").alias("file_id")
        )
        if "contents" in store:
            files_to_load = null_safe_anti_join(
                store.read("contents"), files_to_load, ["file_name", "digest"]
            )
        loaded_files = store.append("contents", files_to_load).selectExpr(
            "file_id", "1 as n_loaded"
        )

        lines = self._load(store, batch.join(loaded_files, "file_id", "left_semi"))
        line_counts = lines.groupBy("file_id").agg(
            F.expr("count_if(reason is null) as n_accepted"),
            F.expr("count(reason) as n_rejected"),
            F.expr("sum(lane_count) filter (where reason is null) as total_count"),
        )
        log_entries = (
            deliveries.selectExpr("file_id", "file_name", "1 as n_deliveries")
            .join(loaded_files, "file_id", "left")
            .join(line_counts, "file_id", "left")
            .fillna(0, ["n_loaded", "n_accepted", "n_rejected"])
        )
        store.accumulate("load_log", log_entries.drop("file_id"), _sum_by_file_name)

    def result(self) -> DataFrame:
        return _sum_by_file_name(self.store().read("load_log"))

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lanewise.operators.grouping import sum_by
from lanewise.sources.filesystem import Folder
from lanewise.sources.store import TableStore
from lanewise.sources.workspace import scratch_dir, working_tables
from tests.support import rows_of


def test_replace_overwrites_or_clears_only_listed_partitions(spark, tmp_path):
    with TableStore(spark, tmp_path) as store:
        store.append("numbers", spark.range(6), F.col("id") % 3)
    with TableStore(spark, tmp_path) as store:
        store.replace(
            "numbers", spark.range(10, 11), F.col("id") % 3, labels=["1", "2"]
        )
    assert rows_of(TableStore(spark, tmp_path).read("numbers")) == [(0,), (3,), (10,)]
    assert store.read("numbers", ["2"]).isEmpty()
    assert sorted(folder.split("=")[-1] for folder in store.unused_folders()) == [
        "1",
        "2",
    ]


def test_accumulate_compacts_segments_by_generation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lanewise.sources.store.MERGE_AFTER", 2)
    snapshots = []
    for batch in range(5):
        with TableStore(spark, tmp_path) as store:
            increments = spark.range(1 if batch else 2).selectExpr("id", "1L as n")
            store.accumulate(
                "counts", increments, lambda df: sum_by(df, "id"), F.col("id")
            )
        snapshots.append(store.partitions("counts"))
    assert [len(snapshot["0"]) for snapshot in snapshots] == [1, 1, 2, 1, 2]
    assert snapshots[0]["1"] == snapshots[-1]["1"]
    assert rows_of(store.read("counts")) == [(0, 1), (0, 4), (1, 1)]


def test_table_without_completion_marker_is_backed_up_and_rebuilt(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "report"))
    folder = Folder(spark, tmp_path)
    assert folder.table("report", lambda: spark.range(3)).count() == 3
    assert folder.table("report", lambda: spark.range(9)).count() == 3
    (backup_dir,) = tmp_path.glob("_unfinished-*-report")
    assert any(backup_dir.glob("*.parquet"))


def test_working_tables_are_removed_after_use(spark):
    with working_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    with TableStore(spark, tmp_path) as store:
        store.append("first", spark.range(2))
    with pytest.raises(PySparkException, match="disk full"), TableStore(
        spark, tmp_path
    ) as store:
        store.replace("first", spark.range(5, 9))
        failing_expr = F.expr("if(id = 8, raise_error('disk full'), id) as id")
        store.append("second", spark.range(9).select(failing_expr))
    reopened_store = TableStore(spark, tmp_path)
    assert rows_of(reopened_store.read("first")) == [(0,), (1,)]
    assert "second" not in reopened_store


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), TableStore(spark, tmp_path) as slow_writer:
        slow_writer.append("numbers", spark.range(1))
        with TableStore(spark, tmp_path) as fast_writer:
            fast_writer.append("numbers", spark.range(3))
    assert TableStore(spark, tmp_path).read("numbers").count() == 3


def _mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock SparkSession with a YARN master and the given configuration."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    configured_session = _mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch_dir(configured_session, "study").startswith("hdfs:///shared/study-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(_mock_cluster_session({}), "study")

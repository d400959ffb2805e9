"""Streaming queries restart for each synthetic delivery, so these tests also cover recovery."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewise.streaming.congestion import SiteCongestion
from lanewise.streaming.failures import DeviceHealth, FailureAlerts
from lanewise.streaming.feed import (
    start_stream,
    replay,
    stream_deliveries,
    stream_readings,
)
from lanewise.streaming.ingest import FileIngest
from lanewise.streaming.volume import ForecastDeviation, HourlyTrend
from tests.support import feed, make_reading, register, rows_of

FAILURE_STATUS = "SENSOR_FAILURE"
# One recent file, followed by two that arrive with old modification times.
FILE_YEARS = (datetime.now().year, 2022, 2000)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes readings to the landing directory, runs a job and returns its result."""

    def write_and_process(job, *rows):
        landing_dir = str(tmp_path / "landing")
        feed(spark, *rows).coalesce(1).write.mode("append").parquet(landing_dir)
        start_stream(job, stream_readings(spark, landing_dir)).awaitTermination()
        return job.result()

    return write_and_process


def test_hourly_trend_applies_late_readings_and_ignores_duplicates(
    spark, root, deliver
):
    job = HourlyTrend(spark, root)
    first_reading = make_reading("2022-11-01 07:10")
    deliver(job, first_reading, make_reading("2022-12-30 08:00"))
    trend = deliver(
        job,
        first_reading,
        make_reading("2022-11-01 07:20", detector_id=None, lane_count=20),
    )
    assert rows_of(trend) == [
        (datetime(2022, 11, 1, 7), 2, 30, 15),
        (datetime(2022, 12, 30, 8), 1, 10, 10),
    ]


@pytest.mark.parametrize("stage", ["update", "commit"])
def test_batch_is_applied_exactly_once_if_interrupted_before_or_after_commit(
    spark, root, deliver, monkeypatch, stage
):
    job = DeviceHealth(spark, root)
    original_method = getattr(job, stage)

    def run_then_interrupt(*args):
        original_method(*args)
        raise InterruptedError

    monkeypatch.setattr(job, stage, run_then_interrupt)
    with pytest.raises(StreamingQueryException):
        deliver(job, make_reading("2022-12-05 09:00", status=FAILURE_STATUS))
    health_df = deliver(DeviceHealth(spark, root), make_reading("2022-12-05 07:00"))
    assert rows_of(health_df) == [
        (
            "STN-1-A",
            2,
            1,
            datetime(2022, 12, 5, 9),
            FAILURE_STATUS,
            datetime(2022, 12, 5, 7),
        )
    ]


def test_late_failure_merges_incidents_across_week_boundary(spark, root, deliver):
    job = FailureAlerts(spark, root)
    start_times = ("2022-11-01 12:00", "2022-12-04 23:00", "2022-12-05 02:00")
    assert (
        deliver(
            job, *(make_reading(start, status=FAILURE_STATUS) for start in start_times)
        ).count()
        == 3
    )
    late_failure = make_reading("2022-12-05 00:30", status=FAILURE_STATUS)
    incidents = deliver(job, late_failure, make_reading("2022-12-05 01:00"))
    assert rows_of(incidents.drop("device_id")) == [
        (datetime(2022, 11, 1, 12), datetime(2022, 11, 1, 12), 1),
        (datetime(2022, 12, 4, 23), datetime(2022, 12, 5, 2), 3),
    ]


def test_late_high_speed_reading_retracts_slow_periods(spark, root, deliver):
    locations = register(spark, ("STN-1", 39.0, -99.0), ("STN-1", 38.0, -98.0))
    job = SiteCongestion(spark, root, locations=locations)
    slow_periods = deliver(job, make_reading("2022-12-05 00:10", lane_speed=20))
    assert (
        rows_of(slow_periods, "avg_speed", "latitude", "longitude")
        == [(20, 38, -98)] * 3
    )
    assert deliver(job, make_reading("2022-12-05 00:20", lane_speed=70)).isEmpty()


def test_late_reading_retracts_forecast_deviation(spark, root, deliver):
    job = ForecastDeviation(spark, root)
    baseline = make_reading("2022-12-12 07:00", lane_count=100)
    job.learn(
        feed(
            spark, baseline, baseline, make_reading("2022-12-26 07:00", lane_count=9999)
        )
    )
    deviations = deliver(job, make_reading("2022-12-19 07:00", lane_count=49))
    assert rows_of(deviations) == [("DET-1", datetime(2022, 12, 19, 7), 49, 100, "low")]
    assert deliver(job, make_reading("2022-12-19 07:30", lane_count=1)).isEmpty()


@pytest.mark.parametrize("n_files", [1, 4])
def test_live_stream_resumes_after_archive_replay(
    spark, root, deliver, tmp_path, n_files
):
    archive = [make_reading(f"2022-12-0{day}") for day in range(1, 5)]
    path = str(tmp_path / "archive")
    feed(spark, *archive).repartition(n_files).write.parquet(path)
    job = DeviceHealth(spark, root)
    for _ in range(2):
        assert replay(job, stream_readings, path, batches=2).first().n_readings == 4
    assert deliver(job, archive[-1], make_reading("2022-12-09")).first().n_readings == 5


def test_store_rejects_different_job_or_settings(spark, root, deliver):
    deliver(DeviceHealth(spark, root), make_reading())
    for incompatible_job in (
        HourlyTrend(spark, root),
        DeviceHealth(spark, root, year=2023),
    ):
        with pytest.raises(ValueError, match="another job"):
            deliver(incompatible_job, make_reading())
    assert deliver(DeviceHealth(spark, root), make_reading()).first().n_readings == 4


def _backdate_mtime(file: Path, year: int) -> None:
    mtime = datetime(year, 12, 1).timestamp()
    os.utime(file, (mtime, mtime))


def test_raw_files_are_ingested_once_regardless_of_mtime(spark, root, tmp_path):
    landing_dir = tmp_path / "landing"
    job = FileIngest(spark, root)
    landing_dir.mkdir()
    exports = ["lane-count\n4\nn/a\n", "day,lane-count\n1,5\n", "lane-count\n6\n"]
    for year, content in zip(FILE_YEARS, exports):
        (landing_dir / f"{year}.csv").write_text(content)
        _backdate_mtime(landing_dir / f"{year}.csv", year)
        start_stream(job, stream_deliveries(spark, str(landing_dir))).awaitTermination()
    ingest_log = rows_of(job.result().drop("file_name"))
    assert ingest_log == [(1, 1, 1, 0, 5), (1, 1, 1, 0, 6), (1, 1, 1, 1, 4)]
    assert rows_of(job.readings(), "lane_count") == [(4,), (5,), (6,)]
    assert rows_of(job.quarantine(), "line") == [("n/a",)]


def test_large_raw_file_is_split_and_deduplicated_regardless_of_split_size(
    spark, root, tmp_path, set_conf
):
    landing_dir = tmp_path / "landing"
    job = FileIngest(spark, root)
    landing_dir.mkdir()
    (landing_dir / "large.csv").write_text(
        "\n".join(["lane-count", *map(str, range(2, 900)), "n/a"])
    )
    (landing_dir / "small.csv").write_text("lane-count\n2\n")
    for year, split_bytes in [(2022, 500), (2023, 1100)]:
        _backdate_mtime(landing_dir / "large.csv", year)
        set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
        stream = stream_deliveries(spark, str(landing_dir), whole_bytes=100)
        start_stream(job, stream, name=f"feed_{year}").awaitTermination()
    ingest_log = rows_of(job.result().drop("file_name", "total_count"))
    assert ingest_log == [(1, 1, 1, 0), (2, 1, 898, 1)]
    assert rows_of(job.readings(), "line_no", "lane_count") == [
        (n, n) for n in [2, *range(2, 900)]
    ]


def test_readings_are_counted_once_regardless_of_file_mtime(spark, root, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DeviceHealth(spark, root)
    landing_dir.mkdir()
    for expected_count, year in enumerate(FILE_YEARS, 1):
        pq.write_table(
            feed(spark, make_reading()).toArrow(), landing_dir / f"{year}.parquet"
        )
        _backdate_mtime(landing_dir / f"{year}.parquet", year)
        start_stream(job, stream_readings(spark, str(landing_dir))).awaitTermination()
        assert job.result().first().n_readings == expected_count

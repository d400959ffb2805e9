"""Incremental job tests covering interruptions, reruns and out-of-order synthetic batches."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from lanewise.jobs.backfill import backfill_from_files
from lanewise.jobs.corrections import CorrectedReadings
from lanewise.jobs.day_totals import DayTotals
from lanewise.jobs.incremental import split_by_arrival_time
from lanewise.jobs.inferred import InferredSchemaLoad
from lanewise.jobs.ingest import ReadingFileLoad
from lanewise.plans.catalog import get_report_sql
from lanewise.sources.tables import load_readings
from lanewise.streaming.congestion import SiteCongestion
from lanewise.streaming.failures import DeviceHealth, FailureAlerts
from lanewise.streaming.volume import ForecastDeviation, HourlyTrend
from tests.support import (
    assert_matches_sql,
    make_deliveries_df,
    make_delivery,
    feed,
    make_reading,
    rows_of,
)


def _stop_before_commit(monkeypatch, job) -> None:
    """Patch the job to fail after writing a batch's files but before committing them."""
    original_update = job.update

    def update_then_fail(store, batch):
        original_update(store, batch)
        raise InterruptedError

    monkeypatch.setattr(job, "update", update_then_fail)


def test_split_by_arrival_time_assigns_each_row_to_one_batch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(1990, 1, 1),
        datetime(2023, 1, 1, 0, 0, 0, 9),
    ]
    readings_df = feed(spark, *(make_reading(received_at=ts) for ts in timestamps))
    batches = [
        rows_of(batch_df, "received_at")
        for batch_df in split_by_arrival_time(readings_df, 3)
    ]
    assert batches == [[(ts,)] for ts in timestamps]


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    old = make_delivery(1, "lane-count\n4\nn/a\n4\n")
    new = make_delivery(2, "lane-count\n5\n")
    job = ReadingFileLoad(spark, tmp_path)
    job.apply(
        make_deliveries_df(spark, old),
        make_deliveries_df(spark, old),
        make_deliveries_df(spark, old, new),
    )
    assert rows_of(job.readings(), "file_id", "line_no") == [(1, 2), (1, 4), (2, 2)]
    assert rows_of(job.quarantine()) == [(1, 3, "invalid lane_count", "n/a")]


def test_day_totals_deduplicate_readings_and_skip_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    first = make_reading("2022-12-01 08:00")
    second = make_reading("2022-12-02 08:00")
    late = make_reading("2022-12-01 09:00", received_at=datetime(2023, 1, 9))
    job = DayTotals(spark, tmp_path)
    job.apply(feed(spark, first, first, second))
    unaffected_partition = job.store().partitions(job.table)["2022-12-02"]

    _stop_before_commit(monkeypatch, job)
    with pytest.raises(InterruptedError):
        job.apply(feed(spark, first, late))
    totals_df = DayTotals(spark, tmp_path).apply(
        feed(spark, first, late), feed(spark, late)
    )
    assert rows_of(
        totals_df, "reading_date", "n_readings", "total_count", "last_received_at"
    ) == [
        (date(2022, 12, 1), 2, 20, datetime(2023, 1, 9)),
        (date(2022, 12, 2), 1, 10, datetime(2022, 12, 2, 8)),
    ]
    assert job.store().partitions(job.table)["2022-12-02"] == unaffected_partition


def test_out_of_order_upsert_keeps_latest_version_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    original = make_reading()
    null_key_reading = make_reading(lane_id=None)
    correction = make_reading(lane_speed=None, received_at=datetime(2022, 12, 9))
    other = make_reading(cst_time=datetime(2000, 1, 1))
    job = CorrectedReadings(spark, tmp_path)
    job.apply(feed(spark, correction, null_key_reading))

    _stop_before_commit(monkeypatch, job)
    batch_df = feed(spark, original, other, other, null_key_reading)
    with pytest.raises(InterruptedError):
        job.apply(batch_df)
    assert rows_of(job.result()) == rows_of(feed(spark, correction))

    restarted_job = CorrectedReadings(spark, tmp_path)
    assert rows_of(restarted_job.apply(batch_df, batch_df)) == rows_of(
        feed(spark, correction, other)
    )
    assert rows_of(restarted_job.set_aside()) == rows_of(feed(spark, null_key_reading))


def test_backfill_uses_latest_log_file_and_is_idempotent(spark, tmp_path):
    def make_log_file(file_id: int, day: int, count: int) -> dict:
        lines = (
            f"STN-1-A,DET-1,1,2022-12-05 0{hour}:00:00,{count}\n" for hour in (7, 8)
        )
        header = "device-id,detector-id,lane-id,cst-time,lane-count\n"
        return make_delivery(file_id, header + "".join(lines), day=day)

    files_df = make_deliveries_df(
        spark, make_log_file(1, day=9, count=11), make_log_file(2, day=6, count=22)
    )
    live_df = feed(spark, make_reading("2022-12-05 07:00", status="SENSOR_FAILURE"))
    for _ in range(2):
        backfilled_df = backfill_from_files(files_df, live_df, tmp_path)
        assert rows_of(backfilled_df, "cst_time", "lane_count") == [
            (datetime(2022, 12, 5, 8), 11)
        ]


@pytest.mark.parametrize(
    ("kind", "report"),
    [
        (CorrectedReadings, "upsert_corrected_readings"),
        (DayTotals, "incremental_day_totals"),
        (DeviceHealth, "stream_device_health"),
        (FailureAlerts, "stream_failure_alerts"),
        (HourlyTrend, "stream_hourly_trend"),
    ],
)
def test_reversed_overlapping_batches_match_reference_sql_after_compaction(
    spark, odd_dir, tmp_path, monkeypatch, kind, report
):
    monkeypatch.setattr("lanewise.sources.store.MERGE_AFTER", 3)
    readings_df = load_readings(spark, odd_dir)
    batches = [
        readings_df.filter("lane_id = 1"),
        *reversed(split_by_arrival_time(readings_df, 3)),
    ]
    assert_matches_sql(
        kind(spark, tmp_path).apply(*batches), get_report_sql(report), odd_dir
    )


@pytest.mark.parametrize(
    "kind",
    [
        CorrectedReadings,
        DayTotals,
        HourlyTrend,
        partial(ForecastDeviation, cutoff=date(2022, 11, 1)),
        partial(SiteCongestion, locations=None),
    ],
)
def test_incremental_batch_has_bounded_write_amplification(
    spark, sample_dir, tmp_path, kind
):
    readings_df = load_readings(spark, sample_dir)
    job = kind(spark, tmp_path)
    batch_df = readings_df.filter(
        "date(received_at) = '2022-12-21' and hour(received_at) = 0"
    )
    job.commit(job.select(readings_df.filter("date(received_at) < '2022-12-21'")))
    existing_files = set(tmp_path.rglob("*.parquet"))
    job.commit(job.select(batch_df))

    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in new_files)
        <= 3 * batch_df.count()
    )
    dedup_table = (
        "applied_readings" if kind is CorrectedReadings else "counted_readings"
    )
    assert job.store().read(dedup_table).columns == ["reading_id", "received_at"]


def test_inferred_schema_evolves_with_new_files_and_load_is_idempotent(spark, tmp_path):
    deliveries = [
        make_delivery(1, "lane-speed,unit\n60,007\ncut\n"),
        make_delivery(2, "day,LANE-SPEED\n3,61\n"),
        make_delivery(3, "unit,lane-speed\nunit,lane-speed\nspare,57.5\n"),
    ]
    job = InferredSchemaLoad(spark, tmp_path)
    initial_df = job.apply(
        make_deliveries_df(spark, deliveries[0]),
        make_deliveries_df(spark, deliveries[1]),
    )
    assert rows_of(initial_df, "lane_speed", "unit", "day") == [
        (60, 7, None),
        (61, None, 3),
    ]
    evolved_df = job.apply(
        make_deliveries_df(spark, *deliveries), make_deliveries_df(spark, *deliveries)
    )
    assert evolved_df.dtypes[2:] == [
        ("day", "int"),
        ("lane_speed", "double"),
        ("unit", "string"),
    ]
    assert rows_of(evolved_df, "lane_speed", "unit") == [
        (57.5, "spare"),
        (60, "007"),
        (61, None),
    ]
    assert rows_of(job.quarantine(), "file_id", "line_no", "reason") == [
        (1, 3, "wrong field count"),
        (3, 2, "repeated header"),
    ]

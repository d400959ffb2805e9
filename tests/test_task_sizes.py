"""Test that larger inputs produce more tasks rather than larger ones. All readings are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.jobs.corrections import CorrectedReadings, latest_versions
from lanewise.jobs.incremental import deduplicate_across_batches
from lanewise.models import congestion, volume
from lanewise.operators import forecasting
from lanewise.operators.grouping import latest_by
from lanewise.sources.store import TableStore
from lanewise.operators.joins import null_safe_anti_join
from lanewise.streaming.congestion import SiteCongestion
from lanewise.streaming.failures import DeviceHealth
from lanewise.streaming.volume import HourlyTrend
from tests.support import feed, make_reading, register, rows_of

TASK_ROWS = 200
N_SITES = 300
START_TIMES = (
    "2022-12-12 07:00",
    "2022-12-12 08:00",
    "2022-12-19 07:00",
    "2022-12-19 08:00",
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, set_conf):
    """Lower the target rows per task and configure too few shuffle partitions for the input."""
    monkeypatch.setattr("lanewise.operators.sizing.TASK_ROWS", TASK_ROWS)
    set_conf("spark.sql.shuffle.partitions", 1)


def _create_site_readings(spark, **overrides):
    """Create a DataFrame with one reading per site and start time."""
    rows = (
        make_reading(
            start, device_id=f"STN-{site}-A", detector_id=f"DET-{site}", **overrides
        )
        for site in range(N_SITES)
        for start in START_TIMES
    )
    return feed(spark, *rows)


def _assert_task_sizes_bounded(df, expected_count: int) -> None:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == expected_count
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist()) < 1.5 * TASK_ROWS
    )


def _get_max_rows_per_file(table_dir) -> int:
    return max(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def test_congestion_features_have_bounded_task_sizes(spark):
    _assert_task_sizes_bounded(
        congestion.build_site_hour_examples(_create_site_readings(spark)), 4 * N_SITES
    )


def test_upsert_compares_only_measurements_with_multiple_versions(
    spark, tmp_path, monkeypatch
):
    compared_row_counts = []

    def latest_by_spy(df, keys, order):
        compared_row_counts.append(df.count())
        return latest_by(df, keys, order)

    monkeypatch.setattr("lanewise.jobs.corrections.latest_by", latest_by_spy)
    site_readings = _create_site_readings(spark)
    original = make_reading()
    correction = feed(
        spark, make_reading(lane_speed=None, received_at=datetime(2022, 12, 9))
    )
    batches = site_readings.union(feed(spark, original, original)), correction
    upserted_df = CorrectedReadings(spark, tmp_path).apply(*batches)
    assert rows_of(upserted_df) == rows_of(site_readings.union(correction))
    assert compared_row_counts == [2, 0, 2]


def test_latest_versions_is_exact_when_duplicate_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr("lanewise.operators.grouping._FILTER_WORDS", 32)
    old_df = _create_site_readings(spark)
    new_df = _create_site_readings(spark, lane_count=11)
    unique_df = _create_site_readings(spark, lane_id=2)
    assert rows_of(latest_versions(new_df.union(unique_df).union(old_df))) == rows_of(
        new_df.union(unique_df)
    )


def test_large_batch_is_deduplicated_with_bounded_task_sizes_despite_device_skew(
    spark, tmp_path, monkeypatch
):
    job, batches = DeviceHealth(spark, tmp_path), []
    original_add = job.add
    monkeypatch.setattr(
        job, "add", lambda store, df: (batches.append(df), original_add(store, df))
    )
    site_readings = _create_site_readings(spark)
    skewed_df = feed(
        spark, *(make_reading(device_id="HUB-1-A") for _ in range(4 * N_SITES))
    )
    health_df = job.apply(
        site_readings.union(site_readings),
        site_readings.union(skewed_df).union(skewed_df),
    )
    assert rows_of(health_df, "n_readings") == [(4,)] * N_SITES + [(4 * N_SITES,)]
    assert len(batches) == 2
    for batch in batches:
        _assert_task_sizes_bounded(batch, 4 * N_SITES)


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    duplicate, unique = make_reading(), make_reading()
    batch = feed(spark, unique, *[duplicate] * 3 * TASK_ROWS)
    deduplicated_df = deduplicate_across_batches(
        TableStore(spark, tmp_path), "ledger", batch, "reading_id"
    )
    assert rows_of(deduplicated_df) == rows_of(feed(spark, duplicate, unique))


def test_hourly_trend_aggregates_large_batch_with_bounded_task_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lanewise.operators.joins.BROADCAST_BYTES", 0)
    null_detector_dfs = (
        feed(spark, make_reading(START_TIMES[0], detector_id=None)) for _ in range(2)
    )
    trend = HourlyTrend(spark, tmp_path).apply(
        *(_create_site_readings(spark).union(df) for df in null_detector_dfs)
    )
    assert rows_of(trend, "n_detectors", "avg_total_count") == [
        *[(N_SITES, 20)] * 3,
        (N_SITES + 1, 20),
    ]
    assert _get_max_rows_per_file(tmp_path / "totals") <= TASK_ROWS


def test_large_anti_join_is_null_safe_and_has_bounded_task_sizes(spark, monkeypatch):
    monkeypatch.setattr("lanewise.operators.joins.BROADCAST_BYTES", 0)
    df = spark.range(1200).selectExpr(
        "id", "array(null, '', 'A')[id % 3] as a", "id div 3 as b"
    )
    unmatched_df = null_safe_anti_join(df.filter("id % 2 = 0"), df, ["a", "b"])
    assert rows_of(unmatched_df) == rows_of(df.filter("id % 2 = 1"))
    _assert_task_sizes_bounded(unmatched_df, 600)


def test_calendar_forecast_has_bounded_task_sizes(spark):
    forecast = forecasting.calendar_forecast(
        _create_site_readings(spark).union(_create_site_readings(spark).limit(N_SITES))
    )
    assert set(rows_of(forecast, "actual", "predicted")) == {(10, 10), (20, 20)}
    _assert_task_sizes_bounded(forecast, 2 * N_SITES)


def test_gbt_forecast_has_bounded_task_sizes(spark):
    _assert_task_sizes_bounded(
        volume.calendar_forecast_gbt(_create_site_readings(spark)), 2 * N_SITES
    )


def test_site_congestion_writes_and_aggregates_with_bounded_task_sizes(spark, tmp_path):
    job = SiteCongestion(
        spark, tmp_path, locations=register(spark, ("STN-1", 39.0, -99.0))
    )
    _assert_task_sizes_bounded(
        job.apply(_create_site_readings(spark, lane_speed=20)), 8 * N_SITES
    )
    assert _get_max_rows_per_file(tmp_path / job.table) <= TASK_ROWS

"""Report execution tests: what each report scans and which operators its query plan must avoid."""

import re
from collections import Counter

import pytest

from lanewise import reporting
from lanewise.operators.joins import join_groups, lookup_join
from lanewise.plans.catalog import REPORTS, get_report_sql
from tests.support import assert_matches_sql, connect_duckdb

# These reports reference the readings more than once, and would silently rescan them if Spark
# stopped recognising the subplans as equivalent and reusing them.
SINGLE_SCAN_REPORTS = [
    "cleaned_daily_trend",
    "daily_box_fliers",
    "daily_box_stats",
    "detector_outlier_rates",
    "failure_episodes",
    "forecast_accuracy",
    "iqr_fences",
    "measure_pair_density",
    "region_volume",
    "scatter_sample",
    "sensor_failure_report",
    "speed_occupancy_curve",
    "speed_volume_correlation",
    "top_mismatch_devices",
    "zero_occupancy_audit",
]


@pytest.fixture
def cluster_plan(spark, sample_dir, set_conf, capsys):
    """Return a function that captures a report's physical plan with AQE and auto-broadcast off."""
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(name: str) -> str:
        REPORTS[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_plan_scans_readings_once_without_cross_join_broadcast_or_python_udf(
    cluster_plan, name
):
    plan = cluster_plan(name)
    assert len(re.findall(r"FileScan .*lane_readings", plan)) == 1
    assert not re.search("Cartesian|Broadcast|Python|Arrow|Pandas", plan)


@pytest.fixture
def all_plans(spark, cluster_plan, monkeypatch):
    """Extend cluster_plan to capture each checkpoint, collect and count before the final plan."""
    dataframe_cls = type(spark.range(0))

    def wrap_with_explain(action):
        return lambda df: (df.explain(), action(df))[1]

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            dataframe_cls, name, wrap_with_explain(getattr(dataframe_cls, name))
        )
    return cluster_plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [("train_test_split", 1), ("remove_outliers", 2), ("speed_tree", 2)],
)
def test_report_has_no_redundant_scans(all_plans, name, scans):
    plans = all_plans(name)
    assert len(re.findall(r"FileScan .*lane_readings", plans)) == scans
    if name == "speed_tree":
        assert plans.count("Exchange hashpartitioning") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(cluster_plan):
    assert (
        "struct<detector_id:string,month:int,day:int,lane_count:int>"
        in cluster_plan("daily_volume_trend")
    )
    assert "EqualTo(lane_occupancy,0)" in cluster_plan("zero_occupancy_audit")


@pytest.mark.parametrize(
    "name", ["clean_clock_times", "suspect_readings", "join_locations"]
)
def test_row_level_reports_do_not_shuffle(cluster_plan, name):
    assert "Exchange hashpartitioning" not in cluster_plan(name)


@pytest.mark.parametrize("salted", [False, True])
def test_skewed_join_key_is_split_across_partitions(spark, set_conf, salted):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.skewJoin.enabled", not salted)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), 1) as k"
    )
    counts_df = skewed_df.groupBy("k").count()
    if salted:
        counts_df = counts_df.withColumnRenamed("k", "key")
        joined_df = lookup_join(
            skewed_df, counts_df, "k", "key", broadcast_bytes=0, rows_per_task=1000
        )
    else:
        joined_df = join_groups(skewed_df, counts_df, ["k"])
    partition_ids = (
        joined_df.selectExpr("*", "spark_partition_id() as task")
        .toArrow()["task"]
        .to_pylist()
    )
    assert len(partition_ids) == 90_000
    assert max(Counter(partition_ids).values()) < 15_000


@pytest.mark.parametrize(
    "name", ["clean_clock_times", "load_reading_files", "region_volume", "iqr_fences"]
)
def test_results_do_not_depend_on_ansi_mode(spark, odd_dir, set_conf, name):
    set_conf("spark.sql.ansi.enabled", False)
    assert_matches_sql(REPORTS[name](spark, odd_dir), get_report_sql(name), odd_dir)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("class_mismatch_by_device", "n DESC, device_id NULLS FIRST"),
        ("failures_per_day", "month_day NULLS LAST"),
    ],
)
def test_sorted_report_returns_rows_in_expected_order(spark, sample_dir, name, order):
    expected = (
        connect_duckdb(sample_dir)
        .sql(f"FROM ({get_report_sql(name)}) ORDER BY {order}")
        .fetchall()
    )
    assert len(expected) > 10
    assert REPORTS[name](spark, sample_dir).collect() == expected


def test_outlier_removal_logs_row_counts_without_logging_config(
    spark, sample_dir, capsys, monkeypatch
):
    monkeypatch.setattr(reporting.logger, "propagate", False)
    REPORTS["remove_outliers"](spark, sample_dir)
    [(before, after)] = (
        connect_duckdb(sample_dir).sql(get_report_sql("outlier_summary")).fetchall()
    )
    assert f"leaves {after} of {before} readings" in capsys.readouterr().err

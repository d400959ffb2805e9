import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pytest

from lanewise.operators import audits, reliability
from lanewise.operators.runs import find_runs
from lanewise.sources.tables import create_small_dataframe
from tests.support import feed, make_reading, rows_of

FAILURE_STATUS = "SENSOR_FAILURE"


def test_null_values_do_not_trigger_audit_flags(spark):
    columns = ("status", "lane_count", "lane_occupancy", "small_class_count")
    cases = {
        ("OK", 0, 0, 0): {"zero_occupancy", "zero_count"},
        ("OK", 3, 0, 3): {"zero_occupancy", "occupancy_mismatch"},
        ("OK", 0, 5, 2): {"zero_count", "class_mismatch"},
        ("OK", 0, 5, 0): {"zero_count"},
        (FAILURE_STATUS, None, 0, None): {"zero_occupancy", "sensor_failure"},
    }
    rows = (
        make_reading(
            **dict(zip(columns, case)), medium_class_count=0, large_class_count=None
        )
        for case in [*cases, (None, 4, 6, 4)]
    )
    actual = {
        tuple(row[name] for name in columns): {
            k for k, v in row.asDict().items() if v is True
        }
        for row in audits.suspect_readings(feed(spark, *rows)).collect()
    }
    assert actual == cases


def test_failure_episode_spans_days_and_gaps_until_status_changes(spark):
    readings = feed(
        spark,
        make_reading("2022-12-01 22:00"),
        make_reading("2022-12-01 23:00", status=FAILURE_STATUS),
        make_reading("2022-12-02 12:00"),
        make_reading("2022-12-02 12:00", status=FAILURE_STATUS),
        make_reading("2022-12-09 23:00", status=FAILURE_STATUS),
        make_reading("2022-12-10 01:00", status=None),
        make_reading("2022-12-10 02:00", status=FAILURE_STATUS),
    )
    assert rows_of(
        reliability.failure_episodes(readings).drop("detector_id", "lane_id")
    ) == [
        (
            datetime(2022, 12, 1, 23),
            datetime(2022, 12, 9, 23),
            3,
            datetime(2022, 12, 10, 1),
        ),
        (datetime(2022, 12, 10, 2), datetime(2022, 12, 10, 2), 1, None),
    ]


@pytest.mark.parametrize(("repeats", "expected"), [(5, []), (6, [(6,)])])
def test_stuck_sensor_run_spans_days(spark, repeats, expected):
    start_times = (
        datetime(2022, 12, 1) + timedelta(hours=10 * step) for step in range(repeats)
    )
    readings = feed(
        spark,
        *(make_reading(str(start)) for start in start_times),
        make_reading(lane_speed=1),
    )
    assert rows_of(reliability.stuck_sensor_runs(readings), "n_readings") == expected


@pytest.mark.parametrize("min_length", [1, 2, 5])
def test_find_runs_matches_sequential_scan(spark, min_length):
    rng, rows, expected = random.Random(4), [], []
    for key, max_gap in enumerate([2_000, 30_000, 90_000, 400_000]):
        seconds = accumulate(rng.randint(1, max_gap) for _ in range(400))
        series = [(second, rng.choice([None, 1, 2, 2, 2, 2])) for second in seconds]
        rows += [(key, *row) for row in series]
        runs = [
            (state, [row[0] for row in run])
            for state, run in groupby(series, itemgetter(1))
        ]
        for (state, run), (_, next_run) in pairwise([*runs, (None, [None])]):
            if state is not None and len(run) >= min_length:
                expected.append((key, state, run[0], run[-1], len(run), next_run[0]))
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "key int, second_no long, value int"
    )
    assert rows_of(find_runs(df, ["key"], df.value, min_length)) == sorted(expected)


def test_reporting_gap_must_exceed_two_hours(spark):
    clock_times = ("00:30:00", "02:30:00", "04:30:01")
    readings = feed(
        spark, *(make_reading(f"2022-11-06 {clock_time}") for clock_time in clock_times)
    )
    assert rows_of(reliability.reporting_gaps(readings), "gap_seconds") == [(7201,)]


def test_approx_detector_counts_are_accurate_at_high_cardinality(spark):
    readings = spark.range(300_000).selectExpr(
        "string(id % 100000) as detector_id",
        "11 as month",
        "int(id % 3) + 1 as day",
        f"if(id % 10 = 0, '{FAILURE_STATUS}', 'OK') as status",
    )
    for row in reliability.approx_failing_detectors(readings).collect():
        assert (row.n_detectors, row.n_failing) == pytest.approx(
            (100_000, 10_000), rel=0.05
        )

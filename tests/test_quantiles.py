import math
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from lanewise.operators import distributions, outliers
from lanewise.operators.quantiles import (
    discrete_quantiles,
    interpolated_quantiles,
    value_counts,
)
from lanewise.plans import sensors, speeds, spread
from lanewise.plans.sql_terms import VALID_DATE_READINGS, FAILED, HAS_MEASURED_SPEED
from lanewise.sources.tables import create_small_dataframe
from tests.support import connect_duckdb, rows_of


@pytest.mark.parametrize(
    ("quantiles", "method"),
    [(discrete_quantiles, "inverted_cdf"), (interpolated_quantiles, "linear")],
)
def test_quantiles_match_numpy(spark, quantiles, method):
    rng = np.random.default_rng(2)
    groups = {size: rng.normal(size=size) for size in range(1, 10)}
    groups[None] = rng.integers(-3, 4, 500)
    groups[10] = 1e9 + rng.random(501)
    groups[11] = rng.normal(size=502) * 10.0 ** rng.integers(-200, 200, 502)
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    counts = value_counts(
        create_small_dataframe(spark, rows, "key int, value double"), ["key"]
    )
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}
    actual = {
        key: stats
        for key, *stats in quantiles(counts, ["key"], probabilities).collect()
    }
    for key, values in groups.items():
        expected = np.quantile(values, list(probabilities.values()), method=method)
        assert actual[key] == pytest.approx([len(values), *expected], rel=1e-12, abs=0)


@pytest.mark.parametrize(("last", "flagged"), [(12.0, 0), (13.0, 1)])
def test_value_on_iqr_fence_is_not_an_outlier(spark, last, flagged):
    values = [*range(1, 8), last, None]
    df = create_small_dataframe(
        spark, [(value, None) for value in values], "x double, blank int"
    )
    assert outliers.outlier_summary(df, ["x", "blank"]).first() == (9, 9 - flagged)


def test_nan_and_infinity_are_outliers_but_do_not_affect_fences(spark):
    values = [*range(1, 9), math.nan, math.inf, -math.inf, None]
    df = create_small_dataframe(
        spark, [(value, math.nan) for value in values], "x double, y double"
    )
    assert rows_of(outliers.fence_report(df, ["x", "y"])) == [
        ("x", 8, 2, 6, -4, 12, 3),
        ("y", 0, None, None, None, None, 0),
    ]
    assert outliers.remove_outliers(df, ["x", "y"]).count() == 9


def test_box_stats_are_interpolated_and_sorted_by_date(spark):
    days = [date(2022, 12, 2), date(2022, 11, 30)]
    rows = [
        (day, f"D{total}", total) for day in days for total in [*range(1, 8), 12, None]
    ]
    totals = create_small_dataframe(
        spark, rows, "reading_date date, detector_id string, total bigint"
    )
    assert distributions.daily_box_stats(totals, ["total"]).collect() == [
        (day, "total", 8, 2.75, 4.5, 6.25, 1, 7) for day in sorted(days)
    ]
    assert rows_of(distributions.daily_box_fliers(totals, ["total"]), "value") == [
        (12,),
        (12,),
    ]


def _assert_holds_rank(
    values: list, value: float, probability: float, error: float
) -> None:
    min_rank = bisect_left(values, value) + 1
    max_rank = bisect_right(values, value)
    tolerance = error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_iqr_fences_are_within_rank_error_bound(spark, data_dir):
    for row in spread.approx_iqr_fences(spark, data_dir).collect():
        sql = f"SELECT {row.column_name} AS x FROM {row.table_name} WHERE isfinite(x) ORDER BY x"
        values = [value for (value,) in connect_duckdb(data_dir).sql(sql).fetchall()]
        assert row.n == len(values)
        _assert_holds_rank(values, row.q1, 0.25, error=0.001)
        _assert_holds_rank(values, row.q3, 0.75, error=0.001)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_approx_quartiles_are_accurate_at_high_cardinality(spark):
    n = 3_000_000
    df = spark.range(0, n, 1, 40).selectExpr(f"double(id * 7919 % {n}) as x")
    estimate = outliers.approx_fence_report(df, ["x"]).first()
    assert estimate.n == n
    assert (estimate.q1, estimate.q3) == pytest.approx(
        (n / 4, 3 * n / 4), abs=0.001 * n
    )


def test_approx_speed_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""SELECT (site_key, reading_date), list(lane_speed ORDER BY lane_speed)
        FROM {VALID_DATE_READINGS} WHERE {HAS_MEASURED_SPEED} GROUP BY site_key, reading_date"""
    groups = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    for site, day, n, *estimates in speeds.approx_site_speed_quantiles(
        spark, data_dir
    ).collect():
        values = groups.pop((site, day))
        assert n == len(values)
        for estimate, probability in zip(estimates, (0.15, 0.5, 0.85), strict=True):
            _assert_holds_rank(values, estimate, probability, error=0.01)
    assert not groups


def test_approx_detector_counts_are_within_five_percent(spark, data_dir):
    sql = f"""SELECT grain, date_trunc(grain, reading_date)::DATE, count(*),
            count(DISTINCT detector_id), count(DISTINCT detector_id) FILTER ({FAILED})
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {VALID_DATE_READINGS})
        WHERE detector_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = rows_of(sensors.approx_failing_detectors(spark, data_dir))
    for estimate, exact in zip(
        estimates, connect_duckdb(data_dir).sql(sql).fetchall(), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)

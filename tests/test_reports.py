"""Test every report on sample, edge-case and empty tables, against reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from lanewise.plans.catalog import REPORTS, get_report_sql
from tests.support import assert_table_matches_sql

WITH_SQL = [name for name in REPORTS if get_report_sql(name)]
WITHOUT_SQL = [name for name in REPORTS if not get_report_sql(name)]


@pytest.fixture(scope="module")
def report_on(spark, request):
    """Yield a function that returns a report's result for a data directory.

    A single report on small tables leaves most cores idle, so the reports for all selected
    tests are submitted to a thread pool up front.
    """

    @inheritable_thread_target(spark)
    def run_report(name: str, data_dir: str):
        return REPORTS[name](spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            name, data_fixture = item.callspec.params["name"], item.callspec.params.get(
                "tables"
            )
            for fixture_name in (
                [data_fixture] if data_fixture else ["odd_dir", "empty_dir"]
            ):
                data_dir = request.getfixturevalue(fixture_name)
                futures[name, data_dir] = pool.submit(run_report, name, data_dir)
    yield lambda name, data_dir: futures.pop((name, data_dir)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_report_matches_reference_sql(report_on, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_table_matches_sql(report_on(name, data_dir), get_report_sql(name), data_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_report_without_sql_handles_edge_case_and_empty_tables(
    report_on, odd_dir, empty_dir, name
):
    fixed_row_counts = {
        "traffic_study": 9,
        "approx_iqr_fences": 6,
        "compare_regressors": 3,
        "tune_occupancy_forest": 3,
    }
    edge_case_result = report_on(name, odd_dir)
    empty_result = report_on(name, empty_dir)
    assert edge_case_result.schema.types == empty_result.schema.types
    assert empty_result.num_rows == fixed_row_counts.get(name, 0)

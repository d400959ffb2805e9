import pytest

from lanewise import cli
from lanewise.jobs import study
from lanewise.operators.sites import site_volume
from lanewise.plans.catalog import REPORTS, get_report_sql
from lanewise.plans.loading import LOAD_READING_FILES_SQL, READ_LOCATIONS_SQL
from lanewise.sources.tables import load_readings, load_table, table_path
from tests.odd_data import COUNTIES
from tests.support import assert_matches_sql, feed, make_reading, rows_of


def test_interrupted_study_resumes_and_writes_correct_reports(
    spark, sample_dir, tmp_path, monkeypatch
):
    input_types = ("reading", "location", "boundary")
    inputs = [
        table_path(sample_dir, f"{input_type}_files") for input_type in input_types
    ]

    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(study.REPORTS, "site_volume", interrupt)
        study.run_study(spark, *inputs, str(tmp_path))
    assert not (tmp_path / "site_volume").exists()

    for completed_report in study.REPORTS.keys() - {"site_volume"}:
        monkeypatch.setitem(study.REPORTS, completed_report, interrupt)
    summary = {
        row.report: row
        for row in study.run_study(spark, *inputs, str(tmp_path)).collect()
    }

    assert (
        summary["site_volume"].control_total
        == summary["region_volume"].control_total
        > 0
    )
    assert summary["hourly_volume_trend"].control_total is None
    source_ctes = f"""WITH lane_readings AS ({LOAD_READING_FILES_SQL}),
        site_locations AS (SELECT site_id, latitude, longitude FROM ({READ_LOCATIONS_SQL}))"""
    for name in study.REPORTS:
        report_df = spark.read.parquet(str(tmp_path / name))
        assert summary[name].n_rows == report_df.count()
        if get_report_sql(name):
            assert_matches_sql(
                report_df, f"{source_ctes} FROM ({get_report_sql(name)})", sample_dir
            )
    holdout_count_sql = f"""{source_ctes} SELECT count(*) AS n_test FROM lane_readings
        WHERE COLUMNS('^(cst_time|lane_id|device_id|detector_id|lane_speed|lane_occupancy)$')
            IS NOT NULL
        AND ('0x' || md5('42:' || file_id || ':' || line_no)[:8])::BIGINT % 100 >= 80"""
    scores = spark.read.parquet(str(tmp_path / "compare_regressors"))
    assert_matches_sql(
        scores.select("n_test").distinct(), holdout_count_sql, sample_dir
    )

    with pytest.raises(ValueError, match="another job"):
        study.run_study(spark, *inputs, str(tmp_path), year=2023)


@pytest.fixture
def places(tmp_path) -> list[str]:
    """Write three small synthetic raw files and return the CLI input and output path options."""
    files = {
        "readings": "device-id,month,day,start-ime,lane-count\n"
        "STN-1-A,2,29,500,7\nSTN-2-A,2,29,0,2\ncut off\n",
        "locations": "Infodevice-Id,Latitude,Longitude\nSTN-1,3,3\n",
        "boundaries": COUNTIES,
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    return [f"--{name}={tmp_path / name}" for name in [*files, "output"]]


def test_reports_run_on_tables_built_from_raw_files(spark, places, tmp_path, capsys):
    cli.main(["tables", *places])
    assert "quarantine: 1 rows" in capsys.readouterr().out
    data_dir = str(tmp_path / "output")
    assert rows_of(REPORTS["region_volume"](spark, data_dir)) == [
        (None, 0, 2),
        ("A", 1, 7),
    ]
    assert load_readings(spark, data_dir).select("reading_id").distinct().count() == 2
    assert rows_of(REPORTS["iqr_fences"](spark, data_dir).filter("n > 0"), "q3") == [
        (7,),
        (7,),
    ]
    cli.main(["report", "daily_volume_trend", f"--data={data_dir}", "--year=2024"])
    assert "2024-02-29" in capsys.readouterr().out


def test_study_command_reads_raw_files(spark, places, tmp_path, capsys):
    cli.main(["study", *places, "--year=2024"])
    assert "region_volume" in capsys.readouterr().out
    county_volumes = spark.read.parquet(str(tmp_path / "output" / "region_volume"))
    assert rows_of(county_volumes) == [(None, 0, 2), ("A", 1, 7)]
    assert (
        spark.read.parquet(str(tmp_path / "output" / "hourly_volume_trend")).count()
        == 1
    )


def test_cli_commands_print_expected_output(spark, sample_dir, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    log_file = tmp_path / "log.csv"
    landing_dir = tmp_path / "landing"
    log_file.write_text(
        "device-id,detector-id,lane-id,cst-time\nA,B,1,2022-11-01 00:00:00\nshort\n"
    )
    feed(spark, make_reading()).write.parquet(str(landing_dir))
    store_arg = f"--store={tmp_path / 'store'}"
    assert "site_volume" in run_cli("list")
    assert "SENSOR_FAILURE" in run_cli(
        "report", "status_distribution", f"--data={sample_dir}"
    )
    assert "1 readings stored, 1 lines" in run_cli(
        "load", f"--files={log_file}", f"{store_arg}1"
    )
    backfill_output = run_cli(
        "backfill", f"--files={log_file}", f"--feed={landing_dir}", f"{store_arg}2"
    )
    assert "1 measurements" in backfill_output
    assert "STN-1-A" in run_cli(
        "follow", "device-health", f"--feed={landing_dir}", f"{store_arg}3"
    )


def test_report_command_accepts_only_supported_column_options(
    spark, sample_dir, capsys
):
    cli.main(
        [
            "report",
            "exact_quartiles",
            f"--data={sample_dir}",
            "--measures",
            "day",
            "month",
        ]
    )
    assert "month" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no option --label"):
        cli.main(["report", "site_volume", f"--data={sample_dir}", "--label=day"])


def test_site_volume_does_not_double_count_after_register_refresh(
    spark, sample_dir, tmp_path
):
    register_path, sheets_path = (
        table_path(sample_dir, name) for name in ("site_locations", "location_files")
    )
    command = [
        "register",
        f"--register={register_path}",
        f"--sheets={sheets_path}",
        f"--output={tmp_path}",
    ]
    cli.main(command)
    readings = load_readings(spark, sample_dir)
    volumes = site_volume(readings, load_table(spark, str(tmp_path), "site_locations"))
    expected_total = readings.groupBy().sum("lane_count").first()
    assert volumes.groupBy().sum("total_count").first() == expected_total
    with pytest.raises(FileExistsError):
        cli.main(command)

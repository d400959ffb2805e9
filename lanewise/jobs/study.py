"""Resumable end-to-end study pipeline, from raw files to stored reports.

The output folder holds the ingested inputs and one plain Parquet table per report::

    job.json      the input paths and year this folder was created for
    ingest/       accepted readings and quarantined lines (see ``jobs.ingest``)
    locations/    site coordinates
    regions/      county polygons
    <report>/     one table for each entry in ``REPORTS``

Each table gets a completion marker, so a restart reuses completed tables and builds the rest.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.concurrency import map_concurrently
from lanewise.jobs.ingest import ReadingFileLoad
from lanewise.models.occupancy import build_occupancy_examples
from lanewise.models.regression import compare_regressors, report_importances
from lanewise.operators import (
    audits,
    distributions,
    regions,
    reliability,
    sites,
    trends,
)
from lanewise.schema import DEFAULT_YEAR
from lanewise.sources.deliveries import parse_locations
from lanewise.sources.files import read_deliveries
from lanewise.sources.filesystem import Folder
from lanewise.sources.geojson import read_regions


@dataclass(frozen=True)
class StudyData:
    """Typed inputs used to build the reports."""

    readings: DataFrame
    locations: DataFrame
    regions: DataFrame
    year: int


def _model_scores(data: StudyData) -> DataFrame:
    keyed_df = data.readings.withColumn(
        "line_key", F.concat_ws(":", "file_id", "line_no")
    )
    comparison = compare_regressors(build_occupancy_examples(keyed_df, key="line_key"))
    report_importances(comparison)
    return comparison.scores


def _region_volume(data: StudyData) -> DataFrame:
    return regions.region_volume(data.readings, data.locations, data.regions)


def _daily_box_stats(data: StudyData) -> DataFrame:
    return distributions.daily_box_stats(
        trends.detector_day_totals(data.readings, data.year)
    )


# Start the slowest reports first so the faster ones run concurrently with them.
REPORTS: dict[str, Callable[[StudyData], DataFrame]] = {
    "compare_regressors": _model_scores,
    "region_volume": _region_volume,
    "daily_box_stats": _daily_box_stats,
    "site_volume": lambda data: sites.site_volume(data.readings, data.locations),
    "hourly_volume_trend": lambda data: trends.hourly_volume_trend(
        data.readings, data.year
    ),
    "daily_traffic_trends": lambda data: trends.daily_traffic_trends(
        data.readings, data.year
    ),
    "sensor_failure_report": lambda data: reliability.sensor_failure_report(
        data.readings
    ),
    "zero_occupancy_audit": lambda data: audits.zero_occupancy_audit(data.readings),
    "zero_count_audit": lambda data: audits.zero_count_audit(data.readings),
}
_CONTROL_COLUMNS = ("total_count", "n", "n_test")


def _compute_control_totals(name: str, report_df: DataFrame) -> DataFrame:
    control_col = next(
        (column for column in _CONTROL_COLUMNS if column in report_df.columns), "null"
    )
    return report_df.selectExpr(
        f"'{name}' as report",
        "count(*) as n_rows",
        f"sum(bigint({control_col})) as control_total",
    )


def run_study(
    spark: SparkSession,
    reading_files: str,
    location_files: str,
    boundary_files: str,
    output_dir: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run or resume the study and return each stored report's row count and control total.

    Each input is a raw file, a folder of raw files, or a ``.parquet`` table containing them.
    """
    folder = Folder(spark, output_dir)
    folder.claim(
        job="study", inputs=[reading_files, location_files, boundary_files], year=year
    )

    def load_readings() -> DataFrame:
        ingest_job = ReadingFileLoad(spark, folder.child("ingest"))
        if not ingest_job.has_started():
            ingest_job.commit(read_deliveries(spark, reading_files))
        return ingest_job.readings()

    def load_locations() -> DataFrame:
        return folder.table(
            "locations", lambda: parse_locations(read_deliveries(spark, location_files))
        )

    def load_regions() -> DataFrame:
        return folder.table("regions", lambda: read_regions(spark, boundary_files))

    inputs = map_concurrently(
        spark, lambda load: load(), [load_readings, load_locations, load_regions]
    )
    data = StudyData(*inputs, year)

    def run_report(name: str) -> DataFrame:
        return _compute_control_totals(
            name, folder.table(name, lambda: REPORTS[name](data))
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, run_report, REPORTS))

"""Build a data folder from raw files so that reports can run without a live feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.deliveries import (
    filter_valid_lines,
    parse_locations,
    parse_reading_lines,
    rejected_lines,
)
from lanewise.sources.files import read_whole_files, read_deliveries
from lanewise.sources.filesystem import Folder
from lanewise.sources.tables import TABLE_FIELDS


def _cast_to_table_schema(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(
        *(
            F.col(column).cast(data_type)
            for column, data_type in TABLE_FIELDS[name].items()
        )
    )


def build_data_folder(
    spark: SparkSession,
    reading_files: str,
    location_files: str,
    boundary_files: str,
    data_dir: str,
) -> dict[str, DataFrame]:
    """Write any tables missing from ``data_dir``, including ``quarantine``, and return all by name.

    Each valid line becomes a reading with a unique id and its file's ``received_at``. The
    readings also serve as the speed samples.
    """
    folder = Folder(spark, data_dir)
    folder.claim(
        job="data folder", inputs=[reading_files, location_files, boundary_files]
    )
    lines = folder.table(
        "reading_lines.parquet",
        lambda: parse_reading_lines(
            read_deliveries(spark, reading_files), keep=["received_at"]
        ),
    )
    row_id = F.monotonically_increasing_id()
    readings = filter_valid_lines(lines).withColumns(
        {"reading_id": row_id, "sample_id": row_id}
    )
    sources = {
        "lane_readings": readings,
        "speed_samples": readings,
        "site_locations": parse_locations(read_deliveries(spark, location_files)),
        "location_files": read_whole_files(spark.read, location_files),
        "boundary_files": read_whole_files(spark.read, boundary_files),
    }
    builders = {
        name: partial(_cast_to_table_schema, df, name) for name, df in sources.items()
    }
    builders["quarantine"] = partial(rejected_lines, lines)
    return {
        name: folder.table(f"{name}.parquet", builder)
        for name, builder in builders.items()
    }

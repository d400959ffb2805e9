"""Load Parquet tables stored as ``<name>.parquet`` (a file or directory) in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise import schema

TABLE_FIELDS = {
    "lane_readings": schema.FEED_FIELDS,
    "reading_files": schema.DELIVERY_FIELDS,
    "edited_files": schema.DELIVERY_FIELDS,
    "site_locations": schema.LOCATION_FIELDS,
    "location_files": schema.DELIVERY_FIELDS,
    "boundary_files": schema.DOCUMENT_FIELDS,
    "speed_samples": schema.SPEED_SAMPLE_FIELDS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema, avoiding a Spark job to infer it from file footers."""
    return spark.read.schema(schema.to_ddl(TABLE_FIELDS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lane readings table."""
    return load_table(spark, data_dir, "lane_readings")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, so reads need no Python worker."""
    spark_schema = StructType.fromDDL(ddl)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

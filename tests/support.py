"""Helpers for building small synthetic inputs and comparing results against DuckDB."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanewise import schema
from lanewise.sources.tables import create_small_dataframe

_reading_ids = count(1)


def make_reading(timestamp: str = "2022-12-05 07:00:00", **overrides) -> dict:
    """Build a valid reading with a unique ID starting at ``timestamp``, then apply ``overrides``."""
    start = datetime.fromisoformat(timestamp)
    hhmmss = int(f"{start:%H%M%S}")
    return {
        "reading_id": next(_reading_ids),
        "device_id": "STN-1-A",
        "detector_id": "DET-1",
        "lane_id": 1,
        "link_direction": "N",
        "status": "OK",
        "date": int(f"{start:%Y%m%d}"),
        "time": hhmmss,
        "start_time": hhmmss,
        "end_time": hhmmss,
        "cst_time": start,
        "month": start.month,
        "day": start.day,
        "lane_count": 10,
        "lane_occupancy": 5,
        "lane_speed": 60,
        "small_class_count": 7,
        "medium_class_count": 2,
        "large_class_count": 1,
        "received_at": start,
    } | overrides


def make_dataframe(
    spark: SparkSession, fields: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    values = [tuple(row[name] for name in fields) for row in rows]
    return create_small_dataframe(spark, values, schema.to_ddl(fields))


def feed(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_dataframe(spark, schema.FEED_FIELDS, rows)


def register(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, schema.to_ddl(schema.LOCATION_FIELDS))


def make_delivery(
    file_id: int, content: str, name: str = "log.csv", day: int = 1
) -> dict:
    received_at = datetime(2022, 12, day)
    return {
        "file_id": file_id,
        "file_name": name,
        "received_at": received_at,
        "content": content,
    }


def make_deliveries_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_dataframe(spark, schema.DELIVERY_FIELDS, rows)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, result.select(*(columns or result.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    columns = sorted(table.schema, key=lambda column: pa.types.is_floating(column.type))
    order_by = ", ".join(f'"{column.name}"' for column in columns)
    return duckdb.from_arrow(table).order(order_by).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_table_matches_sql(result.toArrow(), sql, data_dir)


def assert_table_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query, within floating-point tolerance."""
    actual = _sort_for_comparison(result)
    expected = _sort_for_comparison(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name

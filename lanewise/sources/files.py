"""Read raw files from a file path, directory or glob pattern."""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lanewise.functions.csv_text import BYTE_ORDER_MARK, narrowest_type, infer_type_bit
from lanewise.schema import (
    DELIVERY_FIELDS,
    LOCATION_FIELDS,
    LOCATION_HEADERS,
    READING_FIELDS,
    column_name,
    to_ddl,
)

MAX_WHOLE_FILE_BYTES = 64 * 2**20
LINES_PER_PART = 10_000

_FILE_COLUMNS = (
    "xxhash64(_metadata.file_path, _metadata.file_modification_time) as file_id",
    "_metadata.file_path as file_name",
    "convert_timezone('UTC', _metadata.file_modification_time) as received_at",
)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename export headers to standard column names, fixing the misspelt start time header."""
    return df.toDF(*(column_name(header) for header in df.columns))


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group glob-escaped file paths by header line.

    Collecting one row per file is acceptable because Spark lists the same paths for any read.
    """
    headers = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0 and trim(value) != ''")
        .select(
            "_metadata.file_path", "value", F.monotonically_increasing_id().alias("row")
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "row"))
    )
    paths_by_header = defaultdict(list)
    for file_path, header in headers.collect():
        paths_by_header[header].append(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file_path))
        )
    return paths_by_header


def _read_csv(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    resolve_name: Callable[[str], str | None],
) -> DataFrame:
    """Read all ``fields``, plus any extra columns mapped by ``resolve_name`` as strings.

    Spark applies a CSV schema by position, so files are read in groups that share a header.
    """
    dfs = [
        spark.range(0).select(
            *(F.lit(None).cast(t).alias(n) for n, t in fields.items())
        )
    ]
    for header, file_paths in _group_files_by_header(spark, path).items():
        names = [resolve_name(field) for field in next(csv.reader([header]))]
        first_indices = {name: names.index(name) for name in names if name}
        schema = to_ddl(
            {f"_{i}": fields.get(name, "string") for i, name in enumerate(names)}
        )
        df = spark.read.csv(file_paths, schema, header=True, escape='"')
        dfs.append(
            df.select(*(df[index].alias(name) for name, index in first_indices.items()))
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _with_inferred_types(df: DataFrame) -> DataFrame:
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    columns = [positional_df[name] for name in positional_df.columns]
    types = positional_df.select(
        *(narrowest_type(F.bit_or(infer_type_bit(c))) for c in columns)
    ).first()
    return positional_df.select(
        *(c.cast(t) for c, t in zip(columns, types or ()))
    ).toDF(*df.columns)


def read_readings(
    spark: SparkSession, path: str, fields: Mapping[str, str] | None = READING_FIELDS
) -> DataFrame:
    """Load readings from CSV files of any size, each with its own header and column order.

    This reader is permissive: files are split across tasks and values that fail to parse become
    null. ``fields=None`` keeps every column and infers its type from all files, at the cost of an
    extra pass. To quarantine invalid rows, use ``jobs.ingest`` or ``jobs.inferred``.
    """
    df = _read_csv(spark, path, fields or {}, column_name)
    return df.select(*fields) if fields else _with_inferred_types(df)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``site_id``, ``latitude`` and ``longitude`` from CSV files, each with its own header."""
    return _read_csv(
        spark,
        path,
        LOCATION_FIELDS,
        lambda header: LOCATION_HEADERS.get(header.lower()),
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read one row per file, with its full text in ``content``, using a batch or streaming reader.

    A path ending in ``.parquet`` is read as a table of such rows. Any other path is read as raw
    files, identified by path and modification time. If a raw file is truncated between the CR and
    LF of its last line ending, the LF is restored to match the result of reading it in parts.
    """
    if _is_parquet_path(path):
        return reader.schema(to_ddl(DELIVERY_FIELDS)).parquet(path)
    raw_files = reader.text(path, wholetext=True, recursiveFileLookup=True)
    strip_bom_sql = (
        f"if(startswith(value, '{BYTE_ORDER_MARK}'), substr(value, 2), value)"
    )
    content_sql = f"{strip_bom_sql} || if(endswith(value, '\\r'), '\\n', '') as content"
    return raw_files.selectExpr(*_FILE_COLUMNS, content_sql)


def _parts(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Group lines into file parts, each with a header and line offset; see ``sources.deliveries``.

    Each task reads its file split sequentially, so row IDs preserve line order within a split.
    """
    part_key = ["file_id", "split", "chunk"]
    parts = (
        lines.withColumn("row", F.monotonically_increasing_id())
        .withColumn("chunk", F.expr(f"row div {lines_per_part}"))
        .groupBy(*part_key, "file_name", "received_at")
        .agg(F.expr("sort_array(collect_list(struct(row, content))).content as lines"))
    )
    file_window = Window.partitionBy("file_id").orderBy("split", "chunk")
    offsets = parts.selectExpr(
        *part_key, "size(lines) as n", "lines[0] as first_line"
    ).select(
        *part_key,
        (F.sum("n").over(file_window) - F.col("n")).cast("int").alias("earlier"),
        F.first("first_line").over(file_window).alias("header"),
    )
    lines_with_header = F.expr("if(earlier = 0, lines, array_prepend(lines, header))")
    return parts.join(offsets, part_key).select(
        "file_id",
        "file_name",
        "received_at",
        F.concat_ws("\n", lines_with_header, F.lit("")).alias("content"),
        F.expr("greatest(earlier - 1, 0) as lines_before"),
    )


def read_file_splits(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read files like ``read_whole_files``, but split raw files over ``whole_bytes`` across tasks.

    Large files produce one row per line, tagged with its ``split``. See ``assemble_file_parts``.
    """
    if _is_parquet_path(path):
        return read_whole_files(reader, path)
    is_large = F.col("_metadata.file_size") > whole_bytes
    whole_files = (
        read_whole_files(reader, path).filter(~is_large).select(*DELIVERY_FIELDS)
    )
    lines = (
        reader.text(path, wholetext=False, lineSep="\n", recursiveFileLookup=True)
        .filter(is_large)
        .selectExpr(
            *_FILE_COLUMNS, "value as content", "_metadata.file_block_start as split"
        )
    )
    return whole_files.unionByName(lines, allowMissingColumns=True)


def assemble_file_parts(
    splits: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Group the lines of large files in a ``read_file_splits`` batch into parts."""
    if "split" not in splits.columns:
        return splits
    whole_files = (
        splits.filter("split is null")
        .drop("split")
        .withColumn("lines_before", F.lit(None))
    )
    return whole_files.unionByName(
        _parts(splits.filter("split is not null"), lines_per_part)
    )


def read_deliveries(
    spark: SparkSession,
    path: str,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Read CSV files at ``path`` as input for ``sources.deliveries``; see ``read_file_splits``."""
    return assemble_file_parts(
        read_file_splits(spark.read, path, whole_bytes), lines_per_part
    )

"""Parse and validate delivered CSV files line by line.

A delivery is a row with a ``file_id`` and the file's full text in ``content``. Each file has its
own header, so columns are resolved by name per file. A file too large for one row is split into
parts. Each part repeats the header and stores the number of preceding data lines in
``lines_before``, which is null or absent for unsplit files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions import csv_text
from lanewise.functions.csv_text import parse_value, split_fields
from lanewise.schema import (
    LOCATION_FIELDS,
    LOCATION_HEADERS,
    READING_FIELDS,
    READING_HEADERS,
)

_LINES_PER_BLOCK = 500
_MALFORMED_REASON_SQL = """when width is null then 'unreadable header'
    when fields is null then 'broken quoting'
    when size(fields) != width then 'wrong field count'"""


def _prevent_inlining(column: Column) -> Column:
    """Wrap ``column`` in a generator so Spark does not inline it into each filter that uses it."""
    return F.explode(F.array(column))


def _split_into_blocks(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split files into blocks of lines, each with its file's ``header`` fields.

    Parsing a line costs far more than shuffling it, so blocks are rebalanced across partitions to
    avoid processing a large file in a single task.
    """
    lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    lines_before = "nvl(lines_before, 0)" if "lines_before" in files.columns else "0"
    return (
        files.withColumn("lines", _prevent_inlining(lines))
        .withColumn(
            "skipped",
            F.expr(f"explode(sequence(0, size(lines) - 1, {_LINES_PER_BLOCK}))"),
        )
        .selectExpr(
            "file_id",
            *keep,
            f"{lines_before} as lines_before",
            "skipped",
            "nullif(lines[0], '') as header_line",
            f"slice(lines, skipped + 1, {_LINES_PER_BLOCK}) as block",
        )
        .hint("rebalance", "file_id", "lines_before", "skipped")
        .withColumn("header", _prevent_inlining(split_fields(F.col("header_line"))))
        .withColumn("width", F.array_size("header"))
    )


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line``, with ``line_no``, ``is_header`` and ``fields``."""
    return (
        blocks.select("*", F.posexplode("block").alias("place", "line"))
        .drop("block")
        .filter("line != ''")
        .withColumn("line_no", F.expr("lines_before + skipped + place + 1"))
        .withColumn("is_header", F.expr("skipped + place = 0"))
        .withColumn("fields", _prevent_inlining(split_fields(F.col("line"))))
    )


def _extract_string_columns(
    files: DataFrame, headers: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract the columns in ``headers`` as strings, with a ``reason`` for malformed data lines."""
    header_map = F.map_from_arrays(F.lit(list(headers)), F.lit(list(headers.values())))
    columns = F.transform(
        "header", lambda h: F.try_element_at(header_map, csv_text.ascii_lower(h))
    )
    names = list(dict.fromkeys(headers.values()))
    indices = F.transform(
        F.lit(names), lambda name: F.array_position(columns, name) - 1
    )
    lines = _explode_lines(
        _split_into_blocks(files, keep).withColumn("slots", indices.cast("array<int>"))
    )
    return lines.filter("not is_header").selectExpr(
        "file_id",
        "line_no",
        *keep,
        *(f"get(fields, get(slots, {i})) as `{name}`" for i, name in enumerate(names)),
        f"case {_MALFORMED_REASON_SQL} end as reason",
        "line",
    )


def content_digests(files: DataFrame) -> DataFrame:
    """Return one row per file, replacing its content with a hash in ``digest``.

    Multipart files are hashed by numbered line, so the digest is independent of part boundaries.
    """
    file_columns = ["file_id", "file_name", "received_at"]
    is_multipart = F.expr(
        "lines_before is not null" if "lines_before" in files.columns else "false"
    )
    whole_file_digests = files.filter(~is_multipart).select(
        *file_columns, F.sha2("content", 256).alias("digest")
    )
    multipart_digests = (
        _explode_lines(_split_into_blocks(files.filter(is_multipart), file_columns[1:]))
        .filter("not is_header")
        .groupBy(*file_columns)
        .agg(F.hex(F.bit_xor(F.xxhash64("header_line", "line_no", "line"))))
    )
    return whole_file_digests.distinct().union(multipart_digests)


def parse_schemaless_lines(files: DataFrame) -> DataFrame:
    """Parse data lines into ``file_id``, ``line_no`` and ``cells`` without a predefined schema.

    ``cells`` maps column names to string values. Unnamed columns are ignored, duplicate names use
    the first occurrence, and a leading byte-order mark is stripped. Malformed lines and repeated
    headers have null ``cells``, a rejection ``reason`` and their raw text in ``line``.
    """
    without_bom = files.withColumn(
        "content", F.ltrim("content", F.lit(csv_text.BYTE_ORDER_MARK))
    )
    blocks = (
        _split_into_blocks(without_bom)
        .withColumn(
            "columns", _prevent_inlining(F.transform("header", csv_text.snake_case))
        )
        .withColumn("names", F.expr("array_remove(array_distinct(columns), '')"))
        .withColumn(
            "slots",
            F.expr("transform(names, name -> int(array_position(columns, name)))"),
        )
    )
    reason = F.expr(
        f"case {_MALFORMED_REASON_SQL} when line = header_line then 'repeated header' end"
    )
    cells_sql = "map_from_arrays(names, transform(slots, slot -> fields[slot - 1]))"
    return (
        _explode_lines(blocks)
        .filter("not is_header")
        .withColumn("reason", reason)
        .selectExpr(
            "file_id",
            "line_no",
            f"if(reason is null, {cells_sql}, null) as cells",
            "reason",
            "if(reason is null, null, line) as line",
        )
    )


def parse_reading_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each data line of the reading exports and validate it against the reading schema.

    Returns ``file_id``, ``line_no``, the delivery's ``keep`` columns and the reading columns. A
    rejected line also has a ``reason`` and its raw text in ``line``; both are null otherwise.
    """
    lines = _extract_string_columns(files, READING_HEADERS, keep)
    parsed_columns = {
        name: parse_value(lines[name], dtype) for name, dtype in READING_FIELDS.items()
    }
    non_string_columns = [
        name for name, dtype in READING_FIELDS.items() if dtype != "string"
    ]
    presence_flags = {
        f"has_{name}": F.expr(f"{name} != ''") for name in non_string_columns
    }
    type_checks_sql = " ".join(
        f"when has_{name} and {name} is null then 'invalid {name}'"
        for name in non_string_columns
    )
    return (
        lines.withColumns(parsed_columns | presence_flags)
        .withColumn(
            "reason",
            _prevent_inlining(F.expr(f"coalesce(reason, case {type_checks_sql} end)")),
        )
        .withColumn("line", F.expr("if(reason is null, null, line)"))
        .drop(*presence_flags)
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid readings from the output of ``parse_reading_lines``."""
    return lines.filter("reason is null").drop("reason", "line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the location, reason and raw text of each line rejected by ``parse_reading_lines``."""
    return lines.filter("reason is not null").select(
        "file_id", "line_no", "reason", "line"
    )


def rejections_by_file(lines: DataFrame) -> DataFrame:
    """Return line counts and the first rejected line number for each file with rejections.

    Expects the output of ``parse_reading_lines``.
    """
    file_stats = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count("reason").alias("n_rejected"),
        F.expr("min(line_no) filter (where reason is not null) as first_rejected_line"),
    )
    return file_stats.filter("n_rejected > 0")


def parse_locations(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse site coordinates from CSV files, passing through the delivery's ``keep`` columns.

    Malformed lines are skipped. A coordinate that is not a plain decimal, such as ``tbd`` or a
    value with a degree sign, becomes null so that the site is retained.
    """
    lines = _extract_string_columns(files, LOCATION_HEADERS, keep).filter(
        "reason is null"
    )
    parsed_columns = (
        parse_value(lines[name], dtype).alias(name)
        for name, dtype in LOCATION_FIELDS.items()
    )
    return lines.select("file_id", "line_no", *keep, *parsed_columns)


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, using raw headers as column names."""
    type_bit = F.when(F.col("is_header"), 0).otherwise(
        csv_text.infer_type_bit(F.col("value"))
    )
    data_type = F.replace(csv_text.narrowest_type(F.col("kinds")), F.lit("_ntz"))
    return (
        _explode_lines(_split_into_blocks(files))
        .filter("array_size(fields) = array_size(header)")
        .select("*", F.posexplode("fields").alias("slot", "value"))
        .groupBy(
            "file_id",
            F.expr("slot + 1 as position"),
            F.expr("header[slot] as column_name"),
        )
        .agg(F.bit_or(type_bit).alias("kinds"))
        .select("file_id", "position", "column_name", data_type.alias("data_type"))
    )

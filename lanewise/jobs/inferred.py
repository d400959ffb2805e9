"""Load CSV exports that have no declared schema into a single typed, persisted table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.csv_text import narrowest_type, parse_value, infer_type_bit
from lanewise.jobs.ingest import ReadingFileLoad
from lanewise.sources.deliveries import filter_valid_lines, parse_schemaless_lines
from lanewise.sources.store import TableStore

MAX_COLUMNS = 2000

_LINEAGE_COLUMNS = ["file_id", "line_no"]
_NUMERIC_TYPES = ("int", "bigint", "double")
_SUMMARY_SCHEMA = (
    "column_name string, data_type string, n_rows bigint, n_null bigint, total double"
)


def _merge_type_bits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("column_name").agg(F.bit_or("kinds").alias("kinds"))


def _get_column_types(store: TableStore) -> dict[str, str]:
    if "kinds" not in store:
        return {}
    types_df = _merge_type_bits(store.read("kinds")).select(
        "column_name", narrowest_type(F.col("kinds"))
    )
    if len(type_rows := types_df.take(MAX_COLUMNS + 1)) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS} columns. Do they all have a header?"
        )
    return dict(sorted(type_rows))


def _disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Append ``-<index>`` to names that collide with a lineage or earlier column, ignoring case."""
    seen, unique_names = set(_LINEAGE_COLUMNS), []
    for name in names:
        unique_names.append(
            f"{name}-{len(unique_names)}" if name.casefold() in seen else name
        )
        seen.add(name.casefold())
    return unique_names


def _parse_typed_columns(
    lines: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    typed_columns = (
        parse_value(F.col("cells")[name], dtype) for name, dtype in column_types.items()
    )
    return (
        filter_valid_lines(lines)
        .select(*_LINEAGE_COLUMNS, *typed_columns)
        .toDF(*_LINEAGE_COLUMNS, *_disambiguate_column_names(column_types))
    )


class InferredSchemaLoad(ReadingFileLoad):
    """Load each ``file_id`` once, inferring the narrowest type that fits all of a column's values.

    The lines are also stored as raw text. Batches are normally appended. The typed table is rebuilt
    from the raw text only when a batch changes a column's type, e.g. with the first decimal speed.
    """

    def readings(self) -> DataFrame:
        """Return the loaded rows with ``file_id``, ``line_no`` and the union of their columns."""
        return self.store().read("readings")

    def summary(self) -> DataFrame:
        """Return the type, row count, null count and numeric sum per ``readings`` data column."""
        column_types = _get_column_types(self.store())
        positional_df = self.readings().toDF(
            *_LINEAGE_COLUMNS, *(f"_{i}" for i in range(len(column_types)))
        )
        column_stats = (
            F.struct(
                F.lit(name),
                F.lit(dtype.removesuffix("_ntz")),
                F.count("*"),
                F.count("*") - F.count(f"_{i}"),
                F.expr(
                    f"sum(double(_{i}))" if dtype in _NUMERIC_TYPES else "double(null)"
                ),
            )
            for i, (name, dtype) in enumerate(column_types.items())
        )
        stats_array = F.array(*column_stats).cast(f"array<struct<{_SUMMARY_SCHEMA}>>")
        return positional_df.agg(stats_array.alias("entries")).select(
            F.inline("entries")
        )

    def _parse(self, files: DataFrame) -> DataFrame:
        return parse_schemaless_lines(files)

    def _load(self, store: TableStore, files: DataFrame) -> DataFrame:
        previous_types, lines = _get_column_types(store), super()._load(store, files)
        cells = lines.select(F.explode("cells").alias("column_name", "text"))
        store.accumulate(
            "kinds",
            cells.withColumn("kinds", infer_type_bit(cells.text)),
            _merge_type_bits,
        )
        current_types = _get_column_types(store)
        if previous_types.items() <= current_types.items():
            store.append("readings", _parse_typed_columns(lines, current_types))
        else:
            store.replace(
                "readings",
                _parse_typed_columns(
                    store.read(self.table, ["accepted"]), current_types
                ),
            )
        return lines

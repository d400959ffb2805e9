"""Grouping, aggregation and ranking helpers shared across analyses."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.sizing import repartition_by_row_count
from lanewise.sources.workspace import checkpoint

_FILTER_WORDS = 2**20


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows in each group as ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum every non-key column per group, preserving column names."""
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


def sum_by_key_and_period(
    df: DataFrame, key: str, period: str, n_rows: int
) -> DataFrame:
    """Sum by key and period, partitioning the result by key into partitions sized for ``n_rows``.

    Rows are pre-aggregated per input partition, so a skewed key, or even a single skewed period,
    is spread across tasks until only its partial sums remain.
    """
    salted_keys = [key, period, "_origin"]
    salted = repartition_by_row_count(
        df.withColumn("_origin", F.spark_partition_id()), salted_keys, n_rows
    )
    return sum_by(
        repartition_by_row_count(
            sum_by(salted, *salted_keys).drop("_origin"), [key], n_rows
        ),
        key,
        period,
    )


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per group by ``order``, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    )
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with definitely unique keys and possible duplicates, shuffling only hashes.

    Duplicate hashes are broadcast as a Bloom filter of bounded size. As it fills, more unique rows
    become false positives, but no row is lost and no group is split across the two results.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(_FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = (
        count_by(
            repartition_by_row_count(hashed.select("_hash"), ["_hash"], df.count()),
            "_hash",
        )
        .filter("n > 1")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    in_filter = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    unique, candidates = (
        hashed.join(F.broadcast(bloom_filter), in_filter, how)
        for how in ("anti", "semi")
    )
    return unique.drop("_hash"), candidates.drop("_hash")


def rank_top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank``. Each task keeps only its own top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def with_row_numbers(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows from 1 by ``order``, avoiding a single-partition global window.

    Rows are numbered within each sorted partition, then offset by the preceding partitions' sizes.
    """
    # The upper 31 bits of this ID are the partition ID, and the lower 33 the row index within it.
    indexed = checkpoint(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, 33).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<bigint>")
    return indexed.withColumn(name, offset_array[partition_id] + F.col(name) % 2**33)


def explode_breakdowns(
    df: DataFrame, breakdowns: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Emit each row once per breakdown, so that one aggregation can compute several groupings.

    ``label_col`` holds the breakdown name and ``value_col`` holds the row's grouping value.
    """
    structs = (
        F.struct(F.lit(name).alias(label_col), expr.alias(value_col))
        for name, expr in breakdowns.items()
    )
    return df.select("*", F.inline(F.array(*structs)))


def aggregate_with_grand_total(
    df: DataFrame, by: Sequence[str], scope: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate per group (labelled ``scope``) and overall (labelled ``all``) in one pass.

    The aggregates must ignore nulls and include a count named ``n``. A rollup of empty input
    returns no rows, so one all-null row is added to guarantee the grand total row.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    label = F.when(F.grouping_id() == 0, scope).otherwise("all").alias("scope")
    grouped = (
        df.unionByName(null_row, allowMissingColumns=True)
        .groupingSets([list(by), []], *by)
        .agg(label, *aggregates)
        .filter("scope = 'all' or n > 0")
    )
    return grouped.select(
        "scope", *(name for name in grouped.columns if name != "scope")
    )

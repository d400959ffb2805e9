"""Join helpers that handle null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.sizing import repartition_by_row_count
from lanewise.sources.workspace import checkpoint

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 2_000_000
# Any key outside the 1,000 most frequent holds under 0.1% of the rows, and is joined unsalted.
_MAX_SALTED_KEYS = 1000


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to the per-group aggregates in ``right`` using null-safe key equality.

    Use this wherever a group may be very large. A plain join would reuse the shuffle that
    aggregated ``right``, preventing Spark from splitting a skewed key across tasks; this one
    allows the split.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Conservatively estimate the uncompressed size in bytes from the rows' JSON encoding."""
    sizes = df.selectExpr("octet_length(to_json(struct(*))) + 32 as size")
    return sizes.agg(F.sum("size")).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of ``df`` and hint a broadcast join if small, or else a sort-merge join."""
    return (
        F.broadcast(df)
        if _estimate_size_bytes(df) <= BROADCAST_BYTES
        else df.hint("merge")
    )


def null_safe_anti_join(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose keys are not in ``existing``, using null-safe equality.

    ``existing`` is assumed to be much larger. If the incoming keys fit in a broadcast, they filter
    it during the scan, avoiding a shuffle. Otherwise both sides are shuffled into partitions of
    bounded size, which requires each key to occur only a few times in ``existing``.
    """
    if _estimate_size_bytes(incoming_keys := incoming.select(*keys)) <= BROADCAST_BYTES:
        existing_keys = join_groups(
            existing.select(*keys), F.broadcast(incoming_keys), keys, "semi"
        )
        return join_groups(incoming, existing_keys, keys, "anti")

    # Struct equality treats null fields as equal.
    join_key = F.struct(*keys).alias("_key")
    n_rows = max(incoming.count(), existing.count())
    existing_keys = repartition_by_row_count(
        existing.select(join_key), ["_key"], n_rows
    ).hint("shuffle_hash")
    return (
        repartition_by_row_count(incoming.select("*", join_key), ["_key"], n_rows)
        .join(existing_keys, "_key", "anti")
        .drop("_key")
    )


def _find_skewed_keys(facts: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Return the hash and required salt count of the most skewed keys, including null."""
    return (
        facts.groupBy(F.xxhash64(key).alias("_hash"))
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_hash")
        .limit(_MAX_SALTED_KEYS)
    )


def _with_salt_counts(df: DataFrame, key: str, skewed_keys: DataFrame) -> DataFrame:
    joined = df.join(
        F.broadcast(skewed_keys), F.xxhash64(key) == F.col("_hash"), "left"
    )
    return joined.fillna({"_salts": 1}).drop("_hash")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join a dimension that may grow with the data onto a large, skewed fact table.

    The dimension is broadcast only if its estimated size is small. Otherwise a salted shuffle join
    spreads each skewed key's facts across tasks and replicates its dimension rows to each one.
    The salt comes from the input partition ID, which also spreads exact duplicates and is
    deterministic on retry.
    """
    keys_match = F.col(fact_key) == F.col(dimension_key)
    if _estimate_size_bytes(dimension) <= broadcast_bytes:
        return facts.join(F.broadcast(dimension), keys_match, "left")

    skewed_keys = checkpoint(_find_skewed_keys(facts, fact_key, rows_per_task))
    salted_facts = _with_salt_counts(facts, fact_key, skewed_keys).withColumn(
        "_salt", F.expr("spark_partition_id() % _salts")
    )
    replicated_dimension = _with_salt_counts(
        dimension, dimension_key, skewed_keys
    ).withColumn("_copy", F.expr("explode(sequence(0, _salts - 1))"))
    joined = salted_facts.join(
        replicated_dimension, keys_match & F.expr("_salt = _copy"), "left"
    )
    return joined.drop("_salts", "_salt", "_copy")

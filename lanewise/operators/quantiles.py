"""Exact quantiles computed without collecting a group's values into a single task.

Spark's exact percentile aggregates hold every distinct value of a group in one task's memory.
Here rows are first counted per value, and the values are assigned to narrow, ordered buckets.
Cumulative counts identify the bucket containing each target rank, and only those are sorted.
"""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lanewise.operators.joins import join_groups


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the ``keep`` columns plus ``measure`` and ``value``, dropping null values."""
    # Without the aliases Spark fails to detect that two uses of the result can share a shuffle.
    id_cols = [F.col(name).alias(name) for name in keep]
    return df.unpivot(id_cols, list(measures), "measure", "value").filter(
        "value is not null"
    )


def value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``value`` per group as ``weight``."""
    return values.groupBy(*by, "value").agg(F.count("*").alias("weight"))


def _value_bucket(counts: DataFrame) -> Column:
    """Return an order-preserving bucket for ``value``, without a pass to compute its range.

    Integers are bucketed by square root: 32-bit integers form under 100,000 buckets of under
    100,000 values each. Other numbers use logarithmic buckets about 0.1% wide.
    """
    is_integral = isinstance(counts.schema["value"].dataType, IntegralType)
    magnitude = (
        "sqrt(abs(double(value)))" if is_integral else "log1p(abs(value)) * 1024"
    )
    return F.expr(f"floor(signum(value) * {magnitude})")


def _values_at_ranks(
    counts: DataFrame, by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``n`` and values at one-based ``ranks`` (SQL expressions over ``n``)."""
    bucketed = counts.withColumn("band", _value_bucket(counts))
    contains_rank = {
        name: F.expr(f"last_rank - weight < {rank} and {rank} <= last_rank")
        for name, rank in ranks.items()
    }
    running_window = Window.partitionBy(*by).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum("weight")
    target_buckets = (
        bucketed.groupBy(*by, "band")
        .agg(weight.alias("weight"))
        .withColumns(
            {"last_rank": weight.over(running_window), "n": weight.over(full_window)}
        )
        .filter(reduce(operator.or_, contains_rank.values()))
        .selectExpr(*by, "band", "n", "last_rank - weight as below")
    )
    bucket_window = Window.partitionBy(*by, "band").orderBy("value")
    aggs = (
        F.max(F.when(cond, F.col("value"))).alias(name)
        for name, cond in contains_rank.items()
    )
    return (
        join_groups(bucketed, target_buckets, [*by, "band"])
        .withColumn("last_rank", F.col("below") + weight.over(bucket_window))
        .groupBy(*by, "n")
        .agg(*aggs)
    )


def _to_integer_ratio(probability: float) -> tuple[int, int]:
    """Convert a decimal to an exact ratio (0.15 is 3/20), so that ranks use integer arithmetic."""
    return Fraction(str(probability)).as_integer_ratio()


def discrete_quantiles(
    counts: DataFrame, by: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and discrete quantiles for each group of ``value_counts``.

    For each probability p in ``shares``, the quantile is the value at rank ceil(p * n).
    """
    ranks = {}
    for name, probability in shares.items():
        numerator, denominator = _to_integer_ratio(probability)
        ranks[name] = (
            f"greatest(({numerator} * n + {denominator - 1}) div {denominator}, 1)"
        )
    return _values_at_ranks(counts, by, ranks)


def interpolated_quantiles(
    counts: DataFrame, by: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Like ``discrete_quantiles``, but interpolated linearly at zero-based position p * (n - 1)."""
    ranks, quantile_exprs = {}, []
    for name, probability in shares.items():
        numerator, denominator = _to_integer_ratio(probability)
        low, high = f"{name}_low", f"{name}_high"
        ranks[low] = f"{numerator} * (n - 1) div {denominator} + 1"
        ranks[high] = f"least({ranks[low]} + 1, n)"
        fraction = f"{numerator} * (n - 1) % {denominator} / {denominator}"
        quantile_exprs.append(
            f"{low} + {fraction} * (double({high}) - {low}) as {name}"
        )
    return _values_at_ranks(counts, by, ranks).selectExpr(*by, "n", *quantile_exprs)

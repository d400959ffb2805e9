"""IQR outlier detection: outliers lie more than ``k`` interquartile ranges below Q1 or above Q3.

Quartiles are observed values, not interpolated. Nulls and values exactly on a fence are never
outliers. NaN and infinities are excluded from the quartiles, and are outliers when fences exist.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numeric import is_finite
from lanewise.operators.grouping import sum_by
from lanewise.operators.joins import join_groups
from lanewise.operators.quantiles import (
    discrete_quantiles,
    unpivot_measures,
    value_counts,
)
from lanewise.schema import MEASURES
from lanewise.sources.workspace import checkpoint

FENCE_FACTOR = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}

# At this size a KLL sketch has a normalised rank error within 0.02% at 99% confidence.
_SKETCH_SIZE = 16384
# Sketches are merged in groups first, so that no single task receives every partial sketch.
_SKETCH_GROUPS = 512


def with_fences(quartiles: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to rows with ``q1`` and ``q3``."""
    margin = F.expr("double(q3) - q1") * k
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )


def is_outside_fences() -> Column:
    """Return whether ``value`` is strictly outside the row's fences."""
    return F.expr("value < lower_fence or value > upper_fence")


def _quartiles_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    # Give non-finite values zero weight instead of filtering, to share a scan with `counts`.
    finite = counts.withColumn(
        "weight", F.when(is_finite("value"), F.col("weight")).otherwise(0)
    )
    return discrete_quantiles(finite, by, QUARTILES)


def exact_quartiles(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute ``n``, ``q1`` and ``q3`` for each ``measure`` with finite values, in one pass."""
    return _quartiles_from_counts(
        value_counts(unpivot_measures(rows, measures), ["measure"]), ["measure"]
    )


def iqr_fences(
    rows: DataFrame, measures: Sequence[str] = MEASURES, k: float = FENCE_FACTOR
) -> DataFrame:
    """Return ``exact_quartiles`` with their lower and upper fences."""
    return with_fences(exact_quartiles(rows, measures), k)


def outlier_counts(
    rows: DataFrame,
    measures: Sequence[str] = MEASURES,
    k: float = FENCE_FACTOR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute IQR fences per group and count the outliers as ``n_low`` and ``n_high``."""
    keys = [*by, "measure"]
    counts = value_counts(unpivot_measures(rows, measures, by), keys)
    fences = with_fences(_quartiles_from_counts(counts, keys), k)
    return (
        join_groups(counts, fences, keys)
        .groupBy(*fences.columns)
        .agg(
            F.expr("sum(if(value < lower_fence, weight, 0)) as n_low"),
            F.expr("sum(if(value > upper_fence, weight, 0)) as n_high"),
        )
    )


def fence_report(
    rows: DataFrame, measures: Sequence[str] = MEASURES, k: float = FENCE_FACTOR
) -> DataFrame:
    """Report quartiles, fences and ``n_outliers`` for every measure, even one without values."""
    all_measures = rows.sparkSession.tvf.explode(F.lit(list(measures))).toDF("measure")
    return all_measures.join(
        outlier_counts(rows, measures, k), "measure", "left"
    ).selectExpr(
        "measure as column_name",
        "coalesce(n, 0) as n",
        "double(q1) as q1",
        "double(q3) as q3",
        "lower_fence",
        "upper_fence",
        "coalesce(n_low + n_high, 0) as n_outliers",
    )


def approx_fence_report(
    rows: DataFrame, measures: Sequence[str] = MEASURES, k: float = FENCE_FACTOR
) -> DataFrame:
    """Estimate quartiles and fences from fixed-size KLL sketches, without shuffling raw values."""
    partial_aggs, summaries = [], []
    for index, measure in enumerate(measures):
        value = F.when(is_finite(measure), F.col(measure).cast("double"))
        partial_aggs += [
            F.count(value).alias(f"n_{index}"),
            F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias(f"sketch_{index}"),
        ]
        summary = F.struct(
            F.lit(measure).alias("column_name"),
            F.expr(f"coalesce(sum(n_{index}), 0) as n"),
            F.kll_merge_agg_double(f"sketch_{index}", _SKETCH_SIZE).alias("sketch"),
        )
        summaries.append(summary)

    quartiles = (
        f"if(n > 0, kll_sketch_get_quantile_double(sketch, {probability}d), null) as {name}"
        for name, probability in QUARTILES.items()
    )
    estimates = (
        rows.withColumn("_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("_group")
        .agg(*partial_aggs)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .selectExpr("column_name", "n", *quartiles)
    )
    return with_fences(estimates, k)


def detector_outlier_rates(readings: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Compute outlier rates using per-detector fences, since traffic levels vary between roads."""
    return (
        outlier_counts(readings, MEASURES, k, by=["detector_id"])
        .drop("lower_fence", "upper_fence")
        .withColumn("outlier_rate", F.expr("(n_low + n_high) / n"))
    )


def flag_outliers(
    rows: DataFrame,
    measures: Sequence[str] = MEASURES,
    k: float = FENCE_FACTOR,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Add ``total_outliers``, the number of measures in the row that are outside their fences.

    Fences are computed from ``rows`` unless a result of ``iqr_fences`` is given. They are passed to
    tasks as one scalar subquery, with two bounds per measure, so the rows are never shuffled.
    """
    if fences is None:
        fences = iqr_fences(rows, measures, k)
    bounds = (
        F.max(F.when(F.col("measure") == measure, F.col(f"{side}_fence"))).alias(
            f"{side}_{index}"
        )
        for index, measure in enumerate(measures)
        for side in ("lower", "upper")
    )
    outlier_count_sql = " + ".join(
        f"if(`{measure}` < _limits.lower_{index} or `{measure}` > _limits.upper_{index}, 1, 0)"
        for index, measure in enumerate(measures)
    )
    return (
        rows.withColumn("_limits", fences.agg(F.struct(*bounds)).scalar())
        .withColumn("total_outliers", F.expr(outlier_count_sql))
        .drop("_limits")
    )


def remove_outliers(
    rows: DataFrame,
    measures: Sequence[str] = MEASURES,
    k: float = FENCE_FACTOR,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows in which any measure is an outlier."""
    flagged = flag_outliers(rows, measures, k, fences)
    return flagged.filter("total_outliers = 0").drop("total_outliers")


def outlier_summary(
    rows: DataFrame,
    measures: Sequence[str] = MEASURES,
    k: float = FENCE_FACTOR,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Return the row counts before and after ``remove_outliers``."""
    return flag_outliers(rows, measures, k, fences).selectExpr(
        "count(*) as n_before", "count_if(total_outliers = 0) as n_after"
    )


def remove_and_count_outliers(
    rows: DataFrame, measures: Sequence[str] = MEASURES, k: float = FENCE_FACTOR
) -> tuple[DataFrame, int, int]:
    """Return the result of ``remove_outliers`` and the row counts before and after.

    Fences and counts both come from one frequency table of value combinations, avoiding an extra
    scan.
    """
    frequencies = checkpoint(rows.groupBy(*measures).agg(F.count("*").alias("weight")))
    counts = sum_by(
        unpivot_measures(frequencies, measures, ["weight"]), "measure", "value"
    )
    fences = checkpoint(with_fences(_quartiles_from_counts(counts, ["measure"]), k))
    n_before, n_after = (
        flag_outliers(frequencies, measures, k, fences)
        .selectExpr("sum(weight)", "sum(weight) filter (where total_outliers = 0)")
        .first()
    )
    return remove_outliers(rows, measures, k, fences), n_before or 0, n_after or 0

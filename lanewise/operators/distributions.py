"""Summary statistics for box plots and scatter plots of detector-day totals.

Every function takes ``trends.detector_day_totals`` and returns a DataFrame small enough to plot.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.hashing import seeded_digest
from lanewise.operators.grouping import count_by
from lanewise.operators.joins import join_groups
from lanewise.operators.outliers import FENCE_FACTOR, is_outside_fences, with_fences
from lanewise.operators.quantiles import (
    interpolated_quantiles,
    unpivot_measures,
    value_counts,
)
from lanewise.schema import DEFAULT_SEED

TOTAL_MEASURES = ("total_speed", "total_count", "total_occupancy")

_SAMPLE_BUCKETS = 1024
_BOX_KEYS = ("reading_date", "measure")
_BOX_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _unpivot_daily_totals(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    dated_totals = totals.filter("reading_date is not null")
    return unpivot_measures(
        dated_totals, measures, keep=["reading_date", "detector_id"]
    )


def _compute_box_stats(counts: DataFrame, k: float) -> DataFrame:
    return with_fences(interpolated_quantiles(counts, _BOX_KEYS, _BOX_QUANTILES), k)


def daily_box_stats(
    totals: DataFrame, measures: Sequence[str] = TOTAL_MEASURES, k: float = FENCE_FACTOR
) -> DataFrame:
    """Compute interpolated quartiles and whiskers per day and measure.

    The whiskers are the minimum and maximum values within the IQR fences.
    """
    counts = value_counts(_unpivot_daily_totals(totals, measures), _BOX_KEYS)
    inlier_value = F.when(~is_outside_fences(), F.col("value"))
    return (
        join_groups(counts, _compute_box_stats(counts, k), _BOX_KEYS)
        .groupBy(*_BOX_KEYS, "n", *_BOX_QUANTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
        .orderBy(*_BOX_KEYS)
    )


def daily_box_fliers(
    totals: DataFrame, measures: Sequence[str] = TOTAL_MEASURES, k: float = FENCE_FACTOR
) -> DataFrame:
    """Return the detector-day outliers beyond the whiskers of ``daily_box_stats``."""
    values = _unpivot_daily_totals(totals, measures)
    return (
        join_groups(
            values, _compute_box_stats(value_counts(values, _BOX_KEYS), k), _BOX_KEYS
        )
        .filter(is_outside_fences())
        .select(*_BOX_KEYS, "detector_id", "value")
    )


def _bin_index(measure: str, bins: int) -> Column:
    """Return the one-based bin of an integer total. Integer arithmetic keeps bin edges exact."""
    low = f"cast(_ranges.min_{measure} as decimal(20))"
    high = f"_ranges.max_{measure}"
    bin_offset = f"({measure} - {low}) * {bins} div greatest({high} - {low}, 1)"
    return F.expr(f"if({measure} is null, null, int(least({bin_offset} + 1, {bins})))")


def measure_pair_density(
    totals: DataFrame, measures: Sequence[str] = TOTAL_MEASURES, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram for each pair of measures, with equal-width bins over their ranges."""
    bounds = (
        F.expr(f"{fn}({name}) as {fn}_{name}")
        for name in measures
        for fn in ("min", "max")
    )
    binned = totals.withColumn(
        "_ranges", totals.agg(F.struct(*bounds)).scalar()
    ).select(*(_bin_index(name, bins).alias(name) for name in measures))
    bin_structs = (
        F.expr(
            f"struct('{x}' as x_measure, '{y}' as y_measure, {x} as x_bin, {y} as y_bin)"
        )
        for x, y in combinations(measures, 2)
    )
    bin_pairs = binned.select(F.inline(F.array(*bin_structs))).dropna()
    return count_by(bin_pairs, *bin_pairs.columns)


def _sample_per_group(df: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Keep each group's first ``limit`` rows by ``draw``, adding its total weight as ``n``."""
    window = Window.partitionBy(*by).orderBy("draw", "detector_id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "place": F.row_number().over(window),
        "n": F.sum("stands_for").over(full_window),
    }
    return df.withColumns(window_cols).filter(F.col("place") <= limit)


def scatter_sample(
    totals: DataFrame, per_day: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample detectors deterministically per day; ``weight`` is how many each row represents.

    Hash buckets are sampled first, so that no task has to hold all of a day's detectors.
    """
    sample_key = seeded_digest(seed, F.col("reading_date"), F.col("detector_id"))
    valid_totals = totals.filter("reading_date is not null and detector_id is not null")
    population = valid_totals.withColumns({"draw": sample_key, "stands_for": F.lit(1)})
    bucket = F.pmod(F.xxhash64("detector_id"), F.lit(_SAMPLE_BUCKETS))
    bucket_samples = _sample_per_group(
        population.withColumn("heat", bucket), ["reading_date", "heat"], per_day
    )
    candidates = bucket_samples.withColumn("stands_for", F.expr("if(place = 1, n, 0)"))
    return _sample_per_group(candidates, ["reading_date"], per_day).selectExpr(
        "reading_date",
        *(name for name in totals.columns if name != "reading_date"),
        f"n / least(n, {per_day}) as weight",
    )

"""Arithmetic and aggregate expressions that handle dirty and degenerate input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schema import CLASS_COUNTS

_ZERO_TOLERANCE = 1e-12


def is_finite(value: Column | str) -> Column:
    """True if ``value`` is neither NaN nor infinite. Spark sorts NaN above infinity."""
    column = F.col(value) if isinstance(value, str) else value
    return F.abs(column.cast("double")) < float("inf")


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point cancellation error."""
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)


def varies(value: Column | str) -> Column:
    """Aggregate: true if the group has at least two distinct values.

    Unlike a variance check, this is exact regardless of how partial aggregates are merged.
    """
    return F.min(value) < F.max(value)


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of complete pairs, or null if either column is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), snap_to_zero(correlation))


def vehicle_speed_sum() -> Column:
    """Aggregate: sum of ``lane_speed * lane_count``, computed as a double to avoid overflow."""
    return F.expr("sum(double(lane_speed) * lane_count)")


def mean_vehicle_speed() -> Column:
    """Aggregate: mean ``lane_speed`` weighted by ``lane_count``."""
    return F.try_divide(vehicle_speed_sum(), F.sum("lane_count"))


def class_total(size_class: str) -> Column:
    """Aggregate: total vehicle count for one size class, treating null counts as 0."""
    return F.expr(f"coalesce(sum({CLASS_COUNTS[size_class]}), 0)")


def classified_total() -> Column:
    """Aggregate: total vehicle count across all three size classes."""
    return class_total("small") + class_total("medium") + class_total("large")

"""Row-level predicates on readings.

They follow SQL null semantics: a missing value yields null, which filters and ``count_if`` treat as
false. This allows predicate pushdown. Use ``null_as_false`` to get a non-nullable flag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schema import CLASS_COUNTS, FAILED_STATUS, MEASURES


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def is_failed() -> Column:
    """True if ``status`` exactly matches the sensor failure status."""
    return F.col("status") == FAILED_STATUS


def is_healthy() -> Column:
    """True if ``status`` is null or anything other than the failure status."""
    return ~null_as_false(is_failed())


def has_zero_occupancy() -> Column:
    """True if lane occupancy was zero for the interval."""
    return F.expr("lane_occupancy = 0")


def has_zero_count() -> Column:
    """True if the vehicle count is zero."""
    return F.expr("lane_count = 0")


def has_occupancy_mismatch() -> Column:
    """True if occupancy is zero but the vehicle count is not."""
    return has_zero_occupancy() & F.expr("lane_count != 0")


def has_class_mismatch() -> Column:
    """True if the vehicle count is zero but a size class has a nonzero count."""
    any_class_nonzero = " or ".join(
        f"{column} != 0" for column in CLASS_COUNTS.values()
    )
    return has_zero_count() & F.expr(any_class_nonzero)


def is_faulty() -> Column:
    """True if the reading has a failure status, an occupancy mismatch or a class mismatch."""
    return is_failed() | has_occupancy_mismatch() | has_class_mismatch()


def is_incomplete() -> Column:
    """True if speed, count or occupancy is null."""
    return F.expr(" or ".join(f"{column} is null" for column in MEASURES))


def has_measured_speed() -> Column:
    """True if a healthy sensor measured the speed of at least one vehicle.

    The speed of 0 reported for an empty lane is not a real measurement.
    """
    return F.expr("lane_count > 0 and lane_speed is not null") & is_healthy()

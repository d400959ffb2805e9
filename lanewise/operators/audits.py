"""Data quality checks that identify inconsistent readings and the devices that send them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions import conditions, times
from lanewise.operators.grouping import count_by, rank_top_k, explode_breakdowns
from lanewise.schema import CLASS_COUNTS, DEFAULT_YEAR


def _class_means() -> list[Column]:
    return [F.avg(column).alias(f"avg_{size}") for size, column in CLASS_COUNTS.items()]


def zero_occupancy(readings: DataFrame) -> DataFrame:
    """Return readings with zero occupancy."""
    return readings.filter(conditions.has_zero_occupancy())


def zero_count(readings: DataFrame) -> DataFrame:
    """Return readings with a zero vehicle count."""
    return readings.filter(conditions.has_zero_count())


def filter_occupancy_mismatches(readings: DataFrame) -> DataFrame:
    """Return readings that report vehicles but zero occupancy."""
    return readings.filter(conditions.has_occupancy_mismatch())


def filter_class_mismatches(readings: DataFrame) -> DataFrame:
    """Return readings that report size-class counts but a zero vehicle count."""
    return readings.filter(conditions.has_class_mismatch())


def suspect_readings(readings: DataFrame) -> DataFrame:
    """Return readings that match any audit check, with one flag column per check."""
    checks = {
        "zero_occupancy": conditions.has_zero_occupancy(),
        "zero_count": conditions.has_zero_count(),
        "occupancy_mismatch": conditions.has_occupancy_mismatch(),
        "class_mismatch": conditions.has_class_mismatch(),
        "sensor_failure": conditions.is_failed(),
    }
    is_suspect = (
        checks["zero_occupancy"] | checks["zero_count"] | checks["sensor_failure"]
    )
    flags = {name: conditions.null_as_false(check) for name, check in checks.items()}
    return readings.filter(is_suspect).withColumns(flags)


def zero_occupancy_by_count(readings: DataFrame) -> DataFrame:
    """Count zero-occupancy readings per ``lane_count`` value."""
    return count_by(zero_occupancy(readings), "lane_count")


def zero_occupancy_by_direction(readings: DataFrame) -> DataFrame:
    """Count zero-occupancy readings per direction."""
    return count_by(zero_occupancy(readings), "link_direction")


def occupancy_mismatch_by_device(readings: DataFrame) -> DataFrame:
    """Count occupancy mismatches per device."""
    return count_by(filter_occupancy_mismatches(readings), "device_id")


def mismatch_device_count(readings: DataFrame) -> DataFrame:
    """Count devices with an occupancy mismatch as ``n_devices``; a null ID counts as one device."""
    # Referencing `n` keeps this plan equal to the per-device one, so the shuffle can be reused.
    return occupancy_mismatch_by_device(readings).selectExpr(
        "count_if(n > 0) as n_devices"
    )


def top_mismatch_devices(readings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` devices by occupancy mismatches, with the total of affected devices."""
    sort_order = [F.desc("n"), F.asc_nulls_last("device_id")]
    top_devices = rank_top_k(occupancy_mismatch_by_device(readings), sort_order, k)
    return top_devices.withColumn("n_devices", mismatch_device_count(readings).scalar())


def zero_occupancy_audit(readings: DataFrame) -> DataFrame:
    """Count zero-occupancy readings by vehicle count and by direction, and mismatches by device.

    All three breakdowns are computed in a single pass.
    """
    dimensions = {
        name: F.col(name).cast("string")
        for name in ("lane_count", "link_direction", "device_id")
    }
    exploded_df = explode_breakdowns(
        zero_occupancy(readings), dimensions, "breakdown", "group_value"
    )
    should_count = (
        F.expr("breakdown != 'device_id'") | conditions.has_occupancy_mismatch()
    )
    return count_by(exploded_df.filter(should_count), "breakdown", "group_value")


def zero_count_class_means(readings: DataFrame) -> DataFrame:
    """Average the size-class counts of zero-count readings per direction. All should be 0."""
    return zero_count(readings).groupBy("link_direction").agg(*_class_means())


def class_mismatch_by_device(readings: DataFrame) -> DataFrame:
    """Count class mismatches per device, sorted by descending count."""
    return count_by(filter_class_mismatches(readings), "device_id").orderBy(
        F.desc("n"), "device_id"
    )


def zero_count_audit(readings: DataFrame) -> DataFrame:
    """Count zero-count readings by direction and mismatches by device, with mean class counts."""
    dimensions = {name: F.col(name) for name in ("link_direction", "device_id")}
    return (
        explode_breakdowns(zero_count(readings), dimensions, "breakdown", "group_value")
        .filter(F.expr("breakdown != 'device_id'") | conditions.has_class_mismatch())
        .groupBy("breakdown", "group_value")
        .agg(F.count("*").alias("n"), *_class_means())
    )


def device_quality_scorecard(readings: DataFrame) -> DataFrame:
    """Summarize each device's distinct readings, duplicates, faults by type and fault-free rate."""
    faults = {
        "failed": conditions.is_failed(),
        "occupancy_mismatch": conditions.has_occupancy_mismatch(),
        "class_mismatch": conditions.has_class_mismatch(),
        "incomplete": conditions.is_incomplete(),
    }
    # Duplicates match in every column, so adding the flags to the grouping key does not change the
    # groups and keeps the shuffled rows narrow.
    flags = (
        conditions.null_as_false(fault).alias(name) for name, fault in faults.items()
    )
    return (
        count_by(readings, "reading_id", "device_id", *flags)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.expr("sum(n - 1) as n_copies"),
            *(F.count_if(name).alias(f"n_{name}") for name in faults),
            F.avg((~F.greatest(*faults)).cast("int")).alias("clean_share"),
        )
    )


def time_field_audit(
    readings: DataFrame, year: int = DEFAULT_YEAR, late_after_hours: int = 24
) -> DataFrame:
    """Count invalid dates and times, start time mismatches and late arrivals per device."""
    df = readings.withColumn(
        "start", times.epoch_second_to_timestamp(times.start_epoch_second(year))
    )
    has_valid_times = times.is_valid_clock("start_time") & times.is_valid_clock(
        "end_time"
    )
    date_mismatch = F.col("date") != year * 10000 + times.month_day()
    checks = {
        "n_bad_date": ~conditions.null_as_false(times.has_valid_date(year)),
        "n_bad_clock": ~conditions.null_as_false(has_valid_times),
        "n_date_time_off": df.start.isNotNull()
        & (date_mismatch | F.expr("time != start_time")),
        "n_stamp_off": F.expr(
            "cst_time < start or cst_time >= start + interval 1 second"
        ),
        "n_late": F.expr(f"received_at > start + interval {late_after_hours} hour"),
    }
    return df.groupBy("device_id").agg(
        F.count("*").alias("n"),
        *(F.count_if(check).alias(name) for name, check in checks.items()),
    )

"""Sensor reliability metrics: failure frequency, location and duration."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import times
from lanewise.functions.conditions import null_as_false, is_failed
from lanewise.functions.devices import site_key, unit_type
from lanewise.functions.numeric import snap_to_zero
from lanewise.operators.grouping import count_by, explode_breakdowns
from lanewise.operators.runs import aggregate_event_spans, find_runs
from lanewise.operators.timekeys import (
    sort_by_time,
    filter_valid_dates,
    month_day_key,
    filter_valid_start_times,
)
from lanewise.schema import DEFAULT_YEAR, LANE_KEY

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_BITS = 14


def sensor_failures(readings: DataFrame) -> DataFrame:
    """Return the readings that report a sensor failure."""
    return readings.filter(is_failed())


def status_distribution(readings: DataFrame) -> DataFrame:
    """Count readings per status."""
    return count_by(readings, "status")


def failures_per_day(readings: DataFrame) -> DataFrame:
    """Count failed readings per ``month_day``, in calendar order."""
    failures = month_day_key(sensor_failures(readings))
    return sort_by_time(count_by(failures, "month_day"), "month_day")


def sensor_failure_report(readings: DataFrame) -> DataFrame:
    """Count readings per status and failed readings per month and day in a single pass."""
    failure_day = (
        F.when(is_failed(), F.col(part)).alias(part) for part in ("month", "day")
    )
    breakdowns = {"status": F.lit(None), "failure_day": F.struct("month", "day")}
    return (
        explode_breakdowns(
            count_by(readings, "status", *failure_day), breakdowns, "breakdown", "on"
        )
        .filter(F.expr("breakdown = 'status'") | is_failed())
        .groupBy("breakdown", "status", "on.month", "on.day")
        .agg(F.sum("n").alias("n"))
    )


def failure_rates(readings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n``, ``n_failed`` and ``failure_rate``, grouped by ``group_cols``."""
    counts = readings.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(is_failed()).alias("n_failed")
    )
    return counts.withColumn("failure_rate", F.expr("n_failed / n"))


def failure_rate_by_site(readings: DataFrame) -> DataFrame:
    """Compute failure rates per site and per unit type by rolling up device-level counts."""
    grains = {"site": site_key(), "unit_type": unit_type()}
    return (
        explode_breakdowns(
            failure_rates(readings, "device_id"), grains, "grain", "group_key"
        )
        .groupBy("grain", "group_key")
        .agg(F.sum("n").alias("n"), F.sum("n_failed").alias("n_failed"))
        .withColumn("failure_rate", F.expr("n_failed / n"))
    )


def sensor_health_trend(
    readings: DataFrame, year: int = DEFAULT_YEAR, min_slope: float = 0.001
) -> DataFrame:
    """Flag devices whose daily failure rate rises by more than ``min_slope`` a day."""
    slope = snap_to_zero(F.regr_slope("failure_rate", F.unix_date("reading_date")))
    return (
        failure_rates(filter_valid_dates(readings, year), "device_id", "reading_date")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_days"),
            F.expr("sum(n_failed) / sum(n) as failure_rate"),
            slope.alias("slope"),
        )
        .withColumn("needs_maintenance", null_as_false(F.col("slope") > min_slope))
    )


def approx_failing_detectors(
    readings: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate distinct counts of reporting and failing detectors per day, week and month.

    Only fixed-size daily HLL sketches are shuffled; they are merged for weekly and monthly counts.
    """
    # Hash the ID because HLL sketches ignore empty strings.
    detector_hash = F.xxhash64("detector_id")
    daily_sketches = (
        filter_valid_dates(readings, year)
        .filter("detector_id is not null")
        .groupBy("reading_date")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(detector_hash, _SKETCH_BITS).alias("reporting"),
            F.hll_sketch_agg(F.when(is_failed(), detector_hash), _SKETCH_BITS).alias(
                "failing"
            ),
        )
    )
    day = F.col("reading_date")
    periods = {
        "day": day,
        "week": times.week_start(day),
        "month": F.trunc(day, "month"),
    }
    return (
        explode_breakdowns(daily_sketches, periods, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("reporting")).alias("n_detectors"),
            F.hll_sketch_estimate(F.hll_union_agg("failing")).alias("n_failing"),
        )
    )


def _deduplicate_lane_readings(
    readings: DataFrame, year: int, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by lane and start time, taking ``value_cols`` from the highest ``reading_id``."""
    return (
        filter_valid_start_times(readings, year)
        .dropna(subset=LANE_KEY)
        .groupBy(*LANE_KEY, "second_no")
        .agg(*(F.max_by(column, "reading_id").alias(column) for column in value_cols))
    )


def _run_columns() -> list[Column | str]:
    return [
        *LANE_KEY,
        times.epoch_second_to_timestamp(F.col("first_second")).alias("first_start"),
        times.epoch_second_to_timestamp(F.col("last_second")).alias("last_start"),
        F.col("n").alias("n_readings"),
    ]


def failure_episodes(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Find runs of consecutive failed readings per lane, with each run's recovery time."""
    series = _deduplicate_lane_readings(
        readings.withColumn("failed", is_failed()), year, ["failed"]
    )
    episodes = find_runs(series, LANE_KEY, state=F.when(F.col("failed"), True))
    recovered_at = times.epoch_second_to_timestamp(F.col("next_second"))
    return episodes.select(*_run_columns(), recovered_at.alias("recovered_at"))


def stuck_sensor_runs(
    readings: DataFrame, year: int = DEFAULT_YEAR, min_length: int = 6
) -> DataFrame:
    """Find runs in which a lane with traffic reports identical count, occupancy and speed."""
    value_cols = ["lane_count", "lane_occupancy", "lane_speed"]
    has_measured_traffic = F.expr(
        "lane_count > 0 and lane_occupancy is not null and lane_speed is not null"
    )
    series = _deduplicate_lane_readings(readings, year, value_cols)
    runs = find_runs(
        series,
        LANE_KEY,
        F.when(has_measured_traffic, F.struct(*value_cols)),
        min_length,
    )
    return runs.select(*_run_columns(), "state.*")


def reporting_gaps(
    readings: DataFrame,
    year: int = DEFAULT_YEAR,
    gap_threshold: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a device's consecutive readings."""
    threshold_seconds = int(gap_threshold.total_seconds())
    spans = aggregate_event_spans(
        filter_valid_start_times(readings, year).filter("device_id is not null"),
        ["device_id"],
        threshold_seconds,
    )
    device_window = Window.partitionBy("device_id").orderBy("first_second")
    return (
        spans.withColumn("next_second", F.lead("first_second").over(device_window))
        .select(
            "device_id",
            times.epoch_second_to_timestamp(F.col("last_second")).alias("last_seen"),
            times.epoch_second_to_timestamp(F.col("next_second")).alias("next_seen"),
            F.expr("next_second - last_second as gap_seconds"),
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )

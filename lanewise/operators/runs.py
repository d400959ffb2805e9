"""Find runs of equal values (gaps and islands) without shuffling a whole series to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.times import SECONDS_PER_DAY


def _find_daily_runs(
    series: DataFrame, keys: Sequence[str], skip_lone_rows: bool
) -> DataFrame:
    """Return one row per run within each day. A day's first and last rows are never skipped."""
    day_window = Window.partitionBy(*keys, "day_no").orderBy("second_no")
    state = F.col("state")
    boundary_rows = (
        series.withColumn("day_no", F.floor(F.col("second_no") / SECONDS_PER_DAY))
        .withColumns(
            {
                "row_no": F.row_number().over(day_window),
                "next_second": F.lead("second_no").over(day_window),
                "like_previous": state.eqNullSafe(F.lag(state).over(day_window)),
                "like_next": state.eqNullSafe(F.lead(state).over(day_window)),
            }
        )
        .selectExpr(
            "*",
            "row_no = 1 or not like_previous as begins",
            "next_second is null or not like_next as ends",
        )
        .filter("begins or ends")
    )
    if skip_lone_rows:
        boundary_rows = boundary_rows.filter(
            "begins != ends or row_no = 1 or next_second is null"
        )

    def get_run_start_value(column: str) -> Column:
        return F.when(F.col("begins"), F.col(column)).otherwise(
            F.lag(column).over(day_window)
        )

    return (
        boundary_rows.withColumns(
            {
                "first_row": get_run_start_value("row_no"),
                "first_second": get_run_start_value("second_no"),
            }
        )
        .filter("ends")
        .selectExpr(
            *keys,
            "day_no",
            "state",
            "first_second",
            "second_no as last_second",
            "next_second",
            "row_no - first_row + 1 as n",
            "first_row = 1 as opens_day",
            "next_second is null as closes_day",
        )
    )


def find_runs(
    series: DataFrame, keys: Sequence[str], state: Column, min_length: int = 1
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive rows with the same non-null ``state``.

    ``series`` must have one row per key and ``second_no``. A null state ends a run; a time gap does
    not. Returns the keys, ``state``, ``first_second``, ``last_second``, the run length ``n``, and
    ``next_second``, the time of the row after the run.

    Runs are first computed per day, which caps a window partition at 86,400 rows even for hot keys.
    Only each day's first and last runs can cross midnight, so only those are merged across days.
    """
    states = series.select(*keys, "second_no", state.alias("state"))
    daily_runs = _find_daily_runs(states, keys, skip_lone_rows=min_length > 1)
    is_valid_run = F.expr(f"state is not null and n >= {min_length}")
    at_day_boundary = F.expr("opens_day or closes_day")
    merge_window = Window.partitionBy(*keys, "inside_day").orderBy("first_second")
    continues_previous_run = F.col("opens_day") & F.col("state").eqNullSafe(
        F.lag("state").over(merge_window)
    )
    return (
        daily_runs.filter(at_day_boundary | is_valid_run)
        .withColumn("inside_day", F.when(~at_day_boundary, F.col("day_no")))
        .withColumns(
            {
                "is_new": (~continues_previous_run).cast("int"),
                "next_second": F.coalesce(
                    "next_second", F.lead("first_second").over(merge_window)
                ),
            }
        )
        .withColumn("run_no", F.sum("is_new").over(merge_window))
        .groupBy(*keys, "inside_day", "run_no", "state")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("n").alias("n"),
            F.max_by("next_second", "last_second").alias("next_second"),
        )
        .filter(is_valid_run)
        .drop("inside_day", "run_no")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` seconds apart.

    A span has ``first_second``, ``last_second`` and a count ``n``. All spans for a key share one
    window partition, so pre-aggregate raw events with ``aggregate_event_spans``.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_second", "last_second")
    max_previous_end = F.max("last_second").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new", F.col("first_second") - max_previous_end > max_gap)
        .withColumn("span_no", F.count_if("is_new").over(key_window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("n").alias("n"),
        )
        .drop("span_no")
    )


def aggregate_event_spans(
    events: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Aggregate events into one span per key and ``width``-second bucket of ``second_no``.

    Gaps longer than ``width`` cannot fit within a bucket, so they remain detectable. The number of
    buckets per key is bounded by the time range, regardless of the event count.
    """
    return (
        events.groupBy(*keys, F.floor(F.col("second_no") / width).alias("slot"))
        .agg(
            F.min("second_no").alias("first_second"),
            F.max("second_no").alias("last_second"),
            F.count("*").alias("n"),
        )
        .drop("slot")
    )

"""Volume time series per detector, and forecasts based on each detector's weekly seasonality.

Window functions run over hourly or daily totals, so their partition size is bounded by the calendar
(8,784 rows for a year) regardless of how many readings a detector sends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import times
from lanewise.functions.conditions import is_failed
from lanewise.operators.errors import error_measures, mean_squared_error
from lanewise.operators.grouping import (
    aggregate_with_grand_total,
    sum_by_key_and_period,
)
from lanewise.operators.timekeys import filter_valid_dates, filter_valid_start_times
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR


def is_before(cutoff: date) -> Column:
    """Return whether ``hour_no`` falls before the ``cutoff`` date."""
    return times.epoch_hour_to_date(F.col("hour_no")) < cutoff


def with_hour_start(rows: DataFrame) -> DataFrame:
    """Replace ``hour_no`` with the timestamp ``hour_start``."""
    converted = rows.withColumn(
        "hour_no", times.epoch_hour_to_timestamp(F.col("hour_no"))
    )
    return converted.withColumnRenamed("hour_no", "hour_start")


def hourly_series(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum vehicle counts as ``actual`` per detector and hour, skipping null IDs and counts."""
    hour_no = F.col("hour_no")
    counts = (
        filter_valid_start_times(readings, year)
        .filter("detector_id is not null and lane_count is not null")
        .selectExpr("detector_id", "hour_no", "lane_count as actual")
    )
    return (
        sum_by_key_and_period(counts, "detector_id", "hour_no", readings.count())
        .withColumn("hour_of_day", times.hour_of_day(hour_no))
        .withColumn("hour_of_week", times.hour_of_week(hour_no))
    )


def daily_series(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum vehicle counts as ``total_count`` per detector and day, skipping null IDs and counts."""
    return (
        filter_valid_dates(readings, year)
        .filter("detector_id is not null and lane_count is not null")
        .groupBy("detector_id", "reading_date")
        .agg(F.sum("lane_count").alias("total_count"))
    )


def sequence_windows(
    series: DataFrame,
    steps: int = 3,
    key_col: str = "detector_id",
    date_col: str = "reading_date",
    value_col: str = "total_count",
) -> DataFrame:
    """Return each day's value as ``label``, with the previous ``steps`` values as ``history``.

    ``series`` must have one row per key and day. Windows that span a missing day are dropped.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    value = F.col(value_col).cast("double")
    history = F.array(
        *(F.lag(value, offset).over(window) for offset in range(steps, 0, -1))
    )
    is_contiguous = F.datediff(date_col, F.lag(date_col, steps).over(window)) == steps
    return (
        series.withColumns(
            {"history": history, "label": value, "unbroken": is_contiguous}
        )
        .filter("unbroken")
        .select(key_col, date_col, "history", "label")
    )


def calendar_forecast(
    readings: DataFrame, year: int = DEFAULT_YEAR, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each detector-hour from ``cutoff`` onward using its historical hour-of-week mean.

    Falls back to the detector's overall historical mean. Detectors with no history get null.
    """
    is_history = is_before(cutoff)
    history_mean = F.avg(F.when(is_history, F.col("actual")))
    # The series are already partitioned by detector, so neither window needs an extra shuffle.
    return (
        hourly_series(readings, year)
        .withColumn("overall", history_mean.over(Window.partitionBy("detector_id")))
        .withColumn(
            "weekly",
            history_mean.over(Window.partitionBy("detector_id", "hour_of_week")),
        )
        .filter(~is_history)
        .selectExpr(
            "detector_id", "hour_no", "actual", "coalesce(weekly, overall) as predicted"
        )
        .transform(with_hour_start)
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Compute daily and overall error metrics for an hourly forecast, ignoring null predictions."""
    scored = forecast.filter("predicted is not null").selectExpr(
        "date(hour_start) as forecast_date", "actual", "predicted"
    )
    return aggregate_with_grand_total(
        scored, ["forecast_date"], "day", error_measures()
    )


def forecast_backtest(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compare the weekly RMSE of an expanding seasonal mean and a naive previous-week forecast."""
    seasonal_window = Window.partitionBy("detector_id", "hour_of_week").orderBy(
        "hour_no"
    )
    history_window = seasonal_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        hourly_series(readings, year)
        .withColumns(
            {
                "seasonal": F.avg("actual").over(history_window),
                "naive": F.lag("actual").over(seasonal_window),
                "hours_back": F.col("hour_no") - F.lag("hour_no").over(seasonal_window),
            }
        )
        .filter(F.col("hours_back") == times.HOURS_PER_WEEK)
        .groupBy(
            times.week_start(times.epoch_hour_to_date(F.col("hour_no"))).alias(
                "week_start"
            )
        )
        .agg(
            F.count("*").alias("n"),
            F.sqrt(mean_squared_error("seasonal")).alias("seasonal_rmse"),
            F.sqrt(mean_squared_error("naive")).alias("naive_rmse"),
        )
    )


def fill_hourly_gaps(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Build an hourly series per detector, linearly interpolating missing and failed hours."""
    window = Window.partitionBy("detector_id").orderBy("hour_no")
    observed = (
        filter_valid_start_times(readings, year)
        .filter("detector_id is not null")
        .groupBy("detector_id", "hour_no")
        .agg(
            F.sum("lane_count").alias("volume"),
            F.count_if(is_failed()).alias("n_failed"),
        )
        .filter("volume is not null and n_failed = 0")
    )
    return (
        observed.withColumns(
            {
                "hours": F.lead("hour_no").over(window) - F.col("hour_no"),
                "rise": F.lead("volume").over(window) - F.col("volume"),
            }
        )
        .fillna({"hours": 1, "rise": 0})
        .withColumn("step", F.expr("explode(sequence(0, hours - 1))"))
        .select(
            "detector_id",
            times.epoch_hour_to_timestamp(F.expr("hour_no + step")).alias("hour_start"),
            F.expr("volume + double(rise) * step / hours as volume"),
            F.expr("step > 0 as is_filled"),
        )
    )

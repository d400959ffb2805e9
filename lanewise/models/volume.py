"""Hourly volume forecasting with a single gradient-boosted tree model for all detectors."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.times import epoch_hour_to_date
from lanewise.models.features import predict
from lanewise.models.trees import boosted_trees, fit_trees
from lanewise.operators.forecasting import hourly_series, is_before, with_hour_start
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR
from lanewise.sources.workspace import checkpoint

_FEATURES = ["hour_of_day", "weekday", "month", "usual_tenths"]


def _with_features(hourly_df: DataFrame, is_history: Column) -> DataFrame:
    """Add the detector's baseline ``level`` and model features, using only historical volumes."""
    history_mean = F.avg(F.when(is_history, F.col("actual")))
    detector_window = Window.partitionBy("detector_id")
    detector_hour_window = Window.partitionBy("detector_id", "hour_of_day")
    mean_df = hourly_df.drop("hour_of_week").withColumn(
        "mean", history_mean.over(detector_window)
    )
    baseline_df = checkpoint(
        mean_df.withColumn("usual", history_mean.over(detector_hour_window))
    )

    # Cold-start fallback for new detectors: 24 hourly means, plus the overall mean keyed by None.
    global_means = dict(
        baseline_df.filter(is_history).rollup("hour_of_day").avg("actual").collect()
    )
    hourly_fallback = F.get(
        F.lit([global_means.get(hour) for hour in range(24)]), F.col("hour_of_day")
    )
    level = F.greatest(F.coalesce("mean", F.lit(global_means.get(None))), F.lit(1.0))
    reading_date = epoch_hour_to_date(F.col("hour_no"))
    return baseline_df.withColumns(
        {
            "level": level,
            "weekday": F.weekday(reading_date),
            "month": F.month(reading_date),
            "usual_tenths": F.floor(
                F.coalesce("usual", "mean", hourly_fallback, level) * 10 / level
            ),
        }
    )


def calendar_forecast_gbt(
    readings: DataFrame, year: int = DEFAULT_YEAR, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast hourly volume per detector from ``cutoff`` onward, training only on earlier hours.

    Volume varies widely between roads, so the target is normalized by the detector's level (its
    historical mean). The features are calendar fields and the detector's mean volume for the hour
    of day, in tenths of its level. New detectors fall back to the global means.
    """
    is_history = is_before(cutoff)
    hourly_df = _with_features(hourly_series(readings, year), is_history)
    # Weight the normalized target by the squared level so the loss matches that of raw volumes.
    cells = (
        hourly_df.filter(is_history)
        .groupBy(*_FEATURES)
        .agg(
            F.expr("sum(level * level) as weight"),
            F.expr("sum(level * actual) / sum(level * level) as label"),
        )
    )
    model = fit_trees(boosted_trees(), cells, _FEATURES, rebalance=False)
    return (
        predict(model, hourly_df.filter(~is_history))
        .selectExpr(
            "detector_id", "hour_no", "actual", "predicted * level as predicted"
        )
        .transform(with_hour_start)
    )

"""Predict which sites will be congested in the next hour.

Window functions run over hourly speeds per site, so partition size is bounded by the number of
hours regardless of traffic volume.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.times import epoch_hour_to_date, hour_of_day
from lanewise.models.classification import forecast_risk
from lanewise.operators.congestion import filter_speed_readings
from lanewise.operators.forecasting import is_before, with_hour_start
from lanewise.operators.grouping import sum_by_key_and_period
from lanewise.operators.timekeys import filter_valid_start_times
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR, SLOW_SPEED
from lanewise.sources.workspace import checkpoint

_OUTCOME_COLUMNS = ["site_key", "hour_no", "is_slow"]


def _build_features(slow_speed: float) -> dict[str, Column]:
    """Build calendar features and per-site history features.

    The lookback windows cover the previous hour, all earlier hours, and earlier hours with the same
    hour of day and day type (weekday or weekend).
    """
    hour = hour_of_day(F.col("hour_no"))
    is_workday = F.weekday(epoch_hour_to_date(F.col("hour_no"))) < 5
    # Signed distance from the speed threshold, bounded by tanh so that outliers cannot dominate.
    margin = F.tanh((F.col("speed") - slow_speed) / (slow_speed / 3))
    site_window = Window.partitionBy("site_key").orderBy("hour_no")
    same_time_window = Window.partitionBy("site_key", hour, is_workday).orderBy(
        "hour_no"
    )
    lookback_windows = {
        "last_hour": site_window.rangeBetween(-1, -1),
        "overall": site_window.rowsBetween(Window.unboundedPreceding, -1),
        "same_time": same_time_window.rowsBetween(Window.unboundedPreceding, -1),
    }
    features = {f"workday_hour_{h}": is_workday & (hour == h) for h in range(24)}
    for name, window in lookback_windows.items():
        features |= {
            f"{name}_known": F.count("*").over(window) > 0,
            f"{name}_slow": F.nvl(
                F.avg(F.col("is_slow").cast("int")).over(window), F.lit(0)
            ),
            f"{name}_margin": F.nvl(F.avg(margin).over(window), F.lit(1)),
        }
    return features


def build_site_hour_examples(
    readings: DataFrame, year: int = DEFAULT_YEAR, slow_speed: float = SLOW_SPEED
) -> DataFrame:
    """Build one example per site-hour with speed data, with ``is_slow`` as the label.

    Features use only readings from earlier hours.
    """
    speeds = (
        filter_speed_readings(filter_valid_start_times(readings, year))
        .filter("site_key is not null")
        .withColumn("speed_sum", F.expr("double(lane_speed) * lane_count"))
        .select("site_key", "hour_no", "speed_sum", "lane_count")
    )
    return (
        sum_by_key_and_period(speeds, "site_key", "hour_no", readings.count())
        .select(
            "site_key",
            "hour_no",
            F.try_divide("speed_sum", "lane_count").alias("speed"),
        )
        .withColumn("is_slow", F.col("speed") < slow_speed)
        .select(
            *_OUTCOME_COLUMNS,
            *(value.alias(name) for name, value in _build_features(slow_speed).items()),
        )
    )


def congestion_forecast(
    readings: DataFrame,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
    slow_speed: float = SLOW_SPEED,
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit a logistic regression on hours before ``cutoff`` and predict ``risk`` for the rest."""
    examples = checkpoint(build_site_hour_examples(readings, year, slow_speed))
    features = [name for name in examples.columns if name not in _OUTCOME_COLUMNS]
    model, scored = forecast_risk(examples, features, "is_slow", is_before(cutoff))
    return model, with_hour_start(scored.select(*_OUTCOME_COLUMNS, "risk"))

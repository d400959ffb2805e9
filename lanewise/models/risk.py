"""Next-day device failure risk prediction."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.conditions import null_as_false, is_failed
from lanewise.functions.times import is_valid_clock
from lanewise.models.classification import forecast_risk
from lanewise.operators.timekeys import filter_valid_dates
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR
from lanewise.sources.workspace import checkpoint

FEATURES = (
    "last_rate",
    "last_was_bad",
    "ended_failing",
    "week_bad_share",
    "lifetime_bad_share",
)


def build_device_day_examples(
    readings: DataFrame, year: int = DEFAULT_YEAR, failure_threshold: float = 0.1
) -> DataFrame:
    """Build the ``is_bad`` label and lagged features for each device and day.

    A day is bad if its failure rate is at least ``failure_threshold``. Days are included only if
    the device also has readings on the previous day.
    """
    valid_start = F.when(is_valid_clock("start_time"), F.col("start_time"))
    daily_stats = (
        filter_valid_dates(readings, year)
        .filter("device_id is not null")
        .groupBy("device_id", "reading_date")
        .agg(
            (F.count_if(is_failed()) / F.count("*")).alias("rate"),
            null_as_false(
                F.max(F.when(is_failed(), valid_start)) == F.max(valid_start)
            ).alias("ends_failing"),
        )
        .withColumns(
            {
                "is_bad": F.col("rate") >= failure_threshold,
                "day_no": F.unix_date("reading_date"),
            }
        )
    )
    device_window = Window.partitionBy("device_id").orderBy("day_no")
    bad_day_rate = F.avg(F.col("is_bad").cast("int"))
    features = {
        "last_rate": F.lag("rate").over(device_window),
        "last_was_bad": F.lag("is_bad").over(device_window),
        "ended_failing": F.lag("ends_failing").over(device_window),
        "week_bad_share": bad_day_rate.over(device_window.rangeBetween(-7, -1)),
        "lifetime_bad_share": bad_day_rate.over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    return (
        daily_stats.withColumns(
            {**features, "last_day_no": F.lag("day_no").over(device_window)}
        )
        .filter("last_day_no = day_no - 1")
        .select("device_id", "reading_date", "is_bad", *FEATURES)
    )


def failure_risk_model(
    readings: DataFrame, year: int = DEFAULT_YEAR, cutoff: date = DEFAULT_CUTOFF
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit a logistic regression on days before ``cutoff`` and predict ``risk`` for the rest."""
    examples = checkpoint(build_device_day_examples(readings, year))
    model, scored_df = forecast_risk(
        examples, FEATURES, "is_bad", F.col("reading_date") < cutoff
    )
    return model, scored_df.select("device_id", "reading_date", "is_bad", "risk")

"""Residuals and regression error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numeric import varies


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add a ``residual`` column equal to ``actual - predicted``."""
    return predictions.withColumn("residual", F.expr("actual - predicted"))


def mean_squared_error(predicted: str = "predicted") -> Column:
    """Return an aggregate for the mean squared error of a prediction column against ``actual``."""
    error = F.col(predicted).cast("double") - F.col("actual")
    return F.avg(error * error)


def error_measures() -> list[Column]:
    """Return the aggregates ``n``, ``mse``, ``rmse`` and ``r2``.

    ``r2`` is null if ``actual`` is constant.
    """
    mse = mean_squared_error()
    r2 = F.when(varies("actual"), 1 - F.try_divide(mse, F.var_pop("actual")))
    metrics = {"n": F.count("actual"), "mse": mse, "rmse": F.sqrt(mse), "r2": r2}
    return [metric.alias(name) for name, metric in metrics.items()]


def regression_metrics(
    predictions: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``error_measures`` for the predictions, overall or per group, in one pass."""
    scored = predictions.filter("actual is not null and predicted is not null")
    return scored.groupBy(*by).agg(*error_measures())

"""Regression models for lane speed."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from lanewise.models.features import (
    actual_vs_predicted,
    drop_incomplete,
    prepare_examples,
)
from lanewise.models.linear import LinearModel, fit_huber, fit_least_squares
from lanewise.models.trees import aggregate_cells, fit_trees, regression_tree
from lanewise.operators.errors import mean_squared_error
from lanewise.schema import CLASS_COUNTS
from lanewise.sources.tables import create_small_dataframe

LABEL = "lane_speed"
LOAD_FEATURES = ("lane_count", "lane_occupancy")
TREE_FEATURES = (*LOAD_FEATURES, "month", "day", "time")
LINEAR_FEATURES = (*LOAD_FEATURES, *CLASS_COUNTS.values())


def speed_tree(
    readings: DataFrame, max_depth: int = 10
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit a decision tree on traffic load, date and time of day; return it with test predictions."""
    examples = prepare_examples(readings, LABEL, TREE_FEATURES, "reading_id")
    cells = aggregate_cells(examples.train, LABEL, examples.features)
    model = fit_trees(
        regression_tree(max_depth), cells, examples.features, rebalance=False
    )
    return model, actual_vs_predicted(model, examples)


def speed_linear(
    samples: DataFrame,
    label: str = LABEL,
    features: Sequence[str] = LINEAR_FEATURES,
    keep: Sequence[str] = (),
) -> tuple[LinearModel | None, DataFrame]:
    """Fit a least squares regression on traffic load and vehicle class counts.

    Returns the model and its test predictions, with a ``test_mse`` column.
    """
    examples = prepare_examples(samples, label, features, "sample_id")
    model = fit_least_squares(examples.train, examples.features, label)
    predictions = actual_vs_predicted(model, examples, keep)
    return model, predictions.withColumn(
        "test_mse", predictions.agg(mean_squared_error()).scalar()
    )


def robust_speed_fit(samples: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Fit a Huber regression of speed on traffic load and return its coefficients.

    The influence of each residual is capped at ``threshold`` mph.
    """
    complete_df = drop_incomplete(samples, [*LOAD_FEATURES, LABEL])
    model = fit_huber(complete_df, LOAD_FEATURES, LABEL, threshold)
    terms = {"intercept": model.intercept, **model.coefficients} if model else {}
    return create_small_dataframe(
        samples.sparkSession, terms.items(), "term string, coefficient double"
    )

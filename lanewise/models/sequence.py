"""Predicting a detector's next daily volume from its recent history with gradient-boosted trees."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.models.features import predict
from lanewise.models.trees import regression_tree
from lanewise.operators.errors import mean_squared_error
from lanewise.reporting import report
from lanewise.sources.workspace import checkpoint

VALIDATION_PERCENT = 20


@dataclass(frozen=True)
class SequenceFit:
    """An ensemble of ``kept_trees`` trees, its validation ``predictions`` and per-iteration losses.

    If training stopped early, the last loss is that of the rejected tree.
    """

    model: PipelineModel | None
    predictions: DataFrame
    validation_losses: list[float]
    kept_trees: int


def hold_out_latest(windows: DataFrame, percent: int = VALIDATION_PERCENT) -> DataFrame:
    """Checkpoint ``windows``, flagging the latest ``percent`` of dates as ``is_validation``."""
    checkpointed_df = checkpoint(windows)
    dates = sorted(
        checkpointed_df.agg(F.collect_set("reading_date")).first()[0], reverse=True
    )
    validation_dates = dates[: math.ceil(len(dates) * percent / 100)]
    return checkpointed_df.withColumn(
        "is_validation", F.col("reading_date").isin(validation_dates)
    )


def _build_ensemble(
    n_steps: int, trees: list[Transformer], learning_rate: float
) -> PipelineModel:
    """Build a pipeline that maps ``history`` to ``predicted`` by summing the tree outputs.

    Every tree after the first is scaled by ``learning_rate``.
    """
    feature_cols = [f"step_{step}" for step in range(n_steps)]
    feature_sql = ", ".join(
        f"history[{step}] as {name}" for step, name in enumerate(feature_cols)
    )
    terms = (
        f"{learning_rate if index else 1} * tree_{index}" for index in range(len(trees))
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"select *, {feature_sql} from __THIS__"),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            *trees,
            SQLTransformer(
                statement=f"select *, {' + '.join(terms) or 0} predicted from __THIS__"
            ),
        ]
    )


def sequence_regression(
    windows: DataFrame,
    validation_percent: int = VALIDATION_PERCENT,
    max_trees: int = 10,
    max_depth: int = 5,
    learning_rate: float = 0.2,
) -> SequenceFit:
    """Fit boosted trees on ``forecasting.sequence_windows`` with early stopping on validation loss.

    Trees are added one at a time because MLlib's boosting discards the tree that triggers early
    stopping without reporting its loss.
    """
    split_df = hold_out_latest(windows, validation_percent).withColumnRenamed(
        "label", "actual"
    )
    train_df = split_df.filter("not is_validation").withColumn("weight", F.lit(1.0))
    first_row = train_df.first()
    validation_df = split_df.filter("is_validation").filter(
        F.lit(first_row is not None)
    )

    trees, losses = [], []
    model = first_row and _build_ensemble(len(first_row.history), trees, learning_rate)
    while model and len(trees) == len(losses) < max_trees:
        residuals = model.transform(train_df).withColumn(
            "label", F.expr("actual - predicted")
        )
        tree = (
            regression_tree(max_depth)
            .setPredictionCol(f"tree_{len(trees)}")
            .fit(residuals)
        )
        candidate_model = _build_ensemble(
            len(first_row.history), [*trees, tree], learning_rate
        )
        loss = (
            candidate_model.transform(validation_df)
            .agg(mean_squared_error())
            .first()[0]
        )
        if has_improved := loss < min(losses, default=math.inf):
            model, trees = candidate_model, [*trees, tree]
        losses.append(loss)
        outcome = "kept" if has_improved else "dropped, stopping"
        report(f"Validation loss after tree {len(losses)}: {loss:.6g} ({outcome})")

    predictions = predict(model, validation_df).select(
        "detector_id", "reading_date", "actual", "predicted"
    )
    return SequenceFit(model, predictions, losses, len(trees))

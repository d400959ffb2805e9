"""Train and evaluate binary classifiers that predict event probabilities from historical data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ClassificationMetrics:
    """Accuracy at a 0.5 threshold (``right_share``), Brier score and ROC AUC of ``n`` predictions.

    Undefined metrics are None. For example, ROC AUC requires both classes to be present.
    """

    n: int
    right_share: float | None
    brier_score: float | None
    roc_area: float | None


def forecast_risk(
    examples: DataFrame, features: Sequence[str], label_col: str, is_train: Column
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit a logistic regression on the rows matching ``is_train`` and score the remaining rows.

    Returns the model and the scored rows, where ``risk`` is the probability of ``label_col``. If
    there are no training rows, the model is None and ``risk`` is null.
    """
    train_df = examples.filter(is_train).withColumn(
        "label", F.col(label_col).cast("double")
    )
    test_df = examples.filter(~is_train)
    if train_df.isEmpty():
        return None, test_df.withColumn("risk", F.lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # Light regularization keeps the weights finite when a feature perfectly separates the classes.
    classifier = LogisticRegression(family="binomial", regParam=0.01)
    model = Pipeline(stages=[assembler, classifier]).fit(train_df)
    return model, model.transform(test_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def evaluate_risk_predictions(df: DataFrame, label_col: str) -> ClassificationMetrics:
    """Evaluate non-null ``risk`` predictions against the boolean ``label_col``."""
    scored = df.filter("risk is not null").selectExpr(
        "risk", f"double({label_col}) as label"
    )
    n, accuracy, brier_score, has_both_classes = scored.selectExpr(
        "count(*)",
        "avg(int(round(risk) = label))",
        "avg(pow(risk - label, 2))",
        "min(label) < max(label)",
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return ClassificationMetrics(
        n,
        accuracy,
        brier_score,
        evaluator.evaluate(scored) if has_both_classes else None,
    )

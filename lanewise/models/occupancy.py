"""Training data preparation and missing value imputation for lane occupancy."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.conditions import is_healthy
from lanewise.functions.times import SECONDS_PER_DAY, clock_seconds_sql
from lanewise.models.features import (
    Examples,
    is_training_row,
    predict,
    prepare_examples,
)
from lanewise.models.trees import aggregate_cells, fit_trees, regression_tree
from lanewise.sources.filesystem import Folder

LABEL = "lane_occupancy"
# Required columns. The numeric ones, lane and speed, are used as features.
INPUTS = ("cst_time", "lane_id", "device_id", "detector_id", "lane_speed")

# Occupancy is approximately density (vehicles per mile) times vehicle length. Each feature maps to
# its SQL expression and the upper bound of its typical range.
_START = clock_seconds_sql("start_time")
_END = clock_seconds_sql("end_time")
_INTERVAL_SECONDS_SQL = f"pmod({_END} - {_START}, {SECONDS_PER_DAY})"
_IMPUTER_FEATURES = {
    "density": (
        f"try_divide(lane_count * 3600d, {_INTERVAL_SECONDS_SQL} * lane_speed)",
        250,
    ),
    "large_twentieths": ("try_divide(large_class_count * 20d, lane_count)", 20),
    "speed_fives": ("lane_speed / 5", 20),
}


def select_model_columns(
    readings: DataFrame, columns: Sequence[str] = (*INPUTS, LABEL)
) -> DataFrame:
    """Select the input and label columns of the occupancy models."""
    return readings.select(*columns)


def build_occupancy_examples(
    readings: DataFrame,
    label: str = LABEL,
    inputs: Sequence[str] = INPUTS,
    key: str = "reading_id",
) -> Examples:
    """Prepare readings as examples for ``models.regression``."""
    return prepare_examples(readings, label, inputs, key)


def _with_imputation_split(readings: DataFrame) -> DataFrame:
    """Filter to healthy readings of moving traffic and tag them ``train``, ``test`` or ``fill``."""
    split = F.when(is_training_row("reading_id"), "train").otherwise("test")
    role = F.when(F.col(LABEL).between(1, 100), split).when(
        F.expr(f"nvl({LABEL}, 0) = 0"), "fill"
    )
    eligible_df = readings.filter(
        F.expr("lane_count > 0 and lane_speed > 0") & is_healthy()
    )
    return eligible_df.withColumn("role", role)


def _bin_index_sql(expr: str, linear_limit: int) -> str:
    """Build SQL for the bin index of ``expr``, or -1 if it is null.

    Bins have unit width up to ``linear_limit`` and are logarithmic above it, four per doubling.
    This avoids clipping large values and keeps the number of training cells low despite outliers.
    """
    log_scaled = f"{linear_limit} + 4 * log2(({expr}) / {linear_limit})"
    return f"greatest(floor(if({expr} > {linear_limit}, {log_scaled}, {expr})), -1)"


def fit_occupancy_imputer(readings: DataFrame) -> PipelineModel | None:
    """Fit a pipeline that predicts occupancy from a reading's other columns.

    Returns None if there is no training data. The pipeline derives its own features, so a saved
    model can score raw readings without preprocessing.
    """
    feature_sql = ", ".join(
        f"{_bin_index_sql(*spec)} as {name}" for name, spec in _IMPUTER_FEATURES.items()
    )
    featurizer = SQLTransformer(statement=f"select *, {feature_sql} from __THIS__")
    train_df = featurizer.transform(
        _with_imputation_split(readings).filter("role = 'train'")
    )
    features = list(_IMPUTER_FEATURES)
    cells = aggregate_cells(train_df, LABEL, features)
    tree_model = fit_trees(
        regression_tree(max_depth=8), cells, features, rebalance=False
    )
    return tree_model and PipelineModel([featurizer, *tree_model.stages])


def load_or_fit_occupancy_imputer(
    readings: DataFrame, root: str
) -> PipelineModel | None:
    """Load the model under ``root``, first fitting it on ``readings`` and saving it if missing."""
    folder = Folder(readings.sparkSession, root)
    if not folder.is_complete("model"):
        model = fit_occupancy_imputer(readings)
        if model is None:
            return None
        folder.publish_folder("model", model.save)
    return PipelineModel.load(folder.child("model"))


def fill_missing_occupancy(
    readings: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Predict an ``estimate`` for missing occupancy, and for held-out readings for evaluation."""
    scored_df = predict(
        model, _with_imputation_split(readings).filter("role != 'train'")
    )
    return scored_df.selectExpr("reading_id", "role", LABEL, "predicted as estimate")

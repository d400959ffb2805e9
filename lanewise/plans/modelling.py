"""Reports that fit occupancy and speed models and evaluate them on a held-out test set."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.devices import site_key
from lanewise.models import features, linear, occupancy, regression, speed, trees
from lanewise.operators import errors
from lanewise.plans.sql_terms import ERROR_METRICS, SITE_KEY
from lanewise.sources.tables import load_readings, load_table
from lanewise.sources.workspace import scratch_dir

_MODEL_COLUMNS = "cst_time, lane_id, device_id, detector_id, lane_speed, lane_occupancy"
_IS_TRAIN = "('0x' || md5('42:' || reading_id)[:8])::BIGINT % 100 < 80"
_EXAMPLES = f"""(SELECT *, {_IS_TRAIN} AS is_train
    FROM (SELECT reading_id, {_MODEL_COLUMNS} FROM lane_readings) WHERE COLUMNS(*) IS NOT NULL)"""
# Solve least squares for two features using Cramer's rule.
_LINEAR_FIT = f"""(
    SELECT (ly * ss - sy * ls) / (ll * ss - ls * ls) AS per_lane,
        (sy * ll - ly * ls) / (ll * ss - ls * ls) AS per_speed,
        y - per_lane * l - per_speed * s AS intercept
    FROM (SELECT avg(lane_id) AS l, avg(lane_speed) AS s, avg(lane_occupancy) AS y,
            var_pop(lane_id) AS ll, var_pop(lane_speed) AS ss, covar_pop(lane_id, lane_speed) AS ls,
            covar_pop(lane_id, lane_occupancy) AS ly, covar_pop(lane_speed, lane_occupancy) AS sy
          FROM {_EXAMPLES} WHERE is_train HAVING count(*) > 0))"""
_LINEAR_PREDICTIONS = f"""(
    SELECT reading_id, device_id, lane_occupancy::DOUBLE AS actual,
        intercept + per_lane * lane_id + per_speed * lane_speed AS predicted
    FROM {_EXAMPLES} JOIN {_LINEAR_FIT} ON NOT is_train)"""


def _load_occupancy_examples(spark: SparkSession, data_dir: str) -> features.Examples:
    return occupancy.build_occupancy_examples(load_readings(spark, data_dir))


def _fit_linear_model(examples: features.Examples) -> linear.LinearModel | None:
    return linear.fit_least_squares(examples.train, examples.features, examples.label)


def _fit_predict_ensemble(examples: features.Examples, kind: str) -> DataFrame:
    return features.actual_vs_predicted(
        regression.fit_regressors(examples, [kind])[kind], examples
    )


MODEL_COLUMNS_SQL = f"SELECT {_MODEL_COLUMNS} FROM lane_readings"


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input and label columns for the occupancy models."""
    return occupancy.select_model_columns(load_readings(spark, data_dir))


DROP_INCOMPLETE_SQL = "SELECT * FROM lane_readings WHERE COLUMNS(*) IS NOT NULL"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a null in any column."""
    return features.drop_incomplete(load_readings(spark, data_dir))


ASSEMBLE_FEATURES_SQL = f"""
SELECT {_MODEL_COLUMNS}, [lane_id, lane_speed]::DOUBLE[] AS features FROM {_EXAMPLES}"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete model input rows with their MLlib feature vector converted to an array."""
    complete_df = features.drop_incomplete(model_columns(spark, data_dir))
    assembled_df = features.assemble_features(complete_df, occupancy.LABEL)
    return assembled_df.withColumn("features", vector_to_array(F.col("features")))


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT *, if({_IS_TRAIN}, 'train', 'test') AS split FROM lane_readings"
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the training or test set using a deterministic 80/20 split."""
    return features.with_split(load_readings(spark, data_dir), key="reading_id")


OCCUPANCY_FEATURE_SPLIT_SQL = f"""
SELECT reading_id, [lane_id, lane_speed]::DOUBLE[] AS features, lane_occupancy::DOUBLE AS label,
    if(is_train, 'train', 'test') AS split
FROM {_EXAMPLES}"""


def occupancy_feature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy features, label and train/test assignment for each complete row."""
    return _load_occupancy_examples(spark, data_dir).table()


OCCUPANCY_LINEAR_SQL = (
    f"SELECT reading_id, actual, predicted FROM {_LINEAR_PREDICTIONS}"
)


def occupancy_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model and return actual and predicted occupancy for the test set."""
    examples = _load_occupancy_examples(spark, data_dir)
    return features.actual_vs_predicted(_fit_linear_model(examples), examples)


ACTUAL_VS_PREDICTED_SQL = (
    f"SELECT *, actual - predicted AS residual FROM ({OCCUPANCY_LINEAR_SQL})"
)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear occupancy model's predictions and residuals for its diagnostic plot."""
    return errors.with_residuals(occupancy_linear(spark, data_dir))


LINEAR_COEFFICIENTS_SQL = f"""
SELECT unnest([0, 1]) AS feature_index, unnest(['lane_id', 'lane_speed']) AS feature,
    unnest([per_lane, per_speed]) AS coefficient
FROM {_LINEAR_FIT}"""


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient of each feature in the linear occupancy model."""
    return linear.linear_coefficients(
        spark, _fit_linear_model(_load_occupancy_examples(spark, data_dir))
    )


REGRESSION_METRICS_SQL = f"""
SELECT {SITE_KEY} AS site_key, {ERROR_METRICS} FROM {_LINEAR_PREDICTIONS} GROUP BY site_key"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear occupancy model's test error per site to show where it fits poorly."""
    examples = _load_occupancy_examples(spark, data_dir)
    predictions = features.actual_vs_predicted(
        _fit_linear_model(examples), examples, keep=["device_id"]
    )
    return errors.regression_metrics(predictions, by=[site_key().alias("site_key")])


def occupancy_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return actual and predicted occupancy for the test set."""
    return _fit_predict_ensemble(_load_occupancy_examples(spark, data_dir), "forest")


def occupancy_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return actual and predicted occupancy for the test set."""
    return _fit_predict_ensemble(_load_occupancy_examples(spark, data_dir), "gbt")


def compare_regressors(
    spark: SparkSession,
    data_dir: str,
    label: str = occupancy.LABEL,
    inputs: Sequence[str] = occupancy.INPUTS,
) -> DataFrame:
    """Evaluate linear, random forest and GBT occupancy models on the same train/test split.

    Also reports the feature importances.
    """
    examples = occupancy.build_occupancy_examples(
        load_readings(spark, data_dir), label, inputs
    )
    comparison = regression.compare_regressors(examples)
    regression.report_importances(comparison)
    return comparison.scores


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the random forest and GBT occupancy models."""
    examples = _load_occupancy_examples(spark, data_dir)
    models = regression.fit_regressors(examples, ["forest", "gbt"])
    return trees.tree_feature_importance(examples, models)


def tune_occupancy_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation errors for three forest depths and the best model's test error."""
    return regression.tune_forest(_load_occupancy_examples(spark, data_dir)).scores


def fill_missing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an occupancy model, then use it to impute missing occupancy values."""
    readings = load_readings(spark, data_dir)
    model = occupancy.load_or_fit_occupancy_imputer(
        readings, scratch_dir(spark, "occupancy-filler")
    )
    return occupancy.fill_missing_occupancy(readings, model)


def speed_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree and return actual and predicted speed for the test set."""
    _, predictions = speed.speed_tree(load_readings(spark, data_dir))
    return predictions


def speed_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares speed model and return test set actuals, predictions and error."""
    _, predictions = speed.speed_linear(load_table(spark, data_dir, "speed_samples"))
    return predictions


def robust_speed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of speed on count and occupancy, down-weighting sensor spikes."""
    return speed.robust_speed_fit(load_table(spark, data_dir, "speed_samples"))

"""MLlib regression trees trained on pre-aggregated examples.

Under squared error, rows with identical features are equivalent to one row with their mean label,
weighted by their count. A single aggregation reduces the readings to such *cells*, and the hundred
or so passes that an ensemble needs run over those. Low-cardinality features such as lane and speed
produce only a few thousand cells regardless of input size.
"""

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numeric import varies
from lanewise.models.features import Examples
from lanewise.schema import DEFAULT_SEED
from lanewise.sources.tables import create_small_dataframe
from lanewise.sources.workspace import checkpoint

# A random forest bootstraps its input. Hashing each cell's rows into bags lets it resample the
# bags, which perturbs the cell's mean as resampling the original rows would.
N_BAGS = 30
# A tree with an empty bootstrap sample would predict 0. To guard against this, a forest's input is
# padded with this many copies of one row, with a weight that is negligible in any other sample.
_RESERVE_ROWS = 32
_RESERVE_WEIGHT = 2**-24

# Enough bins for a split threshold at every mile per hour, including rare traffic jam speeds.
_TREE_PARAMS = {"weightCol": "weight", "predictionCol": "predicted", "maxBins": 256}


def regression_tree(max_depth: int, seed: int = DEFAULT_SEED) -> DecisionTreeRegressor:
    """Create a decision tree regressor."""
    return DecisionTreeRegressor(maxDepth=max_depth, seed=seed, **_TREE_PARAMS)


def random_forest(
    trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestRegressor:
    """Create a random forest regressor."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, seed=seed, **_TREE_PARAMS
    )


def boosted_trees(
    trees: int = 20, max_depth: int = 5, step: float = 0.1, seed: int = DEFAULT_SEED
) -> GBTRegressor:
    """Create a gradient-boosted tree regressor with squared error loss."""
    return GBTRegressor(
        maxIter=trees, maxDepth=max_depth, stepSize=step, seed=seed, **_TREE_PARAMS
    )


def aggregate_cells(
    df: DataFrame, label: str, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Aggregate each group to a cell: row count (``weight``) and label mean, variance and range."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("weight"),
        F.avg(label).alias("label"),
        F.var_pop(label).alias("variance"),
        F.min(label).alias("lowest"),
        F.max(label).alias("highest"),
    )


def build_bagged_cells(examples: Examples, bags: int = N_BAGS) -> DataFrame:
    """Aggregate cells by train/test split, ``bag`` and features. Duplicate rows share a bag."""
    bag = F.pmod(F.xxhash64(examples.key), F.lit(bags)).alias("bag")
    return aggregate_cells(
        examples.rows, examples.label, ["is_train", bag, *examples.features]
    )


def compute_cell_metrics(scored_cells: DataFrame) -> DataFrame:
    """Compute exact row-level ``rmse`` and ``r2`` from cells with a ``predicted`` column."""
    return scored_cells.selectExpr(
        "sum(weight * (pow(predicted - label, 2) + variance)) / sum(weight) as mse",
        "sum(weight * (pow(label, 2) + variance)) / sum(weight) as mean_square",
        "sum(weight * label) / sum(weight) as mean",
        "min(lowest) < max(highest) as varies",
    ).selectExpr(
        "sqrt(mse) as rmse",
        "if(varies, 1 - try_divide(mse, mean_square - mean * mean), null) as r2",
    )


def fit_trees(
    estimator: Estimator,
    cells: DataFrame,
    features: Sequence[str],
    rebalance: bool = True,
) -> PipelineModel | None:
    """Fit on rows with ``features``, ``label`` and ``weight``. Return None if the input is empty.

    The rows are first rebalanced, sorted within partitions and checkpointed. This makes the model
    reproducible for a given seed and avoids rescanning the source if an executor is lost.
    Pass ``rebalance=False`` for the direct output of an aggregation, whose partitions are already
    sized appropriately.
    """
    columns = [*features, "label", "weight"]
    input_df = cells.select(*columns)
    if rebalance:
        input_df = input_df.hint("rebalance", *columns)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = checkpoint(assembler.transform(input_df.sortWithinPartitions(*columns)))
    n_rows, *non_constant_mask = train_df.agg(
        F.count("*"), *map(varies, features)
    ).first()
    if n_rows == 0:
        return None
    if any(non_constant_mask) and not all(non_constant_mask):
        # Drop constant features: a forest ends a branch when it samples a feature it cannot split.
        assembler.setInputCols(list(compress(features, non_constant_mask)))
        train_df = assembler.transform(train_df.drop("features"))
    if estimator.hasParam("bootstrap"):
        weights = F.explode(
            F.array_repeat(F.col("weight") * _RESERVE_WEIGHT, _RESERVE_ROWS)
        )
        train_df = train_df.union(
            checkpoint(
                train_df.orderBy(*columns).limit(1).withColumn("weight", weights)
            )
        )
    return PipelineModel([assembler, estimator.fit(train_df)])


def _get_feature_importances(model: PipelineModel) -> dict[str, float]:
    assembler, tree_model = model.stages[-2:]
    return dict(
        zip(assembler.getInputCols(), tree_model.featureImportances.toArray().tolist())
    )


def tree_feature_importance(
    examples: Examples, models: Mapping[str, PipelineModel | None]
) -> DataFrame:
    """Return each model's nonzero feature importances, as fractions of squared error reduction."""
    rows = [
        (name, examples.features.index(feature), feature, importance)
        for name, model in models.items()
        if model is not None
        for feature, importance in _get_feature_importances(model).items()
        if importance > 0
    ]
    schema = "model string, feature_index int, feature string, importance double"
    return create_small_dataframe(examples.rows.sparkSession, rows, schema)

"""Fitting, comparing and tuning regression models on any prepared examples."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lanewise.concurrency import map_concurrently
from lanewise.models import trees
from lanewise.models.features import Examples, predict
from lanewise.models.linear import fit_least_squares
from lanewise.reporting import report
from lanewise.sources.tables import create_small_dataframe
from lanewise.sources.workspace import checkpoint

KINDS = ("linear", "forest", "gbt")
_ENSEMBLES = {"forest": trees.random_forest, "gbt": trees.boosted_trees}


@dataclass(frozen=True)
class ModelComparison:
    """Fitted ``models`` by kind, their test ``scores``, and the ensembles' ``importances``."""

    models: dict[str, Transformer | None]
    scores: DataFrame
    importances: DataFrame


@dataclass(frozen=True)
class TuningResult:
    """The ``scores`` for each candidate depth, and the best forest refitted on all training rows."""

    model: PipelineModel | None
    scores: DataFrame


def _fit_models(
    cells: DataFrame, features: Sequence[str], kinds: Sequence[str]
) -> dict[str, Transformer | None]:
    if unknown_kinds := set(kinds) - set(KINDS):
        raise ValueError(
            f"Unknown model kinds {sorted(unknown_kinds)}; choose from {KINDS}"
        )
    train_df = cells.filter("is_train")

    def fit_model(kind: str) -> Transformer | None:
        if kind == "linear":
            return fit_least_squares(train_df, features, "label", "weight")
        return trees.fit_trees(_ENSEMBLES[kind](), train_df, features)

    return dict(zip(kinds, map_concurrently(cells.sparkSession, fit_model, kinds)))


def _evaluate_model(model: Transformer | None, cells: DataFrame) -> Row:
    return trees.compute_cell_metrics(predict(model, cells)).first()


def _count_split_rows(cells: DataFrame) -> Row:
    return cells.selectExpr(
        "coalesce(sum(if(is_train, weight, 0)), 0) as n_train",
        "coalesce(sum(if(is_train, 0, weight)), 0) as n_test",
    ).first()


def fit_regressors(
    examples: Examples, kinds: Sequence[str]
) -> dict[str, Transformer | None]:
    """Fit one model of each kind in a single scan. Each is None if there is no training data."""
    cells = checkpoint(trees.build_bagged_cells(examples))
    return _fit_models(cells, examples.features, kinds)


def compare_regressors(
    examples: Examples, kinds: Sequence[str] = KINDS
) -> ModelComparison:
    """Fit and evaluate each kind of model on the same train/test split, scanning the input once."""
    spark = examples.rows.sparkSession
    cells = checkpoint(trees.build_bagged_cells(examples))
    models = _fit_models(cells, examples.features, kinds)
    split_counts = _count_split_rows(cells)
    test_df = cells.filter("not is_train")
    test_metrics = map_concurrently(
        spark, lambda model: _evaluate_model(model, test_df), models.values()
    )
    scores = create_small_dataframe(
        spark,
        [
            (kind, *split_counts, *metrics)
            for kind, metrics in zip(models, test_metrics)
        ],
        "model string, n_train bigint, n_test bigint, rmse double, r2 double",
    )
    ensembles = {kind: model for kind, model in models.items() if kind in _ENSEMBLES}
    return ModelComparison(
        models, scores, trees.tree_feature_importance(examples, ensembles)
    )


def report_importances(comparison: ModelComparison) -> None:
    """Report the feature importances, which are few enough to collect to the driver."""
    for row in comparison.importances.collect():
        report(f"Importance of {row.feature} to the {row.model}: {row.importance:.3f}")


def tune_forest(
    examples: Examples, depths: Sequence[int] = (3, 5, 8), n_folds: int = 3
) -> TuningResult:
    """Tune forest depth by cross-validation on the training set, and test only the best model.

    Folds with an empty validation or training set are excluded from a depth's mean RMSE.
    """
    spark = examples.rows.sparkSession
    cells = checkpoint(
        trees.build_bagged_cells(examples, bags=math.lcm(trees.N_BAGS, n_folds))
    )
    train_df = cells.filter("is_train")

    def fit_forest(depth: int, df: DataFrame) -> PipelineModel | None:
        return trees.fit_trees(
            trees.random_forest(max_depth=depth), df, examples.features
        )

    def compute_fold_rmse(trial: tuple[int, int]) -> float | None:
        depth, fold = trial
        in_fold = F.col("bag") % n_folds == fold
        return _evaluate_model(
            fit_forest(depth, train_df.filter(~in_fold)), train_df.filter(in_fold)
        ).rmse

    trials = list(product(depths, range(n_folds)))
    fold_errors: dict[int, list[float]] = {}
    for (depth, _), rmse in zip(
        trials, map_concurrently(spark, compute_fold_rmse, trials)
    ):
        if rmse is not None:
            fold_errors.setdefault(depth, []).append(rmse)
    cv_rmse = {depth: fmean(errors) for depth, errors in fold_errors.items()}

    best_depth = min(sorted(cv_rmse), key=cv_rmse.get, default=min(depths))
    model = fit_forest(best_depth, train_df)
    test_rmse = {best_depth: _evaluate_model(model, cells.filter("not is_train")).rmse}
    n_train = _count_split_rows(cells).n_train
    scores = create_small_dataframe(
        spark,
        [
            (d, n_train, cv_rmse.get(d), d == best_depth, test_rmse.get(d))
            for d in depths
        ],
        "max_depth int, n_train bigint, cv_rmse double, is_best boolean, test_rmse double",
    )
    return TuningResult(model, scores)

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.models import features, occupancy, regression, trees
from lanewise.operators.errors import regression_metrics
from lanewise.plans import modelling
from lanewise.sources.tables import load_readings
from tests.support import feed, make_reading, rows_of


@pytest.fixture(scope="module")
def planted(spark) -> features.Examples:
    """Build synthetic examples whose label depends strongly on `a`, weakly on `b` and not on `fixed`."""
    df = spark.range(2000).selectExpr(
        "id",
        "id % 17 as a",
        "id % 5 as b",
        "1 as fixed",
        "if(id = 3, null, 'text') as note",
        "date'2022-11-01' as day",
        "3 + 2 * a - b + pmod(hash(id), 100) / 50 as y",
    )
    return features.prepare_examples(df, "y", df.columns, key="id")


@pytest.fixture(scope="module")
def comparison(planted) -> regression.ModelComparison:
    return regression.compare_regressors(planted)


def test_prepare_examples_selects_numeric_features_and_drops_rows_with_any_null_input(
    planted,
):
    assert planted.features == ["a", "b", "fixed"]
    assert planted.rows.count() == 1999


@pytest.mark.parametrize("key", ["id", None])
def test_split_preserves_rows_keeps_duplicates_together_and_ignores_partitioning(
    spark, key
):
    df = spark.range(2000).union(spark.range(2000))
    train, test = map(rows_of, features.train_test_split(df, key))
    assert sorted(train + test) == rows_of(df)
    assert not set(train) & set(test)
    assert len(train) == pytest.approx(3200, rel=0.05)
    assert rows_of(features.train_test_split(df.repartition(3), key)[0]) == train


def test_trees_fit_on_aggregated_cells_match_trees_fit_on_raw_rows(planted):
    cells = trees.aggregate_cells(planted.train, "y", planted.features)
    raw_df = planted.train.withColumns({"label": F.col("y"), "weight": F.lit(1)})
    cell_predictions, row_predictions = (
        rows_of(features.actual_vs_predicted(model, planted))
        for train_df in (cells, raw_df)
        for model in [
            trees.fit_trees(trees.boosted_trees(3, 3), train_df, planted.features)
        ]
    )
    np.testing.assert_allclose(cell_predictions, row_predictions, rtol=1e-9)


def test_scores_from_aggregated_cells_match_row_level_metrics(planted, comparison):
    for score in comparison.scores.collect():
        predictions = features.actual_vs_predicted(
            comparison.models[score.model], planted
        )
        expected = regression_metrics(predictions).first()
        assert score.n_test == expected.n
        assert (score.rmse, score.r2) == pytest.approx((expected.rmse, expected.r2))
        assert score.n_train + score.n_test == 1999
        assert score.r2 > 0.5


def test_importances_rank_features_by_effect_size(comparison):
    for model_type in ("forest", "gbt"):
        importances_df = comparison.importances.filter(F.col("model") == model_type)
        importances = dict(rows_of(importances_df, "feature", "importance"))
        assert importances.keys() == {"a", "b"}
        assert importances["a"] > importances["b"]
        assert sum(importances.values()) == pytest.approx(1)


def test_forest_is_independent_of_held_out_labels_and_partitioning(planted, comparison):
    corrupted_df = planted.rows.withColumn(
        "y", F.expr("if(is_train, y, -999)")
    ).repartition(5)
    refitted_model = regression.fit_regressors(
        replace(planted, rows=corrupted_df), ["forest"]
    )["forest"]
    np.testing.assert_allclose(
        rows_of(features.actual_vs_predicted(refitted_model, planted)),
        rows_of(features.actual_vs_predicted(comparison.models["forest"], planted)),
    )


def test_constant_label_yields_null_r2_and_no_importances(planted):
    constant_examples = replace(planted, rows=planted.rows.withColumn("y", F.lit(7)))
    result = regression.compare_regressors(constant_examples, ["linear", "forest"])
    assert rows_of(result.scores, "rmse", "r2") == [(0, None), (0, None)]
    assert result.importances.isEmpty()


def test_forest_fit_on_few_rows_predicts_within_label_range(planted):
    cells = trees.aggregate_cells(
        planted.rows.filter("id in (15, 16)"), "y", planted.features
    )
    forest = trees.fit_trees(trees.random_forest(), cells, planted.features)
    (min_label,), (max_label,) = rows_of(cells, "label")
    in_range = F.col("predicted").between(min_label - 1e-9, max_label + 1e-9)
    assert forest.stages[-1].getBootstrap()
    assert forest.transform(planted.test).filter(~in_range).isEmpty()


def test_fit_regressors_rejects_unknown_model_type(planted):
    with pytest.raises(ValueError, match="Unknown model kinds"):
        regression.fit_regressors(planted, ["spline"])


def test_tuning_evaluates_only_best_cv_depth_on_test_set(planted):
    tuning = regression.tune_forest(planted, depths=(1, 6))
    shallow, deep = tuning.scores.collect()
    assert deep.cv_rmse < shallow.cv_rmse
    assert (shallow.is_best, shallow.test_rmse, deep.is_best) == (False, None, True)
    expected = regression_metrics(
        features.actual_vs_predicted(tuning.model, planted)
    ).first()
    assert deep.test_rmse == pytest.approx(expected.rmse)


def _compute_relative_rmse(predictions) -> float:
    """Return the RMSE relative to that of the best constant predictor (the mean)."""
    return (1 - regression_metrics(predictions).first().r2) ** 0.5


@pytest.mark.parametrize(
    ("report", "limit"),
    [
        (modelling.occupancy_forest, 0.95),
        (modelling.occupancy_gbt, 0.95),
        (modelling.speed_tree, 0.7),
    ],
)
def test_trees_outperform_mean_baseline_on_held_out_readings(
    spark, sample_dir, report, limit
):
    assert _compute_relative_rmse(report(spark, sample_dir)) < limit


def test_occupancy_ensembles_exceed_min_r2_and_log_importances(
    spark, sample_dir, caplog
):
    scores = dict(
        rows_of(modelling.compare_regressors(spark, sample_dir), "model", "r2")
    )
    assert scores["forest"] > 0.1 and scores["gbt"] > 0.1
    assert "Importance of lane_speed to the forest: 0." in caplog.text


def test_speed_is_top_feature_in_both_occupancy_ensembles(spark, sample_dir):
    top_features = modelling.tree_feature_importance(spark, sample_dir).filter(
        "importance > 0.5"
    )
    assert rows_of(top_features.drop("importance")) == [
        (m, 1, "lane_speed") for m in ("forest", "gbt")
    ]


def test_tuned_forest_outperforms_training_mean_baseline(spark, sample_dir):
    scores = modelling.tune_occupancy_forest(spark, sample_dir).collect()
    (best,) = (row for row in scores if row.is_best)
    examples = occupancy.build_occupancy_examples(load_readings(spark, sample_dir))
    n_train, mean = examples.train.agg(F.count("*"), F.avg(examples.label)).first()
    baseline_rmse = examples.test.agg(
        F.sqrt(F.avg((F.col(examples.label) - mean) ** 2))
    ).first()[0]
    assert [row.max_depth for row in scores] == [3, 5, 8]
    assert (best.n_train, best.cv_rmse) == (n_train, min(row.cv_rmse for row in scores))
    assert best.test_rmse < 0.95 * baseline_rmse


def test_imputer_distinguishes_extreme_speeds(spark):
    extremes = [(150, 10), (900, 50)] * 20
    readings = feed(
        spark, *(make_reading(lane_speed=s, lane_occupancy=o) for s, o in extremes)
    )
    predictions = occupancy.fit_occupancy_imputer(readings).transform(readings)
    assert rows_of(predictions, "lane_speed", "predicted") == sorted(extremes)


def test_saved_model_imputes_all_missing_occupancy_accurately(spark, sample_dir):
    imputed_df = modelling.fill_missing_occupancy(spark, sample_dir)
    assert imputed_df.filter(
        "estimate is null or estimate not between 0 and 100"
    ).isEmpty()
    replaced_values = (
        imputed_df.filter("role = 'fill'").select("lane_occupancy").distinct()
    )
    assert rows_of(replaced_values) == [(None,), (0,)]
    predictions = imputed_df.filter("role = 'test'").selectExpr(
        "lane_occupancy actual", "estimate predicted"
    )
    assert _compute_relative_rmse(predictions) < 0.7


def test_saved_model_is_reused_without_retraining(spark, tmp_path):
    labelled_df = feed(spark, *(make_reading(lane_occupancy=12) for _ in range(30)))
    occupancy.load_or_fit_occupancy_imputer(labelled_df, str(tmp_path))
    unlabelled_df = feed(
        spark, make_reading(lane_occupancy=None, end_time=None, large_class_count=None)
    )
    model = occupancy.load_or_fit_occupancy_imputer(unlabelled_df, str(tmp_path))
    imputed_df = occupancy.fill_missing_occupancy(unlabelled_df, model)
    assert rows_of(imputed_df, "role", "estimate") == [("fill", 12)]

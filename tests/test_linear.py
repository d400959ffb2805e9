import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression

from lanewise.models.features import assemble_features
from lanewise.models.linear import LinearModel, fit_huber, fit_least_squares
from lanewise.operators.errors import regression_metrics
from lanewise.plans import modelling
from lanewise.sources.tables import create_small_dataframe
from tests.support import connect_duckdb


def _create_numeric_df(spark, **columns):
    rows = np.column_stack(list(columns.values())).astype(float).tolist()
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )


def _get_model_params(model: LinearModel) -> list[float]:
    return [model.intercept, *model.coefficients.values()]


def test_least_squares_fit_and_metrics_match_mllib(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 400))
    df = _create_numeric_df(spark, a=a, b=b, actual=3 + 2 * a - b + noise)
    model = fit_least_squares(df, ["a", "b"], "actual")
    expected = LinearRegression(labelCol="actual").fit(assemble_features(df, "actual"))
    assert _get_model_params(model) == pytest.approx(
        [expected.intercept, *expected.coefficients], rel=1e-9
    )

    predictions_df = model.transform(df)
    metrics = regression_metrics(predictions_df).first()
    for name in ("mse", "rmse", "r2"):
        evaluator = RegressionEvaluator(
            labelCol="actual", predictionCol="predicted", metricName=name
        )
        assert metrics[name] == pytest.approx(
            evaluator.evaluate(predictions_df), rel=1e-9
        )


def test_least_squares_handles_constant_collinear_and_large_offset_features(spark):
    a, b = np.arange(200) % 17, np.arange(200) % 5
    df = _create_numeric_df(
        spark, a=a + 20221201, b=b, both=a + b, fixed=np.full(200, 0.1), y=3 + 2 * a - b
    )
    model = fit_least_squares(df, ["a", "b", "both", "fixed"], "y")
    assert model.coefficients["fixed"] == 0
    assert model.transform(df).selectExpr("max(abs(predicted - y))").first()[0] < 1e-6


def test_fit_returns_intercept_only_model_for_one_row_and_none_for_empty_input(spark):
    df = _create_numeric_df(spark, x=[4], y=[9])
    assert _get_model_params(fit_least_squares(df, ["x"], "y")) == [9, 0]
    assert _get_model_params(fit_huber(df, ["x"], "y", threshold=5)) == [9, 0]
    assert fit_least_squares(df.limit(0), ["x"], "y") is None


def test_model_save_load_round_trip(spark, tmp_path):
    LinearModel(["x"], [1.5, -2.0]).save(str(tmp_path / "model"))
    loaded_model = LinearModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(_create_numeric_df(spark, x=[2])).first().predicted
        == -2.5
    )


def _assert_minimises_huber_loss(
    params, features: np.ndarray, labels: np.ndarray
) -> None:
    """Assert a near-zero gradient, which implies a minimum as Huber loss is convex and smooth."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    gradient = design_matrix.T @ np.clip(labels - design_matrix @ params, -5, 5)
    assert gradient / np.abs(design_matrix).sum(axis=0) == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize("noise", [1, 300])
def test_huber_fit_minimises_loss_with_outliers(spark, noise):
    rng = np.random.default_rng(1)
    x = np.append(rng.uniform(0, 50, 297), [4095, 4095, -1e6])
    y = 70 - 0.5 * np.clip(x, 0, 50) + noise * rng.standard_cauchy(300)
    _assert_minimises_huber_loss(
        _get_model_params(
            fit_huber(_create_numeric_df(spark, x=x, y=y), ["x"], "y", 5)
        ),
        x,
        y,
    )


def test_huber_fit_minimises_loss_with_extreme_sentinel_value(spark):
    x = np.arange(100.0)
    y = np.append(3.4e38, 70 - 0.5 * x[1:] + np.random.default_rng(2).normal(0, 4, 99))
    _assert_minimises_huber_loss(
        _get_model_params(
            fit_huber(_create_numeric_df(spark, x=x, y=y), ["x"], "y", 5)
        ),
        x,
        y,
    )


def test_huber_fit_raises_when_not_converged(spark):
    df = _create_numeric_df(spark, x=[1, 2, 3, 4, 5], y=[0, 900, 20, -70, 300])
    with pytest.raises(RuntimeError, match="not settled"):
        fit_huber(df, ["x"], "y", 5, max_passes=1)


def test_least_squares_raises_when_squared_values_overflow(spark):
    with pytest.raises(OverflowError):
        fit_least_squares(
            _create_numeric_df(spark, x=[1, 2, 1e300], y=[1, 2, 3]), ["x"], "y"
        )


def _load_samples(data_dir: str, columns: str) -> np.ndarray:
    sql = f"""FROM (SELECT {columns} FROM speed_samples ORDER BY sample_id)
        WHERE isfinite(COLUMNS(*))"""
    return np.array(connect_duckdb(data_dir).sql(sql).fetchall(), dtype=float)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_robust_speed_fit_minimises_huber_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = _load_samples(data_dir, "lane_speed, lane_count, lane_occupancy")
    params = dict(modelling.robust_speed_fit(spark, data_dir).collect())
    param_vector = [params["intercept"], params["lane_count"], params["lane_occupancy"]]
    _assert_minimises_huber_loss(param_vector, samples[:, 1:], samples[:, 0])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_linear_speed_predictions_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = _load_samples(
        data_dir,
        """('0x' || md5('42:' || sample_id)[:8])::BIGINT % 100, lane_speed, 1, lane_count,
        lane_occupancy, small_class_count, medium_class_count, large_class_count""",
    )
    train = samples[samples[:, 0] < 80]
    test = samples[samples[:, 0] >= 80]
    expected = test[:, 2:] @ np.linalg.lstsq(train[:, 2:], train[:, 1])[0]
    result_pdf = modelling.speed_linear(spark, data_dir).orderBy("sample_id").toPandas()
    np.testing.assert_array_equal(result_pdf.actual, test[:, 1])
    np.testing.assert_allclose(result_pdf.predicted, expected, rtol=1e-8)
    np.testing.assert_allclose(
        result_pdf.test_mse, np.mean((expected - test[:, 1]) ** 2), rtol=1e-8
    )

import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.models import (
    clusters,
    congestion,
    lstm,
    lstm_kernel,
    risk,
    sequence,
    volume,
)
from lanewise.operators import forecasting
from lanewise.operators.errors import regression_metrics
from lanewise.plans import forecasts
from lanewise.plans.sql_terms import VALID_START_READINGS
from lanewise.sources.tables import load_readings, create_small_dataframe
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    feed,
    make_reading,
    rows_of,
)


def test_sequence_windows_do_not_span_date_gaps(spark):
    readings = (
        make_reading(f"2022-11-0{day}", lane_count=10 * day)
        for day in (1, 2, 3, 4, 6, 7)
    )
    windows_df = forecasting.sequence_windows(
        forecasting.daily_series(feed(spark, *readings))
    )
    assert rows_of(windows_df) == [("DET-1", date(2022, 11, 4), [10, 20, 30], 40)]


def test_calendar_forecast_falls_back_from_hour_of_week_to_mean_to_null(spark):
    readings_df = feed(
        spark,
        make_reading("2022-12-11 07:00", lane_count=10),
        make_reading("2022-12-17 23:00", lane_count=30),
        make_reading("2022-12-18 07:00", lane_count=1),
        make_reading("2022-12-18 08:00", lane_count=2),
        make_reading("2022-12-18 07:00", lane_count=3, detector_id="new"),
    )
    forecast_df = forecasting.calendar_forecast(readings_df)
    assert rows_of(forecast_df, "actual", "predicted") == [(1, 10), (2, 20), (3, None)]


@pytest.mark.parametrize(("dates", "held_out"), [(1, 1), (15, 3), (16, 4)])
def test_latest_20_percent_of_dates_are_held_out_for_validation(spark, dates, held_out):
    date_rows = [(date(2022, 11, 1) + timedelta(2 * step),) for step in range(dates)]
    split_df = sequence.hold_out_latest(
        create_small_dataframe(spark, date_rows, "reading_date date")
    )
    assert (
        rows_of(split_df.where("is_validation"), "reading_date")
        == date_rows[-held_out:]
    )


def test_boosting_keeps_only_trees_that_lower_the_validation_loss(spark, sample_dir):
    fit = sequence.sequence_regression(forecasts.sequence_windows(spark, sample_dir))
    metrics = regression_metrics(fit.predictions).first()
    retained_losses = fit.validation_losses[: fit.kept_trees]
    assert retained_losses == sorted(set(retained_losses), reverse=True)
    assert len(fit.validation_losses) == min(fit.kept_trees + 1, 10)
    assert metrics.mse == pytest.approx(min(fit.validation_losses))
    assert (1 - metrics.r2) ** 0.5 < 0.8


@pytest.mark.parametrize(
    ("later_sign", "kept_trees", "n_losses"), [(1, 4, 4), (-1, 1, 2)]
)
def test_boosting_stops_early_when_loss_rises_and_logs_discarded_tree(
    spark, caplog, later_sign, kept_trees, n_losses
):
    # The first stump fits the large effect. Later ones fit the small effect, which is reversed
    # in the validation set when later_sign is -1.
    windows_df = spark.range(200).selectExpr(
        "'DET-1' as detector_id",
        "date_add(date'2022-11-01', int(id % 5)) as reading_date",
        "array(double(id % 2), double(id div 2 % 2)) as history",
        f"100 * history[0] + if(id % 5 = 4, {later_sign}, 1) * 10 * history[1] as label",
    )
    fit = sequence.sequence_regression(windows_df, max_trees=4, max_depth=1)
    assert (fit.kept_trees, len(fit.validation_losses)) == (kept_trees, n_losses)
    assert np.sign(fit.validation_losses[-2] - fit.validation_losses[-1]) == later_sign
    assert caplog.text.count("(kept)") == kept_trees
    assert caplog.text.count("Validation loss after tree") == n_losses


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm_kernel.initialize_weights(0)
    batch = rng.normal(size=(8, 4)), rng.normal(size=8)
    _, gradient = lstm_kernel.loss_and_gradient(weights, *batch)
    for perturbation in rng.normal(size=(10, len(weights))) * 1e-7:
        loss_plus, _ = lstm_kernel.loss_and_gradient(weights + perturbation, *batch)
        loss_minus, _ = lstm_kernel.loss_and_gradient(weights - perturbation, *batch)
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ perturbation, rel=1e-5
        )


def test_distributed_lstm_predicts_validation_set_after_reload(spark, tmp_path):
    windows_df = spark.range(5000).selectExpr(
        "date_add(date'2022-11-01', int(id % 50)) as reading_date",
        "transform(sequence(1, 3), step -> double(pmod(hash(id, step), 1000))) as history",
        "0.7d * history[2] + 0.3d * history[0] as label",
    )
    model, losses_df = lstm.train_lstm(
        windows_df, lstm.TrainingSchedule(epochs=4, learning_rate=0.005)
    )
    epochs = losses_df.collect()
    assert [row.epoch for row in epochs] == [1, 2, 3, 4]
    assert epochs[-1].train_loss < epochs[0].train_loss
    validation_df = windows_df.where(
        "reading_date >= date'2022-12-11'"
    ).withColumnRenamed("label", "actual")
    model.save(spark, str(tmp_path / "model"))
    loaded_model = lstm.LstmModel.load(spark, str(tmp_path / "model"))
    metrics = regression_metrics(loaded_model.transform(validation_df)).first()
    assert metrics.mse == pytest.approx(epochs[-1].validation_loss)
    assert metrics.r2 > 0.9


def _make_increasing_windows(spark):
    return spark.range(600).selectExpr(
        "date_add(date'2022-11-01', int(id % 5)) as reading_date",
        "array(double(id)) as history",
        "double(id) as label",
    )


def test_lstm_training_does_not_depend_on_parallelism(spark, set_conf, monkeypatch):
    def compute_losses(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        set_conf("spark.sql.shuffle.partitions", parallelism)
        set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5 * parallelism)
        schedule = lstm.TrainingSchedule(
            epochs=2, batch_size=16, replicas=3, steps_per_average=5
        )
        windows_df = _make_increasing_windows(spark).repartition(parallelism)
        return rows_of(lstm.train_lstm(windows_df, schedule)[1])

    np.testing.assert_allclose(compute_losses(2), compute_losses(12), rtol=1e-9)


def test_each_epoch_processes_every_example_once_across_stages(spark):
    """A zero learning rate freezes the weights, so each epoch's loss is the training set MSE."""
    windows_df = _make_increasing_windows(spark)
    schedule = lstm.TrainingSchedule(
        epochs=2, batch_size=16, learning_rate=0.0, steps_per_average=3
    )
    model, losses_df = lstm.train_lstm(windows_df, schedule)
    train_df = windows_df.where("day(reading_date) < 5").withColumnRenamed(
        "label", "actual"
    )
    expected = regression_metrics(model.transform(train_df)).first().mse
    assert [row.train_loss for row in losses_df.collect()] == pytest.approx(
        [expected] * 2, rel=1e-9
    )


def test_driver_collects_weights_once_per_epoch_and_state_carries_across_stages(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    collected_tables = []
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    schedule = lstm.TrainingSchedule(
        epochs=1, batch_size=1, replicas=1, steps_per_average=160
    )
    lstm.train_lstm(_make_increasing_windows(spark), schedule)
    [state] = collected_tables
    *_, steps, _ = state["values"][0].as_py()
    assert steps == 480


def test_rising_validation_loss_reduces_learning_rate_then_stops_early(spark):
    # Labels are reversed on the last day, so fitting the other days raises the validation loss.
    windows_df = spark.range(500).selectExpr(
        "date_add(date'2022-11-01', int(id % 5)) as reading_date",
        "array(double(id)) as history",
        "double(if(id % 5 = 4, 500 - id, id)) as label",
    )
    _, losses_df = lstm.train_lstm(
        windows_df, lstm.TrainingSchedule(slowdown_patience=1, stopping_patience=2)
    )
    assert [row.learning_rate for row in losses_df.collect()] == [0.001, 0.001, 0.0005]


def test_gbt_forecast_beats_detector_mean_baseline(spark, sample_dir):
    hourly_pdf = (
        connect_duckdb(sample_dir)
        .sql(f"FROM {forecasts.detector_hours_sql(VALID_START_READINGS)}")
        .df()
    )
    forecast_pdf = forecasts.calendar_forecast_gbt(spark, sample_dir).toPandas()
    assert sorted(forecast_pdf.actual) == sorted(
        hourly_pdf[~hourly_pdf.is_history].actual
    )
    assert np.isfinite(forecast_pdf.predicted).all()
    detector_means = (
        hourly_pdf[hourly_pdf.is_history].groupby("detector_id").actual.mean()
    )
    eval_pdf = forecast_pdf.assign(
        own_mean=forecast_pdf.detector_id.map(detector_means)
    ).dropna()
    error, baseline_error = (
        np.linalg.norm(eval_pdf[col] - eval_pdf.actual)
        for col in ("predicted", "own_mean")
    )
    assert error < 0.95 * baseline_error


def test_gbt_forecast_has_no_target_leakage(spark, sample_dir):
    readings_df = load_readings(spark, sample_dir)
    inflated_count = F.expr("lane_count * if(month = 12 and day >= 18, 7, 1)")
    original, perturbed = (
        rows_of(
            volume.calendar_forecast_gbt(df), "detector_id", "hour_start", "predicted"
        )
        for df in (readings_df, readings_df.withColumn("lane_count", inflated_count))
    )
    assert [row[2] for row in perturbed] == pytest.approx([row[2] for row in original])


def test_congestion_forecast_ranks_slow_hours_higher_and_logs_auc(
    spark, sample_dir, caplog
):
    risks_df = forecasts.congestion_forecast(spark, sample_dir)
    assert_matches_sql(risks_df.drop("risk"), forecasts.SLOW_HOURS_SQL, sample_dir)
    pdf = risks_df.toPandas()
    margins = np.subtract.outer(
        pdf.risk[pdf.is_slow].values, pdf.risk[~pdf.is_slow].values
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc > 0.87 and pdf.risk.between(0, 1).all()
    assert float(re.search(r"roc_area=([\d.]+)", caplog.text)[1]) == pytest.approx(
        auc, abs=0.005
    )


def test_congestion_risk_has_no_leakage_from_current_or_future_hours(spark, sample_dir):
    readings_df = load_readings(spark, sample_dir)
    congested_speed = F.expr(
        "if(month = 12 and day * 1e6 + start_time >= 22080000, 5, lane_speed)"
    )
    cutoff_filter = "hour_start <= '2022-12-22 08:00:00'"
    original, perturbed = (
        rows_of(
            congestion.congestion_forecast(df)[1].where(cutoff_filter).drop("is_slow")
        )
        for df in (readings_df, readings_df.withColumn("lane_speed", congested_speed))
    )
    assert [row[2] for row in perturbed] == pytest.approx([row[2] for row in original])


@pytest.mark.parametrize(("speeds", "expected"), [([], None), ([60], 0), ([20], 1)])
def test_unseen_site_is_scored_with_single_class_history_but_not_empty_history(
    spark, speeds, expected
):
    history = (make_reading("2022-12-01 07:00", lane_speed=speed) for speed in speeds)
    readings_df = feed(
        spark, *history, make_reading("2022-12-18 00:00", device_id="WKZ-2-A")
    )
    _, risks_df = congestion.congestion_forecast(readings_df)
    assert rows_of(risks_df, "site_key", "is_slow", "risk") == [
        ("WKZ-2", False, expected)
    ]


def test_failure_risk_ranks_bad_days_higher_without_target_leakage(spark, sample_dir):
    readings_df = load_readings(spark, sample_dir)
    risks_df = risk.failure_risk_model(readings_df)[1]
    pdf = risks_df.toPandas()
    margins = np.subtract.outer(
        pdf.risk[pdf.is_bad].values, pdf.risk[~pdf.is_bad].values
    )
    assert (np.sign(margins).mean() + 1) / 2 > 0.75
    assert pdf.risk.between(0, 1).all()

    perturbed_status = F.expr("if(month = 12 and day >= 24, 'SENSOR_FAILURE', status)")
    perturbed_df = risk.failure_risk_model(
        readings_df.withColumn("status", perturbed_status)
    )[1]
    original, perturbed = (
        [row[-1] for row in rows_of(df.where("day(reading_date) <= 24").drop("is_bad"))]
        for df in (risks_df, perturbed_df)
    )
    assert original == pytest.approx(perturbed)


def test_clusters_are_a_local_optimum_of_normalised_hourly_profiles(spark, sample_dir):
    sql = f"""SELECT list(mean ORDER BY hour) FROM (
            SELECT detector_id, hour(hour_start) AS hour, avg(actual) AS mean
            FROM {forecasts.detector_hours_sql(VALID_START_READINGS)} GROUP BY ALL)
        GROUP BY detector_id HAVING count(*) = 24 AND sum(mean) > 0 ORDER BY detector_id"""
    means = np.array(connect_duckdb(sample_dir).sql(sql).fetchall())[:, 0]
    assignments = rows_of(forecasts.traffic_pattern_clusters(spark, sample_dir))
    _, profiles, labels = map(np.array, zip(*assignments))
    np.testing.assert_allclose(profiles, means / means.sum(axis=1, keepdims=True))
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    peak_hours = {"A": 7, "B": 17, "C": 7, "D": 17, "incomplete": 7}
    readings = (
        make_reading(
            start_time=hour * 10000,
            detector_id=detector_id,
            lane_count=100 if hour == peak else 1,
        )
        for detector_id, peak in peak_hours.items()
        for hour in range(23 if detector_id == "incomplete" else 24)
    )
    clustered_df = clusters.traffic_pattern_clusters(feed(spark, *readings))
    assert dict(rows_of(clustered_df, "detector_id", "cluster")) == {
        "A": 0,
        "B": 1,
        "C": 0,
        "D": 1,
    }


def test_clustering_raises_when_k_means_returns_too_few_clusters(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        clusters, "_k_means", lambda vectors, k, seed: (vectors, [0, 1, 2])
    )
    with pytest.raises(RuntimeError, match="4 groups"):
        forecasts.traffic_pattern_clusters(spark, sample_dir)

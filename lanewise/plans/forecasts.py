"""Forecasting and modelling reports based on detector and device history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.models import (
    classification,
    clusters,
    congestion,
    lstm,
    risk,
    sequence,
    volume,
)
from lanewise.operators import forecasting
from lanewise.plans.sql_terms import (
    DAY_TOTALS,
    ERROR_METRICS,
    FAILED,
    HAS_MEASURED_SPEED,
    VALID_START_READINGS,
    WEIGHTED_MEAN_SPEED,
)
from lanewise.reporting import report
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR
from lanewise.sources.tables import load_readings


def detector_hours_sql(readings: str) -> str:
    """Build SQL for each detector-hour's ``actual`` total and hour-of-week ``slot``."""
    return f"""(SELECT detector_id, hour_start, strftime(hour_start, '%a %H') AS slot,
        hour_start < DATE '{DEFAULT_CUTOFF}' AS is_history, sum(lane_count)::BIGINT AS actual
        FROM {readings} WHERE detector_id IS NOT NULL AND lane_count IS NOT NULL GROUP BY ALL)"""


SEQUENCE_WINDOWS_SQL = f"""
WITH days AS (FROM {DAY_TOTALS} WHERE total_count IS NOT NULL)
SELECT days.detector_id, days.reading_date,
    list(past.total_count::DOUBLE ORDER BY past.reading_date) AS history,
    days.total_count::DOUBLE AS label
FROM days JOIN days AS past
    ON days.detector_id = past.detector_id AND days.reading_date - past.reading_date BETWEEN 1 AND 3
GROUP BY ALL HAVING count(*) = 3"""


def sequence_windows(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build three-day sliding windows of detector volume, labelled with the next day's volume."""
    series = forecasting.daily_series(load_readings(spark, data_dir), year)
    return forecasting.sequence_windows(series)


def sequence_regression(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Predict next-day volumes for the latest 20% of days using gradient-boosted trees."""
    return sequence.sequence_regression(
        sequence_windows(spark, data_dir, year)
    ).predictions


def lstm_sequence_model(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    replicas: int = lstm.TrainingSchedule.replicas,
) -> DataFrame:
    """Train the next-day LSTM model and return its training and validation loss per epoch."""
    windows = sequence_windows(spark, data_dir, year)
    _, losses = lstm.train_lstm(windows, lstm.TrainingSchedule(replicas=replicas))
    return losses


CALENDAR_FORECAST_SQL = f"""
WITH hours AS {detector_hours_sql(VALID_START_READINGS)}
SELECT detector_id, hour_start, actual, coalesce(seasonal, overall) AS predicted FROM hours
LEFT JOIN (
    SELECT detector_id, slot, avg(actual) AS seasonal FROM hours WHERE is_history GROUP BY ALL)
    USING (detector_id, slot)
LEFT JOIN (SELECT detector_id, avg(actual) AS overall FROM hours WHERE is_history GROUP BY ALL)
    USING (detector_id)
WHERE NOT is_history"""


def calendar_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast hourly volumes from each detector's history for the same weekday and hour."""
    return forecasting.calendar_forecast(load_readings(spark, data_dir), year, cutoff)


def calendar_forecast_gbt(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast hourly volumes from hour of day, weekday and month using gradient-boosted trees."""
    return volume.calendar_forecast_gbt(load_readings(spark, data_dir), year, cutoff)


FORECAST_ACCURACY_SQL = f"""
SELECT if(forecast_date IS NULL, 'all', 'day') AS scope, forecast_date, {ERROR_METRICS}
FROM (SELECT *, hour_start::DATE AS forecast_date FROM ({CALENDAR_FORECAST_SQL}))
WHERE predicted IS NOT NULL GROUP BY ROLLUP (forecast_date)"""


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute error metrics for the calendar forecast, overall and per forecast date."""
    return forecasting.forecast_accuracy(
        calendar_forecast(spark, data_dir, year, cutoff)
    )


FORECAST_BACKTEST_SQL = f"""
WITH hours AS {detector_hours_sql(VALID_START_READINGS)},
forecasts AS (
    SELECT hours.*, avg(past.actual) AS seasonal,
        max(past.actual) FILTER (past.hour_start = hours.hour_start - INTERVAL 7 DAY) AS naive
    FROM hours JOIN hours AS past USING (detector_id, slot)
    WHERE past.hour_start < hours.hour_start GROUP BY ALL)
SELECT date_trunc('week', hour_start)::DATE AS week_start, count(*) AS n,
    sqrt(avg((seasonal - actual) ** 2)) AS seasonal_rmse,
    sqrt(avg((naive - actual) ** 2)) AS naive_rmse
FROM forecasts WHERE naive IS NOT NULL GROUP BY ALL"""


def forecast_backtest(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Backtest the calendar forecast week by week against a naive previous-week baseline."""
    return forecasting.forecast_backtest(load_readings(spark, data_dir), year)


FILL_HOURLY_GAPS_SQL = f"""
WITH observed AS (
    SELECT detector_id, hour_start, sum(lane_count)::DOUBLE AS volume FROM {VALID_START_READINGS}
    WHERE detector_id IS NOT NULL GROUP BY ALL HAVING volume IS NOT NULL AND NOT bool_or({FAILED})),
grid AS (
    SELECT detector_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM observed GROUP BY detector_id)
SELECT g.detector_id, g.hour_start,
    a.volume + (b.volume - a.volume) * date_diff('hour', a.hour_start, g.hour_start)
        / greatest(date_diff('hour', a.hour_start, b.hour_start), 1) AS volume,
    a.hour_start < g.hour_start AS is_filled
FROM grid g
ASOF JOIN observed a ON a.detector_id = g.detector_id AND g.hour_start >= a.hour_start
ASOF JOIN observed b ON b.detector_id = g.detector_id AND g.hour_start <= b.hour_start"""


def fill_hourly_gaps(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return hourly volumes per detector, filling gaps by linear interpolation."""
    return forecasting.fill_hourly_gaps(load_readings(spark, data_dir), year)


def traffic_pattern_clusters(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Group detectors into four clusters by daily profile, such as a morning or evening peak."""
    return clusters.traffic_pattern_clusters(load_readings(spark, data_dir), year)


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each device's daily failure risk from the preceding days."""
    _, predictions = risk.failure_risk_model(
        load_readings(spark, data_dir), year, cutoff
    )
    return predictions


# Ground-truth labels for the `congestion_forecast` predictions.
SLOW_HOURS_SQL = f"""
SELECT site_key, hour_start, {WEIGHTED_MEAN_SPEED} < 45 AS is_slow FROM {VALID_START_READINGS}
WHERE {HAS_MEASURED_SPEED} AND site_key IS NOT NULL AND hour_start >= DATE '{DEFAULT_CUTOFF}'
GROUP BY site_key, hour_start"""


def congestion_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each site's hourly congestion risk from the preceding hours and report accuracy."""
    _, predictions = congestion.congestion_forecast(
        load_readings(spark, data_dir), year, cutoff
    )
    report(
        f"Congestion forecast from {cutoff} on: {classification.evaluate_risk_predictions(predictions, 'is_slow')}"
    )
    return predictions

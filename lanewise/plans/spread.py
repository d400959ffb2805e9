"""Reports on outliers and the distribution of detector-day totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import distributions, outliers
from lanewise.operators.trends import detector_day_totals
from lanewise.plans.sql_terms import DAY_TOTALS
from lanewise.reporting import report
from lanewise.schema import DEFAULT_YEAR, MEASURES
from lanewise.sources.tables import load_readings, load_table

_MEASURED_TABLES = ("lane_readings", "speed_samples")
_FENCES = "q1 - 1.5 * (q3::DOUBLE - q1) AS lower_fence, q3 + 1.5 * (q3::DOUBLE - q1) AS upper_fence"


def _iqr_fences_sql(table: str, measure: str) -> str:
    return f"""(SELECT count(*) AS n, quantile_disc({measure}, 0.25)::DOUBLE AS q1,
        quantile_disc({measure}, 0.75)::DOUBLE AS q3, {_FENCES}
        FROM {table} WHERE isfinite({measure}))"""


def flag_outliers_sql(table: str) -> str:
    """Build SQL that adds a ``total_outliers`` column to the rows of ``table``."""
    flags = " + ".join(
        f"""coalesce({measure} NOT BETWEEN (SELECT lower_fence FROM {_iqr_fences_sql(table, measure)})
            AND (SELECT upper_fence FROM {_iqr_fences_sql(table, measure)}), false)::INTEGER"""
        for measure in MEASURES
    )
    return f"SELECT *, {flags} AS total_outliers FROM {table}"


def _apply_to_readings_and_samples(
    spark: SparkSession, data_dir: str, make: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    readings, samples = (
        make(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in _MEASURED_TABLES
    )
    return readings.unionByName(samples)


def _load_daily_totals(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return detector_day_totals(load_readings(spark, data_dir), year)


_READING_VALUES = f"""(UNPIVOT (SELECT detector_id, {", ".join(MEASURES)} FROM lane_readings)
    ON {", ".join(MEASURES)} INTO NAME measure VALUE value)"""
_QUARTILES = (
    "count(*) AS n, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3"
)

EXACT_QUARTILES_SQL = (
    f"SELECT measure, {_QUARTILES} FROM {_READING_VALUES} GROUP BY ALL"
)


def exact_quartiles(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute exact quartiles of the readings' speed, count and occupancy."""
    return outliers.exact_quartiles(load_readings(spark, data_dir), measures)


IQR_FENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{measure}' AS column_name, *,
        (SELECT count(*) FROM {table} WHERE {measure} < lower_fence OR {measure} > upper_fence)
        AS n_outliers FROM {_iqr_fences_sql(table, measure)}"""
    for table in _MEASURED_TABLES
    for measure in MEASURES
)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for readings and speed samples."""
    return _apply_to_readings_and_samples(spark, data_dir, outliers.fence_report)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for readings and speed samples using quantile sketches."""
    return _apply_to_readings_and_samples(spark, data_dir, outliers.approx_fence_report)


FLAG_OUTLIERS_SQL = flag_outliers_sql("lane_readings")


def flag_outliers(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each reading with a count of its measures that are outliers."""
    return outliers.flag_outliers(load_readings(spark, data_dir), measures)


OUTLIER_SUMMARY_SQL = f"""
SELECT count(*) AS n_before, count(*) FILTER (total_outliers = 0) AS n_after
FROM ({FLAG_OUTLIERS_SQL})"""


def outlier_summary(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count readings before and after outlier removal."""
    return outliers.outlier_summary(load_readings(spark, data_dir), measures)


REMOVE_OUTLIERS_SQL = f"""
SELECT * EXCLUDE (total_outliers) FROM ({FLAG_OUTLIERS_SQL}) WHERE total_outliers = 0"""


def remove_outliers(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Filter out readings with outliers and log the row counts before and after."""
    readings = load_readings(spark, data_dir)
    inliers, n_before, n_after = outliers.remove_and_count_outliers(readings, measures)
    report(f"Removing outliers leaves {n_after} of {n_before} readings")
    return inliers


DETECTOR_OUTLIER_RATES_SQL = f"""
WITH fences AS (
    SELECT detector_id, measure, {_QUARTILES}, {_FENCES}, list(value) AS cells
    FROM {_READING_VALUES} GROUP BY detector_id, measure)
SELECT detector_id, measure, n, q1, q3, len([c FOR c IN cells IF c < lower_fence]) AS n_low,
    len([c FOR c IN cells IF c > upper_fence]) AS n_high, (n_low + n_high) / n AS outlier_rate
FROM fences"""


def detector_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's outlier rates using its own quartiles."""
    return outliers.detector_outlier_rates(load_readings(spark, data_dir))


_TOTAL_VALUES = f"""(UNPIVOT {DAY_TOTALS} ON total_speed, total_count, total_occupancy
    INTO NAME measure VALUE value)"""
_BOXED_TOTALS = f"""{_TOTAL_VALUES} JOIN (
    SELECT reading_date, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, {_FENCES}
    FROM {_TOTAL_VALUES} GROUP BY reading_date, measure) USING (reading_date, measure)"""

DAILY_BOX_STATS_SQL = f"""
SELECT reading_date, measure, n, q1, median, q3, min(value) AS whisker_low,
    max(value) AS whisker_high
FROM {_BOXED_TOTALS} WHERE value BETWEEN lower_fence AND upper_fence
GROUP BY ALL ORDER BY reading_date, measure"""


def daily_box_stats(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute daily box plot statistics for the detector totals."""
    return distributions.daily_box_stats(_load_daily_totals(spark, data_dir, year))


DAILY_BOX_FLIERS_SQL = f"""
SELECT reading_date, measure, detector_id, value
FROM {_BOXED_TOTALS} WHERE value NOT BETWEEN lower_fence AND upper_fence"""


def daily_box_fliers(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the detector-day totals that fall outside that day's box plot whiskers."""
    return distributions.daily_box_fliers(_load_daily_totals(spark, data_dir, year))


MEASURE_PAIR_DENSITY_SQL = f"""
WITH binned AS (
    SELECT *, value - min(value) OVER w AS above, max(value) OVER w - min(value) OVER w AS span,
        (CASE span WHEN 0 THEN 1 WHEN above THEN 20 ELSE 1 + 20 * above // span END)::INTEGER AS bin
    FROM {_TOTAL_VALUES} WINDOW w AS (PARTITION BY measure))
SELECT x.measure AS x_measure, y.measure AS y_measure, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y ON x.detector_id IS NOT DISTINCT FROM y.detector_id
    AND x.reading_date IS NOT DISTINCT FROM y.reading_date
WHERE x.measure || ' ' || y.measure IN
    ('total_speed total_count', 'total_speed total_occupancy', 'total_count total_occupancy')
GROUP BY ALL"""


def measure_pair_density(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute a 2D histogram of detector-day totals for each of the three measure pairs."""
    return distributions.measure_pair_density(_load_daily_totals(spark, data_dir, year))


SCATTER_SAMPLE_SQL = f"""
SELECT reading_date, detector_id, total_speed, total_count, total_occupancy,
    greatest(count(*) OVER (PARTITION BY reading_date) / 20, 1) AS weight
FROM {DAY_TOTALS} WHERE reading_date IS NOT NULL AND detector_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY reading_date ORDER BY md5(concat_ws(':', 42, reading_date, detector_id)))
    <= 20"""


def scatter_sample(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return totals for a deterministic sample of up to 20 detectors per day."""
    return distributions.scatter_sample(_load_daily_totals(spark, data_dir, year))

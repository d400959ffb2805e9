"""Resumable job that fits a linear model on a standalone set of CSV files.

Writes these Parquet tables to the output folder::

    lines/        all data lines from the input files, as text
    quarantine/   malformed lines, with file, line number and rejection reason
    samples/      valid lines with sequential ids and the selected columns as doubles
    predictions/  actual and predicted values for each held-out sample
    error/        held-out sample count, MSE, RMSE and R squared
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.csv_text import parse_value
from lanewise.models.features import drop_incomplete
from lanewise.models.speed import LABEL, LINEAR_FEATURES, speed_linear
from lanewise.operators.errors import regression_metrics
from lanewise.operators.grouping import with_row_numbers
from lanewise.operators.outliers import remove_outliers
from lanewise.sources.deliveries import (
    filter_valid_lines,
    parse_schemaless_lines,
    rejected_lines,
)
from lanewise.sources.files import read_deliveries
from lanewise.sources.filesystem import Folder

_LINEAGE_COLUMNS = ["file_id", "line_no"]


def parse_samples_with_ids(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse valid lines and add a consecutive ``sample_id``. Only plain decimals are non-null."""
    value_cols = (
        parse_value(F.col("cells")[name], "double").alias(name) for name in columns
    )
    return with_row_numbers(
        filter_valid_lines(lines_df).select(*_LINEAGE_COLUMNS, *value_cols),
        _LINEAGE_COLUMNS,
        "sample_id",
    )


def run_speed_study(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    label: str = LABEL,
    features: Sequence[str] = LINEAR_FEATURES,
    outlier_columns: Sequence[str] = (),
) -> DataFrame:
    """Run or resume the study on raw files or a table of them, and return the predictions.

    Incomplete samples are dropped first, followed by those with an outlier in ``outlier_columns``.
    """
    folder = Folder(spark, output_dir)
    folder.claim(
        job="speed",
        files=input_path,
        label=label,
        features=features,
        outliers=outlier_columns,
    )
    lines_df = folder.table(
        "lines", lambda: parse_schemaless_lines(read_deliveries(spark, input_path))
    )
    folder.table("quarantine", lambda: rejected_lines(lines_df))
    columns = list(dict.fromkeys([label, *features, *outlier_columns]))
    samples_df = folder.table(
        "samples", lambda: parse_samples_with_ids(lines_df, columns)
    )

    def fit_and_predict() -> DataFrame:
        clean_df = drop_incomplete(samples_df, [label, *features])
        if outlier_columns:
            clean_df = remove_outliers(clean_df, outlier_columns)
        return speed_linear(clean_df, label, features, keep=_LINEAGE_COLUMNS)[1]

    predictions_df = folder.table("predictions", fit_and_predict)
    folder.table("error", lambda: regression_metrics(predictions_df))
    return predictions_df

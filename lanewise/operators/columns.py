"""Column profiling and common projections used by other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_COLUMNS = ("date", "time", "start_time", "end_time", "cst_time", "month", "day")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, data type, row count and null count in a single pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(df[index])).alias("n_null"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def time_columns(readings: DataFrame) -> DataFrame:
    """Select the seven partly redundant date and time columns for side-by-side inspection."""
    return readings.select(*TIME_COLUMNS)

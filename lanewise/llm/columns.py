"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the top-level column ``name``, treating dots and backticks as literal characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(named(name).cast("binary"), F.lit(b""))


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``working_cols`` at the top level."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing columns of the same name."""
    replaced_cols = {name.lower() for name in added_cols}
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *added_cols
    )

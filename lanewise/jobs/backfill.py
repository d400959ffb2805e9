"""Backfill gaps in the live feed from logs downloaded from the units."""

from pyspark.sql import DataFrame

from lanewise.operators.grouping import latest_by
from lanewise.schema import MEASUREMENT_KEY
from lanewise.sources.deliveries import filter_valid_lines, parse_reading_lines
from lanewise.sources.store import TableStore

_KEY_COLUMNS = list(MEASUREMENT_KEY)


def _exclude_existing_keys(candidates: DataFrame, existing_df: DataFrame) -> DataFrame:
    # Deduplicate the keys first so that a heavily repeated measurement does not skew the join.
    existing_keys = existing_df.select(*_KEY_COLUMNS).distinct()
    return candidates.join(existing_keys, _KEY_COLUMNS, "left_anti").select(
        *candidates.columns
    )


def find_missing_measurements(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the logged measurements that are missing from ``readings``.

    Duplicates are resolved by keeping the last line of the most recently received file.
    """
    logged_df = filter_valid_lines(
        parse_reading_lines(files, keep=["received_at"])
    ).dropna(subset=_KEY_COLUMNS)
    latest_df = latest_by(
        logged_df, _KEY_COLUMNS, ["received_at", "file_id", "line_no"]
    ).drop("received_at")
    return _exclude_existing_keys(latest_df, readings)


def backfill_from_files(files: DataFrame, readings: DataFrame, root: str) -> DataFrame:
    """Append missing measurements not yet stored at ``root`` and return the backfill table."""
    missing_df = find_missing_measurements(files, readings)
    with TableStore(files.sparkSession, root) as store:
        if "backfill" in store:
            missing_df = _exclude_existing_keys(missing_df, store.read("backfill"))
        store.append("backfill", missing_df)
    return store.read("backfill")

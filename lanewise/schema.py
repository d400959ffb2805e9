"""Column names, schemas and constants for the detector data."""

from collections.abc import Mapping
from datetime import date

# Readings have a month and a day but no reliable year, so the year is a parameter.
DEFAULT_YEAR = 2022
# Train/test split for forecasts: train before this date, test on and after it.
DEFAULT_CUTOFF = date(2022, 12, 18)
DEFAULT_SEED = 42

FAILED_STATUS = "SENSOR_FAILURE"
# Traffic below this speed, in miles per hour, counts as congested.
SLOW_SPEED = 45

MEASURES = ("lane_speed", "lane_count", "lane_occupancy")
CLASS_COUNTS = {
    "small": "small_class_count",
    "medium": "medium_class_count",
    "large": "large_class_count",
}
LANE_KEY = ("detector_id", "lane_id")
# Natural key: rows with the same values in these columns are versions of one measurement.
MEASUREMENT_KEY = ("device_id", "detector_id", "lane_id", "cst_time")

READING_FIELDS = {
    "device_id": "string",
    "detector_id": "string",
    "lane_id": "int",
    "link_direction": "string",
    "status": "string",
    "date": "int",
    "time": "int",
    "start_time": "int",
    "end_time": "int",
    "cst_time": "timestamp_ntz",
    "month": "int",
    "day": "int",
    "lane_count": "int",
    "lane_occupancy": "int",
    "lane_speed": "int",
    "small_class_count": "int",
    "medium_class_count": "int",
    "large_class_count": "int",
}
# The collector adds an ID and a timestamp to each reading. Rows sharing an ID are exact duplicates.
FEED_FIELDS = {"reading_id": "bigint", **READING_FIELDS, "received_at": "timestamp_ntz"}
LOCATION_FIELDS = {"site_id": "string", "latitude": "double", "longitude": "double"}
# A delivery is one CSV file, with its full text in `content`.
DELIVERY_FIELDS = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}
DOCUMENT_FIELDS = {"file_name": "string", "content": "string"}
SPEED_SAMPLE_FIELDS = {
    "sample_id": "bigint",
    "lane_count": "int",
    "lane_occupancy": "double",
    "lane_speed": "double",
    "small_class_count": "int",
    "medium_class_count": "int",
    "large_class_count": "int",
}

# Known lowercase CSV headers for each file type, mapped to column names.
# "start-ime" is intentional: the devices misspell this header in their exports.
READING_HEADERS = {name.replace("_", "-"): name for name in READING_FIELDS} | {
    "start-ime": "start_time"
}
LOCATION_HEADERS = {
    "infodevice-id": "site_id",
    "latitude": "latitude",
    "longitude": "longitude",
}


def column_name(header: str) -> str:
    """Map a header to its column name. Unknown headers are lowercased, with '-' replaced by '_'."""
    lowered = header.lower()
    return (READING_HEADERS | LOCATION_HEADERS).get(lowered, lowered.replace("-", "_"))


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column name to type."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())

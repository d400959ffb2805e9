"""DuckDB SQL fragments shared by the report queries."""

from lanewise.schema import DEFAULT_YEAR

FAILED = "coalesce(status = 'SENSOR_FAILURE', false)"
OCCUPANCY_MISMATCH = "coalesce(lane_occupancy = 0 AND lane_count <> 0, false)"
CLASS_MISMATCH = """coalesce(lane_count = 0 AND
    (small_class_count <> 0 OR medium_class_count <> 0 OR large_class_count <> 0), false)"""
HAS_MEASURED_SPEED = f"lane_count > 0 AND lane_speed IS NOT NULL AND NOT {FAILED}"
WEIGHTED_MEAN_SPEED = "sum(lane_speed::BIGINT * lane_count) / sum(lane_count)"
CLASSIFIED_TOTAL = """sum(coalesce(small_class_count, 0)::BIGINT + coalesce(medium_class_count, 0)
    + coalesce(large_class_count, 0))"""
SITE_KEY = "string_split(device_id, '-')[1] || '-' || string_split(device_id, '-')[2]"
READING_DATE = f"try(make_date({DEFAULT_YEAR}, month, day))"
ERROR_METRICS = """count(*) AS n, avg((predicted - actual) ** 2) AS mse, sqrt(mse) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2"""


def parse_clock_sql(column: str) -> str:
    """Build SQL that parses an ``HHmmss`` column as TIME, returning null for invalid values."""
    parsed = f"try_strptime(lpad({column}::VARCHAR, 6, '0'), '%H%M%S')::TIME"
    return f"CASE WHEN {column} BETWEEN 0 AND 235959 THEN {parsed} END"


START_TIMESTAMP = f"({READING_DATE} + {parse_clock_sql('start_time')})"

# Readings with derived keys: all rows, valid dates, valid starts, and deduplicated valid starts.
KEYED_READINGS = f"""(SELECT *, {SITE_KEY} AS site_key, {READING_DATE} AS reading_date, {START_TIMESTAMP} AS start,
    date_trunc('hour', start) AS hour_start FROM lane_readings)"""
VALID_DATE_READINGS = f"(FROM {KEYED_READINGS} WHERE reading_date IS NOT NULL)"
VALID_START_READINGS = f"(FROM {KEYED_READINGS} WHERE start IS NOT NULL)"
DISTINCT_VALID_START_READINGS = f"(SELECT DISTINCT * FROM {VALID_START_READINGS})"

DAY_TOTALS = f"""(SELECT detector_id, reading_date, sum(lane_speed)::BIGINT AS total_speed,
    sum(lane_count)::BIGINT AS total_count, sum(lane_occupancy)::BIGINT AS total_occupancy
    FROM {KEYED_READINGS} GROUP BY ALL)"""

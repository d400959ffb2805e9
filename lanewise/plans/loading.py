"""Reports that read raw CSV and GeoJSON files."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.inferred import InferredSchemaLoad
from lanewise.jobs.ingest import ReadingFileLoad
from lanewise.jobs.register import refresh_register
from lanewise.jobs.speed_study import run_speed_study
from lanewise.jobs.study import run_study
from lanewise.models import speed
from lanewise.schema import DEFAULT_YEAR, READING_FIELDS
from lanewise.sources.deliveries import (
    infer_schemas,
    parse_locations,
    parse_reading_lines,
    rejections_by_file,
)
from lanewise.sources.geojson import parse_regions
from lanewise.sources.tables import load_table, table_path
from lanewise.sources.workspace import scratch_dir

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_SPELLINGS = {
    "int": ("INTEGER", "-?[0-9]+"),
    "bigint": ("BIGINT", "-?[0-9]+"),
    "double": ("DOUBLE", r"-?[0-9]+(\.[0-9]+)?"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"),
    "string": ("VARCHAR", "(?s).+"),
}


def _try_cast_sql(text: str, kind: str) -> str:
    sql_type, pattern = _SPELLINGS[kind]
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {sql_type}), NULL)"


def _csv_field_sql(column: str) -> str:
    return f"fields[list_position(names, '{column.replace('_', '-')}')]"


def _csv_lines_sql(table: str) -> str:
    """Build SQL that parses each non-empty CSV line into ``fields``.

    Each row also includes its file's ``header`` and the normalized column ``names``.
    """
    return rf"""(
    WITH numbered AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM {table})),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD},)+') THEN
            [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] END AS fields
        FROM numbered WHERE line <> '')
    SELECT *, coalesce(len(fields) = len(header), false) AS is_sound,
        [regexp_replace(translate(h, '{ascii_uppercase}', '{ascii_lowercase}'),
            '^start-ime$', 'start-time') FOR h IN header] AS names
    FROM split LEFT JOIN (
        SELECT file_id, line AS header_line, fields AS header FROM split WHERE line_no = 1)
        USING (file_id))"""


_READING_VALUES = {
    name: _try_cast_sql(_csv_field_sql(name), dtype)
    for name, dtype in READING_FIELDS.items()
}
_ALL_FIT = " AND ".join(
    f"(coalesce({_csv_field_sql(name)}, '') = '' OR {cast_expr} IS NOT NULL)"
    for name, cast_expr in _READING_VALUES.items()
)
CHECKED_LINES = f"""(
SELECT file_id, line_no,
    {", ".join(f'{cast_expr} AS "{name}"' for name, cast_expr in _READING_VALUES.items())},
    is_sound AND {_ALL_FIT} AS is_accepted
FROM {_csv_lines_sql("reading_files")} WHERE line_no > 1)"""


def traffic_study(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Run the full study from raw files and return each saved report's size and control total."""
    input_paths = (
        table_path(data_dir, f"{kind}_files")
        for kind in ("reading", "location", "boundary")
    )
    return run_study(spark, *input_paths, scratch_dir(spark, "study"), year)


LOAD_READING_FILES_SQL = (
    f"SELECT * EXCLUDE (is_accepted) FROM {CHECKED_LINES} WHERE is_accepted"
)


def load_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV exports to a typed table and quarantine malformed lines."""
    job = ReadingFileLoad(spark, scratch_dir(spark, "load"))
    return job.apply(load_table(spark, data_dir, "reading_files"))


QUARANTINE_REPORT_SQL = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT is_accepted) AS n_rejected,
    min(line_no) FILTER (NOT is_accepted) AS first_rejected_line
FROM {CHECKED_LINES} GROUP BY file_id HAVING n_rejected > 0"""


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and the first rejected line number for each export with rejections."""
    return rejections_by_file(
        parse_reading_lines(load_table(spark, data_dir, "reading_files"))
    )


_NARROWEST_TYPE = f"""CASE count(text)
    WHEN 0 THEN 'string'
    WHEN count({_try_cast_sql("text", "int")}) THEN 'int'
    WHEN count({_try_cast_sql("text", "bigint")}) THEN 'bigint'
    WHEN count({_try_cast_sql("text", "double")}) THEN 'double'
    WHEN count({_try_cast_sql("text", "timestamp_ntz")}) THEN 'timestamp'
    ELSE 'string' END"""

INFER_FILE_SCHEMAS_SQL = f"""
WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(header) AS column_name, unnest(fields) AS cell
    FROM {_csv_lines_sql("reading_files")} WHERE is_sound),
texts AS (SELECT *, CASE WHEN line_no > 1 THEN nullif(cell, '') END AS text FROM cells)
SELECT file_id, position, column_name, {_NARROWEST_TYPE} AS data_type
FROM texts GROUP BY file_id, position, column_name"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its values to detect schema drift between files."""
    return infer_schemas(load_table(spark, data_dir, "reading_files"))


# Well-formed data lines from the edited files, with normalized column names in ``titles``.
_EDITED_LINES = f"""(
SELECT *,
    [regexp_replace(replace(n, '-', '_'), '^start_ime$', 'start_time') FOR n IN names] AS titles
FROM {_csv_lines_sql("(SELECT file_id, ltrim(content, chr(65279)) AS content FROM edited_files)")}
WHERE is_sound AND line <> header_line)"""

LOAD_INFERRED_READINGS_SQL = f"""
WITH lines AS {_EDITED_LINES},
cells AS (
    SELECT column_name, nullif(fields[list_position(titles, column_name)], '') AS text
    FROM (SELECT *, unnest(list_distinct(titles)) AS column_name FROM lines)
    WHERE column_name <> '')
SELECT column_name, {_NARROWEST_TYPE} AS data_type, (SELECT count(*) FROM lines) AS n_rows,
    (SELECT count(*) FROM lines) - count(text) AS n_null,
    if(data_type IN ('int', 'bigint', 'double'), sum({_try_cast_sql("text", "double")}), NULL) AS total
FROM cells GROUP BY column_name"""


def load_inferred_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports of any schema into one table with inferred types and profile its columns."""
    job = InferredSchemaLoad(spark, scratch_dir(spark, "inferred-load"))
    job.commit(load_table(spark, data_dir, "edited_files"))
    return job.summary()


_SPEED_VALUES = ", ".join(
    _try_cast_sql(f"fields[list_position(titles, '{name}')]", "double") + f" AS {name}"
    for name in (speed.LABEL, *speed.LINEAR_FEATURES)
)
# Training and test samples for `speed_study`.
EDITED_SAMPLES_SQL = f"""
SELECT *, ('0x' || md5('42:' || sample_id)[:8])::BIGINT % 100 < 80 AS is_train
FROM (SELECT row_number() OVER (ORDER BY file_id, line_no) AS sample_id, file_id, line_no,
    {_SPEED_VALUES} FROM {_EDITED_LINES})
ORDER BY sample_id"""


def speed_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear speed model on the edited exports and return its test set predictions."""
    input_path = table_path(data_dir, "edited_files")
    return run_speed_study(spark, input_path, scratch_dir(spark, "speed-study"))


READ_LOCATIONS_SQL = f"""
SELECT file_id, line_no, nullif({_csv_field_sql("infodevice-id")}, '') AS site_id,
    {_try_cast_sql(_csv_field_sql("latitude"), "double")} AS latitude,
    {_try_cast_sql(_csv_field_sql("longitude"), "double")} AS longitude
FROM {_csv_lines_sql("location_files")} WHERE line_no > 1 AND is_sound"""


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse site coordinates from the location CSV files."""
    return parse_locations(load_table(spark, data_dir, "location_files"))


REFRESH_SITE_REGISTER_SQL = f"""
WITH lines AS (FROM ({READ_LOCATIONS_SQL}) JOIN location_files USING (file_id)),
surveyed AS (
    FROM lines WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number()
        OVER (PARTITION BY site_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1),
listed AS (
    SELECT site_id, count(DISTINCT (latitude, longitude)) AS n,
        if(n = 1, min(latitude), NULL) AS only_latitude,
        if(n = 1, min(longitude), NULL) AS only_longitude
    FROM site_locations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY site_id)
SELECT site_id, coalesce(latitude, only_latitude) AS latitude,
    coalesce(longitude, only_longitude) AS longitude,
    CASE WHEN file_id IS NOT NULL THEN 'survey' WHEN n = 1 THEN 'register'
        WHEN n > 1 THEN 'conflicting' ELSE 'no_position' END AS source, received_at AS surveyed_at
FROM (SELECT site_id FROM lines UNION SELECT site_id FROM site_locations)
LEFT JOIN surveyed USING (site_id) LEFT JOIN listed USING (site_id) WHERE site_id IS NOT NULL"""


def refresh_site_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the site register with the survey files, then save and return one row per site."""
    input_paths = (
        table_path(data_dir, name) for name in ("site_locations", "location_files")
    )
    return refresh_register(spark, *input_paths, scratch_dir(spark, "register"))


READ_REGIONS_SQL = """
WITH documents AS (
    SELECT file_name, try_cast(content AS JSON) AS document FROM boundary_files),
collections AS (
    SELECT file_name, json_extract(document, '$.features[*]') AS features FROM documents
    WHERE json_extract_string(document, '$.type') = 'FeatureCollection'),
features AS (
    SELECT file_name, generate_subscripts(features, 1)::INTEGER AS feature_no,
        unnest(features) AS feature FROM collections),
shapes AS (
    SELECT *, json_extract(feature, '$.geometry.coordinates') AS coordinates,
        CASE json_extract_string(feature, '$.geometry.type')
        WHEN 'Polygon' THEN [try_cast(coordinates AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(coordinates AS DOUBLE[][][][]) END AS polygons
    FROM features),
parts AS (
    SELECT file_name, feature_no, generate_subscripts(polygons, 1)::INTEGER AS part_no,
        json_extract_string(feature, '$.properties.county_name') AS region_name,
        unnest(polygons) AS polygon FROM shapes)
SELECT * EXCLUDE (polygon), [[p[1:2] FOR p IN ring] FOR ring IN polygon] AS rings,
    list_min([p[1] FOR p IN flatten(polygon)]) AS min_lon,
    list_max([p[1] FOR p IN flatten(polygon)]) AS max_lon,
    list_min([p[2] FOR p IN flatten(polygon)]) AS min_lat,
    list_max([p[2] FOR p IN flatten(polygon)]) AS max_lat
FROM parts WHERE len(flatten(polygon)) > 0"""


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse county polygons from the GeoJSON files and compute their bounding boxes."""
    return parse_regions(load_table(spark, data_dir, "boundary_files"))

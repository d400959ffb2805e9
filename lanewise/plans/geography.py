"""Geospatial reports on traffic and sensor failures."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import hotspots, regions, sites
from lanewise.plans.loading import READ_REGIONS_SQL, read_regions
from lanewise.plans.preparation import DEVICE_SITE_KEY_SQL
from lanewise.plans.sql_terms import (
    CLASSIFIED_TOTAL,
    VALID_DATE_READINGS,
    FAILED,
    KEYED_READINGS,
)
from lanewise.schema import DEFAULT_YEAR
from lanewise.sources.tables import load_readings, load_table

_ON_EARTH = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def _load_site_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "site_locations")


JOIN_LOCATIONS_SQL = f"""
SELECT * FROM ({DEVICE_SITE_KEY_SQL}) LEFT JOIN site_locations ON site_key = site_id"""


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its site and the site's coordinates."""
    return sites.join_locations(
        load_readings(spark, data_dir), _load_site_locations(spark, data_dir)
    )


SITE_VOLUME_SQL = f"""
SELECT site_id, latitude, longitude, sum(lane_count)::BIGINT AS total_count
FROM ({JOIN_LOCATIONS_SQL}) GROUP BY ALL"""


def site_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's total vehicle count and coordinates."""
    return sites.site_volume(
        load_readings(spark, data_dir), _load_site_locations(spark, data_dir)
    )


LOCATION_AUDIT_SQL = f"""
SELECT site_id, count(reading_id) AS n_readings, count(*) - n_readings AS n_listed,
    count(DISTINCT (latitude, longitude)) FILTER ({_ON_EARTH}) AS n_positions,
    CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'silent'
        WHEN n_positions = 0 THEN 'no_position' WHEN n_positions > 1 THEN 'conflicting'
        WHEN n_listed > 1 THEN 'repeated' ELSE 'ok' END AS finding
FROM (FROM site_locations UNION ALL BY NAME SELECT site_key AS site_id, reading_id FROM {KEYED_READINGS})
WHERE site_id IS NOT NULL GROUP BY site_id"""


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sites for absent readings and missing, invalid, duplicate or conflicting locations."""
    return sites.location_audit(
        load_readings(spark, data_dir), _load_site_locations(spark, data_dir)
    )


ASSIGN_REGIONS_SQL = f"""
WITH rings AS (
    SELECT (file_name, feature_no, part_no) AS polygon, region_name, unnest(rings) AS ring
    FROM ({READ_REGIONS_SQL})),
edges AS (
    SELECT polygon, region_name, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings),
northward AS (
    SELECT polygon, region_name, if(a[2] < b[2], a, b) AS s, if(a[2] < b[2], b, a) AS n FROM edges),
inside AS (
    SELECT latitude, longitude, region_name
    FROM (SELECT DISTINCT latitude, longitude FROM site_locations WHERE isfinite(longitude))
    JOIN northward ON s[2] <= latitude AND latitude < n[2]
    WHERE s[1] + (latitude - s[2]) * (n[1] - s[1]) / (n[2] - s[2]) > longitude
    GROUP BY latitude, longitude, region_name, polygon HAVING count(*) % 2 = 1)
SELECT site_locations.*, region_name FROM site_locations
LEFT JOIN (SELECT latitude, longitude, min(region_name) AS region_name FROM inside GROUP BY ALL)
    USING (latitude, longitude)"""


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site registry entry to the county that contains it."""
    return regions.assign_regions(
        _load_site_locations(spark, data_dir), read_regions(spark, data_dir)
    )


REGION_VOLUME_SQL = f"""
SELECT region_name, count(DISTINCT site_id) AS n_sites, sum(lane_count)::BIGINT AS total_count
FROM {KEYED_READINGS} LEFT JOIN ({ASSIGN_REGIONS_SQL}) ON site_key = site_id GROUP BY ALL"""


def region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum vehicle counts per county for the county map."""
    return regions.region_volume(
        load_readings(spark, data_dir),
        _load_site_locations(spark, data_dir),
        read_regions(spark, data_dir),
    )


REGION_DAILY_TRAFFIC_SQL = f"""
SELECT region_name, reading_date, count(*) AS n_readings, count(DISTINCT site_key) AS n_sites,
    sum(lane_count)::BIGINT AS total_count,
    coalesce(sum(large_class_count), 0) / nullif({CLASSIFIED_TOTAL}, 0) AS large_share,
    avg({FAILED}::INTEGER) AS failure_rate
FROM {VALID_DATE_READINGS} LEFT JOIN (
    SELECT site_id, min(region_name) AS region_name FROM ({ASSIGN_REGIONS_SQL}) GROUP BY ALL)
    ON site_key = site_id
GROUP BY region_name, reading_date"""


def region_daily_traffic(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute volume, large-vehicle share and sensor failure rate per county and day."""
    readings = load_readings(spark, data_dir)
    locations = _load_site_locations(spark, data_dir)
    return regions.region_daily_traffic(
        readings, locations, read_regions(spark, data_dir), year
    )


FAILURE_HOTSPOTS_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT site_key, failure_rate, radians(latitude) AS lat, radians(longitude) AS lon
    FROM (SELECT site_key, count(*) FILTER ({FAILED}) / count(*) AS failure_rate
          FROM {KEYED_READINGS} GROUP BY ALL)
    JOIN site_locations ON site_key = site_id WHERE failure_rate >= 0.1 AND {_ON_EARTH}),
neighbours AS (
    SELECT a.site_key, b.site_key AS other FROM placed a JOIN placed b
    ON 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 5),
reached AS (
    FROM neighbours
    UNION SELECT r.site_key, n.other FROM reached r JOIN neighbours n ON r.other = n.site_key)
SELECT site_key, failure_rate, min(other) AS hotspot, count(DISTINCT other) AS n_sites
FROM reached JOIN placed USING (site_key) GROUP BY ALL"""


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby sites with high failure rates to find common causes and plan repair visits."""
    return hotspots.failure_hotspots(
        load_readings(spark, data_dir), _load_site_locations(spark, data_dir)
    )

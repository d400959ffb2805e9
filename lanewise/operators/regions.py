"""Assign sites to counties and aggregate traffic by county.

Point-in-polygon tests use ray casting: a point is inside a polygon if an eastward ray crosses an
odd number of its edges, including those of holes. This is implemented as a grid-based equi-join of
points and edges followed by a count, so neither sites nor boundaries have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.conditions import is_failed
from lanewise.functions.devices import site_key
from lanewise.functions.numeric import class_total, classified_total, is_finite
from lanewise.operators.joins import join_groups
from lanewise.operators.sites import join_site_volumes, count_site_locations
from lanewise.operators.timekeys import filter_valid_dates
from lanewise.schema import DEFAULT_YEAR

# Narrow grid rows limit the candidate edges per point, and wide grid columns limit how often each
# edge is replicated. Cell size affects performance only, not the result.
_ROWS_PER_DEGREE = 50
_COLUMNS_PER_DEGREE = 2

_POINT_COLUMNS = ["latitude", "longitude"]
_POLYGON_KEY = ["file_name", "feature_no", "part_no"]


def _grid_index(degrees: str, cells_per_degree: int) -> Column:
    """Return a coordinate's grid index, clamped so invalid coordinates keep the grid bounded."""
    return F.expr(f"floor(greatest(-360, least(360, {degrees})) * {cells_per_degree})")


def _explode_grid_range(low: str, high: str, cells_per_degree: int) -> Column:
    return F.explode(
        F.sequence(
            _grid_index(low, cells_per_degree), _grid_index(high, cells_per_degree)
        )
    )


def _index_edges_by_cell(regions: DataFrame) -> DataFrame:
    """Replicate each edge to every cell in its polygon's bounding box whose rays could cross it."""
    # Orient edges northwards so polygons that share a border get identical floating-point results.
    northward_edges = """zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
        (a, b) -> if(get(a, 1) <= get(b, 1), array(a, b), array(b, a)))"""
    return (
        regions.filter("region_name is not null")
        .select(
            *_POLYGON_KEY, "region_name", "min_lon", F.explode("rings").alias("ring")
        )
        .withColumn("edge", F.explode(F.expr(northward_edges)))
        .selectExpr(
            *_POLYGON_KEY,
            "region_name",
            "min_lon",
            "get(edge[0], 0) as south_lon",
            "get(edge[0], 1) as south_lat",
            "get(edge[1], 0) as north_lon",
            "get(edge[1], 1) as north_lat",
        )
        .filter("south_lat < north_lat")
        .withColumn(
            "grid_row", _explode_grid_range("south_lat", "north_lat", _ROWS_PER_DEGREE)
        )
        .withColumn(
            "grid_column",
            _explode_grid_range(
                "min_lon", "greatest(south_lon, north_lon)", _COLUMNS_PER_DEGREE
            ),
        )
    )


def assign_regions(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_name`` by spatially joining coordinates to polygons from ``sources.geojson``.

    A point on a shared border is assigned to the eastern or northern polygon. Overlaps resolve to
    the first name in sort order. Points outside all polygons get a null name.
    """
    points = (
        sites.filter(is_finite("latitude") & is_finite("longitude"))
        .select(*_POINT_COLUMNS)
        .distinct()
        .withColumn("grid_row", _grid_index("latitude", _ROWS_PER_DEGREE))
        .withColumn("grid_column", _grid_index("longitude", _COLUMNS_PER_DEGREE))
    )
    ray_crosses_edge = """longitude >= min_lon and latitude >= south_lat and latitude < north_lat
        and (north_lon - south_lon) * (latitude - south_lat)
            > (longitude - south_lon) * (north_lat - south_lat)"""
    point_regions = (
        points.join(_index_edges_by_cell(regions), ["grid_row", "grid_column"])
        .filter(ray_crosses_edge)
        .groupBy(*_POINT_COLUMNS, *_POLYGON_KEY, "region_name")
        .agg(F.count("*").alias("crossings"))
        .filter("crossings % 2 = 1")
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("region_name").alias("region_name"))
    )
    return join_groups(sites, point_regions, _POINT_COLUMNS, "left")


def region_volume(
    readings: DataFrame, locations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count sites and vehicles per county. Unmatched rows are grouped under a null county."""
    site_regions = (
        assign_regions(count_site_locations(locations), regions)
        .groupBy("site_id", "region_name")
        .agg(F.sum("n_listed").alias("n_listed"))
    )
    return (
        join_site_volumes(readings, locations, site_regions)
        .groupBy("region_name")
        .agg(
            F.count("site_id").alias("n_sites"),
            F.sum("total_count").alias("total_count"),
        )
    )


def region_daily_traffic(
    readings: DataFrame,
    locations: DataFrame,
    regions: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Compute volume, large-vehicle share and failure rate per county and day.

    A site with multiple registry entries is counted once, in its first county by name.
    """
    site_regions = (
        assign_regions(count_site_locations(locations), regions)
        .groupBy(F.col("site_id").alias("site_key"))
        .agg(F.min("region_name").alias("region_name"))
    )
    daily_site_totals = (
        filter_valid_dates(readings, year)
        .groupBy(site_key().alias("site_key"), "reading_date")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_failed()).alias("n_failed"),
            F.sum("lane_count").alias("total_count"),
            class_total("large").alias("n_large"),
            classified_total().alias("n_classified"),
        )
    )
    return (
        daily_site_totals.join(site_regions, "site_key", "left")
        .groupBy("region_name", "reading_date")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count("site_key").alias("n_sites"),
            F.sum("total_count").alias("total_count"),
            F.expr("try_divide(sum(n_large), sum(n_classified)) as large_share"),
            F.expr("sum(n_failed) / sum(n) as failure_rate"),
        )
    )

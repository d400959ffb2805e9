"""Exact spatial clustering of sites, without all-pairs comparisons in dense areas.

Positions are converted to 3D Cartesian coordinates, which avoids special cases for the poles and
the date line. They are indexed on a grid of cubic cells small enough that any two points in a cell
are neighbours, so all sites in a cell link directly to its smallest site key, the *anchor*. Two
nearby cells are connected if any pair of their points is within the radius, which bounding-box
checks nearly always determine. The few unresolved cell pairs are subdivided.
"""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.devices import site_key
from lanewise.operators.components import find_connected_components
from lanewise.operators.joins import join_groups
from lanewise.operators.reliability import failure_rates
from lanewise.operators.sites import has_valid_coordinates
from lanewise.sources.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0

_AXES = "xyz"
# Just over sqrt(3), so a cell's diagonal is within the radius and the radius spans under two cells.
_CELLS_PER_RADIUS = 1.75
# The zero offset, plus one of each pair of opposite offsets to an adjacent block.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
]
_SUBDIVISIONS_PER_AXIS = 4
# Below this size, in kilometres, double precision cannot distinguish positions on Earth.
_MIN_CELL_SIZE = 1e-11


def _grid_cell(cell_size: float) -> Column:
    return F.expr(
        f"array({', '.join(f'floor({axis} / {cell_size!r}d)' for axis in _AXES)})"
    )


def _with_cartesian_coords(positions: DataFrame) -> DataFrame:
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians(latitude))"
    return positions.selectExpr(
        "*",
        f"{xy_radius} * cos(radians(longitude)) as x",
        f"{xy_radius} * sin(radians(longitude)) as y",
        f"{EARTH_RADIUS_KM} * sin(radians(latitude)) as z",
    )


def _bounding_box() -> Column:
    """Aggregate points into a bounding box, with one representative point as ``probe``."""
    bounds = ", ".join(
        f"min({axis}) as min_{axis}, max({axis}) as max_{axis}" for axis in _AXES
    )
    return F.expr(f"struct({bounds}, min(struct(x, y, z)) as probe)")


def _filter_pairs_by_bbox(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Keep pairs whose boxes are within ``max_distance``; set ``linked`` if the probes are too."""
    gaps = (
        f"greatest(0, box_a.min_{axis} - box_b.max_{axis}, box_b.min_{axis} - box_a.max_{axis})"
        for axis in _AXES
    )
    offsets = (f"box_a.probe.{axis} - box_b.probe.{axis}" for axis in _AXES)

    def is_in_range(differences: Iterable[str]) -> Column:
        return (
            F.expr(" + ".join(f"pow({d}, 2)" for d in differences))
            <= max_distance * max_distance
        )

    nearby = pairs.filter(is_in_range(gaps))
    return checkpoint(
        nearby.select(
            "a", "b", "cube_a", "cube_b", is_in_range(offsets).alias("linked")
        )
    )


def _candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return pairs of non-empty cells that may be within the radius, with anchors ``a`` and ``b``.

    Cells are joined on 2x2x2 blocks, which bounds the number of candidates per cell.
    """
    blocks = cells.withColumn(
        "block", F.expr("transform(cube, line -> shiftright(line, 1))")
    )
    a, b = (
        blocks.selectExpr(
            f"anchor as {side}", f"cube as cube_{side}", f"box as box_{side}", "block"
        )
        for side in "ab"
    )
    offsets_sql = ", ".join(f"array{offset}" for offset in _NEIGHBOUR_OFFSETS)
    return (
        a.withColumn("step", F.expr(f"explode(array({offsets_sql}))"))
        .withColumn(
            "block", F.expr("zip_with(block, step, (line, move) -> line + move)")
        )
        .join(b, "block")
        .filter("step != array(0, 0, 0) or cube_a < cube_b")
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, points: DataFrame, cell_size: float
) -> DataFrame:
    """Replace both cells of each pair, of size ``cell_size``, with their non-empty subcells."""
    subcells = points.groupBy(
        _grid_cell(cell_size).alias("whole"),
        _grid_cell(cell_size / _SUBDIVISIONS_PER_AXIS).alias("part"),
    ).agg(_bounding_box().alias("box"))
    for side in "ab":
        pairs = (
            pairs.withColumnRenamed(f"cube_{side}", "whole")
            .join(subcells.toDF("whole", f"cube_{side}", f"box_{side}"), "whole")
            .drop("whole")
        )
    return pairs


def _find_cell_edges(
    points: DataFrame, cells: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Return anchors ``a`` and ``b`` of cell pairs that have points within ``max_distance``."""
    pairs = _filter_pairs_by_bbox(_candidate_cell_pairs(cells), max_distance)
    edges = pairs.filter("linked").select("a", "b")
    while cell_size > _MIN_CELL_SIZE:
        unresolved = pairs.join(
            pairs.filter("linked").select("a", "b"), ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        pairs = _filter_pairs_by_bbox(
            _subdivide_cell_pairs(unresolved, points, cell_size), max_distance
        )
        edges = edges.union(pairs.filter("linked").select("a", "b"))
        cell_size /= _SUBDIVISIONS_PER_AXIS
    return edges


def cluster_by_proximity(positions: DataFrame, radius_km: float) -> DataFrame:
    """Assign each ``site_key`` an ``area``: the smallest key in its connected component.

    Sites within ``radius_km`` of each other are connected. ``positions`` has ``site_key``,
    ``latitude`` and ``longitude``; a site may have several positions.
    """
    chord_length = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell_size = chord_length / _CELLS_PER_RADIUS
    points = checkpoint(
        _with_cartesian_coords(positions).withColumn("cube", _grid_cell(cell_size))
    )
    cells = points.groupBy("cube").agg(
        F.min("site_key").alias("anchor"), _bounding_box().alias("box")
    )

    # Only anchors are graph nodes. A site with positions in several cells connects their anchors.
    memberships = join_groups(points, cells, ["cube"]).select("site_key", "anchor")
    site_nodes = memberships.groupBy("site_key").agg(F.min("anchor").alias("node"))
    site_edges = join_groups(memberships, site_nodes, ["site_key"]).selectExpr(
        "anchor as a", "node as b"
    )
    roots = find_connected_components(
        _find_cell_edges(points, cells, cell_size, chord_length).union(site_edges)
    )
    return site_nodes.join(roots, "node", "left").selectExpr(
        "site_key", "coalesce(root, node) as area"
    )


def failure_hotspots(
    readings: DataFrame,
    locations: DataFrame,
    min_rate: float = 0.1,
    radius_km: float = 5.0,
) -> DataFrame:
    """Cluster sites with a failure rate of at least ``min_rate`` into hotspots by proximity."""
    failing_sites = checkpoint(
        failure_rates(readings, site_key().alias("site_key"))
        .filter(F.col("failure_rate") >= min_rate)
        .select("site_key", "failure_rate")
    )
    positions = (
        locations.filter(has_valid_coordinates())
        .selectExpr("site_id as site_key", "latitude", "longitude")
        .distinct()
        .join(failing_sites, "site_key", "left_semi")
    )
    members = cluster_by_proximity(positions, radius_km).withColumnRenamed(
        "area", "hotspot"
    )
    sizes = members.groupBy("hotspot").agg(F.count("*").alias("n_sites"))
    return join_groups(failing_sites.join(members, "site_key"), sizes, ["hotspot"])

import json
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from lanewise.operators.components import find_connected_components
from lanewise.operators.hotspots import cluster_by_proximity
from lanewise.operators.joins import lookup_join
from lanewise.operators.regions import assign_regions
from lanewise.operators.sites import with_site_key, site_volume
from lanewise.plans import geography
from lanewise.sources.geojson import read_regions
from lanewise.sources.tables import create_small_dataframe
from tests.odd_data import COUNTIES
from tests.support import connect_duckdb, feed, make_reading, register, rows_of


def test_site_key_requires_two_device_id_tokens(spark):
    expected = dict.fromkeys(["RD-1-a", "RD-1-a-x", "RD-1"], "RD-1")
    expected |= dict.fromkeys(["RD", "", None])
    keyed_df = with_site_key(
        feed(spark, *(make_reading(device_id=device) for device in expected))
    )
    assert dict(rows_of(keyed_df, "device_id", "site_key")) == expected


def test_site_volume_double_counts_duplicate_locations_and_groups_unmatched_sites(
    spark,
):
    readings_df = feed(
        spark,
        *(make_reading(device_id=device) for device in ("A-1-x", "B-1-x", "C", None)),
    )
    locations_df = register(
        spark, ("A-1", 1.0, 2.0), ("A-1", 1.0, 2.0), ("D-1", 0.0, 0.0)
    )
    assert rows_of(site_volume(readings_df, locations_df)) == [
        (None, None, None, 30),
        ("A-1", 1, 2, 20),
    ]


@pytest.mark.parametrize("rows_per_task", [100, 1_000_000])
def test_salted_lookup_join_matches_left_join(spark, rows_per_task):
    fact_df = spark.range(3000).selectExpr(
        "id", "get(array(0, null, id % 50), int(id % 3)) as k"
    )
    dim_df = spark.range(60).selectExpr("nullif(id % 40, 7) as key", "id as value")
    salted_df = lookup_join(
        fact_df, dim_df, "k", "key", broadcast_bytes=0, rows_per_task=rows_per_task
    )
    assert rows_of(salted_df) == rows_of(
        fact_df.join(dim_df, fact_df.k == dim_df.key, "left")
    )


def test_assign_regions_handles_holes_borders_multipolygons_and_overlaps(
    spark, tmp_path
):
    (tmp_path / "counties.geojson").write_text(COUNTIES)
    expected = {
        "interior": (3, 3, "A"),
        "hole": (1.5, 1.5, None),
        "shared border": (4, 2, "B"),
        "southern border": (2, 0, "A"),
        "northern border": (2, 4, None),
        "second part": (10.5, 0.5, "B"),
        "only in the bounding box": (11.5, 1.5, None),
        "overlap": (3.75, 3.75, "A"),
        "only in an unnamed polygon": (20, 20, None),
    }
    sites_df = register(
        spark, *((case, lat, lon) for case, (lon, lat, _) in expected.items())
    )
    assigned_df = assign_regions(sites_df, read_regions(spark, str(tmp_path)))
    assert dict(rows_of(assigned_df, "site_id", "region_name")) == {
        c: e[2] for c, e in expected.items()
    }


def _point_in_polygon(rings: list, lon: float, lat: float) -> bool:
    crossings = 0
    for a, b in (edge for ring in rings for edge in pairwise(ring)):
        if (a[1] <= lat) != (b[1] <= lat):
            ax, ay, bx, by = map(Fraction, (*a[:2], *b[:2]))
            crossings += ax + (Fraction(lat) - ay) * (bx - ax) / (by - ay) > lon
    return crossings % 2 == 1


def test_assign_regions_matches_exact_point_in_polygon(spark, sample_dir):
    polygons = []
    for (content,) in (
        connect_duckdb(sample_dir).sql("SELECT content FROM boundary_files").fetchall()
    ):
        for feature in json.loads(content)["features"]:
            name, geometry = (
                feature["properties"].get("county_name"),
                feature["geometry"] or {},
            )
            coordinates = geometry.get("coordinates")
            polygons_by_type = {"Polygon": [coordinates], "MultiPolygon": coordinates}
            polygons += [
                (name, rings)
                for rings in polygons_by_type.get(geometry.get("type"), [])
                if name
            ]
    for site in (
        geography.assign_regions(spark, sample_dir).dropna(subset="longitude").collect()
    ):
        point = site.longitude, math.nan if site.latitude is None else site.latitude
        matching_names = [
            name for name, rings in polygons if _point_in_polygon(rings, *point)
        ]
        assert site.region_name == min(matching_names, default=None)


def _brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((399, node) for node in range(300, 400)),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    expected = _brute_force_components(range(700), edges)
    roots_df = find_connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    assert rows_of(roots_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def _haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def test_proximity_clusters_match_brute_force(spark):
    rng = random.Random(7)
    points = [(rng.uniform(38, 38.8), rng.uniform(-99, -98)) for _ in range(300)]
    # Dense clusters separated by just under or just over the clustering radius.
    for min_lat in (10, 10.0545, 10.1096, 10.1643):
        points += [
            (min_lat + rng.uniform(0, 0.01), rng.uniform(0, 0.01)) for _ in range(120)
        ]
    points += [(0, 179.99), (0, -179.99), (89.99, 0), (89.99, 180), (50, 50), (50, 50)]
    sites = [(f"S-{index:04d}", *point) for index, point in enumerate(points)]
    sites += [("S-0000", 50.01, 50), ("S-0001", -50, 50)]

    nearby_pairs = [
        (a[0], b[0]) for a, b in combinations(sites, 2) if _haversine_km(a, b) <= 5
    ]
    expected = _brute_force_components([site[0] for site in sites], nearby_pairs)
    assert len(Counter(expected.values())) > 10
    sites_df = register(spark, *sites).withColumnRenamed("site_id", "site_key")
    assert rows_of(cluster_by_proximity(sites_df, radius_km=5)) == sorted(
        expected.items()
    )

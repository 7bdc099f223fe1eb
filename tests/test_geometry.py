"""Test polygon and distance joins against hand-computed and brute-force results. All locations are synthetic."""

import json
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hazemart.files import Location
from hazemart.operators import proximity
from hazemart.plans.countries import CountryLocator
from hazemart.scratch import scratch_path, scratch_scope
from hazemart.sources.boundaries import (
    extract_polygons,
    read_shapes,
    shapes_without_geometry,
)
from tests.odd_tables import SHAPES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    rows_of,
    new_session_with_settings,
)

# Maps (longitude, latitude) to the expected (country, match_kind).
EXPECTED_LOCATIONS = {
    (2, 2): ("Westland", "interior"),
    (2, 4): ("Westland", "interior"),
    (4.5, 5): (None, "none"),
    (5, 5): ("Islet", "interior"),
    (4, 5): ("Westland", "boundary"),
    (0, 5): ("Westland", "boundary"),
    (0, 0): ("Westland", "boundary"),
    (5, 10): ("Westland", "boundary"),
    (-1, 10): (None, "none"),
    (10, 5): ("Eastland", "boundary"),
    (18, 9): ("Eastland", "interior"),
    (19, 9): ("Claimant", "interior"),
    (135, 25): ("Isles", "interior"),
    (110, 30): ("Isles", "boundary"),
    (118, 38): (None, "none"),
    (-180, -90): (None, "none"),
}


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame(
        [tuple(map(float, coords)) for coords in EXPECTED_LOCATIONS],
        "longitude double, latitude double",
    )


def test_locate_prefers_interior_over_boundary_matches(places, shapes):
    located = CountryLocator(shapes).locate(places).collect()
    assert {
        (row.longitude, row.latitude): (row.country, row.match_kind) for row in located
    } == EXPECTED_LOCATIONS


def test_finds_nearest_country_at_any_distance(places, shapes):
    assert_same_rows(
        rows_of(
            CountryLocator(shapes).nearest_to_offshore(places),
            "longitude",
            "country",
            "distance_deg",
        ),
        [
            (4.5, "Islet", 0.25),
            (-1.0, "Westland", 1.0),
            (118.0, "Isles", math.hypot(8, 8)),
            (-180.0, "Westland", math.hypot(180, 90)),
        ],
    )


def test_all_positions_are_offshore_without_valid_geometry(places, shapes):
    nearest_df = CountryLocator(shapes.filter("shape_id >= 7")).nearest_to_offshore(
        places
    )
    assert rows_of(nearest_df, "country", "continent", "distance_deg") == [
        (None, None, None)
    ] * len(EXPECTED_LOCATIONS)


def test_reports_invalid_geometries(spark, shapes):
    # Synthetic geometries, each with a single defect.
    invalid_geometries = [
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, "a"], [1, 1], [0, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1], [1, 1], [0, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, null], [1, 1], [0, 0]]]}',
        '{"type": "MultiPolygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}',
        '{"type": "MultiLineString", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}',
        "{'type': 'Polygon', 'coordinates': [[[0, 0], [1, 0], [1, 1], [0, 0]]]}",
        '{"type": "Polygon", "coordinates": [[]]}',
        '{"type": "Polygon"}',
        "",
    ]
    invalid_df = spark.createDataFrame(
        [
            (shape_id, "Broken", None, geojson)
            for shape_id, geojson in enumerate(invalid_geometries, 11)
        ],
        shapes.schema,
    )
    assert rows_of(shapes_without_geometry(shapes.union(invalid_df)), "shape_id") == [
        (shape_id,) for shape_id in range(7, 20)
    ]


def test_geojson_feature_collection_matches_shapes_table(spark, shapes, tmp_path):
    features = [
        {
            "properties": {"ADMIN": country, "CONTINENT": continent, "RANK": 1},
            "geometry": json.loads(geojson or "null"),
        }
        for _, country, continent, geojson in SHAPES[:8]
    ]
    path = tmp_path / "world.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    assert rows_of(extract_polygons(read_shapes(spark, str(path)))) == rows_of(
        extract_polygons(shapes)
    )


def distance_km(a, b) -> float:
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


@pytest.fixture(scope="module")
def sites() -> dict[str, tuple[float, float]]:
    """Return random sites, dense clusters just within and beyond 25 km of each other, co-located sites, and a chain."""
    rng = random.Random(5)
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    for latitude in (10.0, 10.254, 10.52):
        positions += [
            (latitude + rng.uniform(0, 0.04), 20 + rng.uniform(0, 0.04))
            for _ in range(90)
        ]
    positions += [(-33.0, 151.0)] * 40
    positions += [(0.0, (179.0 + 0.2 * step + 180) % 360 - 180) for step in range(25)]
    positions += [(90.0, 0.0), (90.0, 77.0), (89.9, 10.0), (89.9, -170.0)]
    return {
        f"site {index:03}": position
        for index, position in enumerate(rng.sample(positions, len(positions)))
    }


@pytest.fixture(scope="module")
def points(spark, sites):
    rows = [(name, *position) for name, position in sites.items()]
    return new_session_with_settings(spark, LARGE_DATA_SETTINGS).createDataFrame(
        rows, "name string, latitude double, longitude double"
    )


@pytest.mark.parametrize("radius_km", [25.0, 3000.0])
def test_distance_joins_match_brute_force(points, sites, radius_km):
    expected = [
        (a, b)
        for a, b in combinations(sites, 2)
        if distance_km(sites[a], sites[b]) <= radius_km
    ]
    unique_pairs_df = proximity.distance_self_join(points, ["name"], radius_km)
    symmetric_pairs_df = proximity.distance_join(points, points, radius_km)
    assert (
        rows_of(
            unique_pairs_df,
            F.least("name", "other_name"),
            F.greatest("name", "other_name"),
        )
        == expected
    )
    assert (
        rows_of(symmetric_pairs_df.filter("name < other_name"), "name", "other_name")
        == expected
    )


def test_nearest_neighbours_match_brute_force(points, sites):
    expected = []
    for name, position in sites.items():
        neighbours = sorted(
            (round(distance_km(position, sites[other]), 6), other)
            for other in sites
            if other != name
        )
        expected += [
            (name, rank, other) for rank, (_, other) in enumerate(neighbours[:3], 1)
        ]
    assert (
        rows_of(
            proximity.nearest_neighbours(points, "name", 3, 1e-6).drop("distance_km")
        )
        == expected
    )


def test_nearest_neighbours_handles_antipodal_sites(spark):
    sites_df = spark.createDataFrame(
        [("a", 0.0, 0.0), ("b", 0.0, 180.0)],
        "name string, latitude double, longitude double",
    )
    antipodal_km = pytest.approx(math.pi * 6371)
    assert rows_of(proximity.nearest_neighbours(sites_df, "name", 3, 1e-6)) == [
        ("a", 1, "b", antipodal_km),
        ("b", 1, "a", antipodal_km),
    ]


@pytest.mark.parametrize(
    "search, limits",
    [(proximity.nearest_neighbours, (3, 0)), (proximity.chain_clusters, (25,))],
)
def test_search_cleans_up_unreferenced_scratch_tables(spark, search, limits):
    sites_df = spark.createDataFrame(
        [("a", 0.0, 0.0), ("b", 0.0, 0.2)],
        "name string, latitude double, longitude double",
    )
    with scratch_scope(spark):
        result_df = search(sites_df, "name", *limits)
        scratch_dir = Location(spark, scratch_path(spark, "any").rpartition("/")[0])
        assert set(scratch_dir.names()) == {
            file.split("/")[-2] for file in result_df.inputFiles()
        }
        assert result_df.count() == 2


def test_clusters_match_brute_force_when_dense_cells_are_split(points, sites):
    clusters = {name: {name} for name in sites}
    for a, b in combinations(sites, 2):
        if b not in clusters[a] and distance_km(sites[a], sites[b]) <= 25:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    assert {180, 90, 40, 25, 4} <= set(map(len, clusters.values()))
    result_df = proximity.chain_clusters(points, "name", 25.0)
    assert rows_of(result_df, "name", "cluster_name", "cluster_size") == [
        (name, min(members), len(members)) for name, members in clusters.items()
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_self_join_spreads_dense_cell_across_partitions(spark, settings):
    dense_df = (
        new_session_with_settings(spark, settings)
        .range(200)
        .selectExpr("id", "id / 1e4 AS latitude", "7D AS longitude")
    )
    pairs_df = proximity.distance_self_join(dense_df, ["id"], 50.0, crowded=True)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 199 / 2 and max(partition_sizes) < 0.8 * sum(
        partition_sizes
    )

"""Property-based tests for invariants that must hold for any input."""

from fractions import Fraction
from itertools import pairwise, product

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from hazemart.operators.polygons import index_edges, find_containing_shapes
from hazemart.plans.star_build import StarBuilder
from tests.odd_tables import EDGE_CASE_NUMBERS, SITES
from tests.support import rows_of

few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

cells = st.sampled_from(EDGE_CASE_NUMBERS)
observations = st.tuples(
    st.sampled_from(SITES),
    st.sampled_from(["1:1:2020", "2:1:2020", "30:2:2020"]),
    cells,
    cells,
)


@few_examples
@given(
    st.dictionaries(st.integers(-(2**40), 2**40), observations, min_size=40),
    st.integers(1, 5),
)
def test_every_measurement_becomes_one_fact_or_one_rejected_row(
    spark, rows, partitions
):
    raw_df = spark.createDataFrame(
        [(src_row, *site, *rest) for src_row, (site, *rest) in rows.items()],
        "src_row long, site_name string, latitude double, longitude double, elevation double, date_text string, "
        "aod_870nm double, aod_440nm double",
    )
    builder = StarBuilder(raw_df.repartition(partitions), site_match="full")
    for table, table_df in builder.star().tables():
        keys = [key for (key,) in rows_of(table_df, table.key)]
        assert keys == list(range(1, len(keys) + 1))
    measurements = [
        value
        for _, _, *bands in rows.values()
        for value in bands
        if repr(value) not in ("None", "nan", "-999.0")
    ]
    assert (
        builder.storable_star().fact_aod.count() + builder.rejected_readings().count()
        == len(measurements)
    )


def locate_in_ring(x, y, ring) -> str:
    """Classify a point as ``on``, ``in`` or ``out`` of a ring, using exact arithmetic and casting the ray north instead of east."""
    inside = False
    for (x1, y1), (x2, y2) in pairwise(ring):
        if (x - x1) * (y2 - y1) == (y - y1) * (x2 - x1) and (x - x1) * (x - x2) + (
            y - y1
        ) * (y - y2) <= 0:
            return "on"
        if (x1 > x) != (x2 > x) and y < y1 + Fraction((y2 - y1) * (x - x1), x2 - x1):
            inside = not inside
    return "in" if inside else "out"


# Vertices and points share a coarse grid so that rays frequently pass through vertices and along edges.
vertices = st.tuples(
    st.sampled_from(range(-180, 181, 30)), st.sampled_from(range(-6, 7, 2))
)
rings = st.lists(vertices, min_size=3, max_size=7).map(lambda ring: [*ring, ring[0]])


@few_examples
@given(st.lists(st.lists(rings, min_size=1, max_size=3), min_size=15, max_size=25))
def test_point_in_polygon_matches_exact_arithmetic(spark, polygons):
    points = list(product(range(-180, 181, 15), range(-7, 8)))
    expected = []
    for (x, y), (shape_id, polygon) in product(points, enumerate(polygons)):
        shell, *holes = (locate_in_ring(x, y, ring) for ring in polygon)
        if "on" in (shell, *holes) or (shell == "in" and "in" not in holes):
            expected.append((x, y, shape_id, "on" in (shell, *holes)))

    polygons_df = spark.createDataFrame(
        list(enumerate(polygons)), "shape_id long, rings array<array<array<int>>>"
    )
    edges = index_edges(
        polygons_df.selectExpr(
            "shape_id", "1 AS polygon_no", "CAST(rings AS array<array<array<double>>>)"
        )
    )
    points_df = spark.createDataFrame(
        [(float(x), float(y)) for x, y in points], "longitude double, latitude double"
    )
    assert (
        rows_of(
            find_containing_shapes(points_df, edges),
            "longitude",
            "latitude",
            "shape_id",
            "on_boundary",
        )
        == expected
    )

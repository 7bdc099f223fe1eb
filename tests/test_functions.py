"""Tests for column functions on boundary values and malformed input. The malformed strings are synthetic."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazemart.functions import dates, geometry, labels, values
from hazemart.functions.csv_text import split_fields, unquote
from hazemart.operators.bands import find_bands, add_fitted_exponent
from hazemart.operators.cleaning import (
    nullify_missing_codes,
    filter_valid_positions,
    fix_swapped_positions,
)
from tests.odd_tables import INF, NAN
from tests.support import rows_of


def apply(spark, function, data_type, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            labels.particle_type,
            {
                -INF: "coarse",
                1.0: "coarse",
                1.0001: "mixed",
                1.4999: "mixed",
                1.5: "fine",
                INF: "fine",
                NAN: None,
            },
        ),
        (labels.spectral_band, {399.0: "UV", 400.0: "VIS", 700.0: "VIS", 701.0: "NIR"}),
        (
            labels.sensitive_aerosol,
            {
                500.0: "fine-sensitive",
                501.0: "balanced",
                799.0: "balanced",
                800.0: "coarse-sensitive",
            },
        ),
        (
            values.finite_or_null,
            {NAN: None, INF: None, -INF: None, 0.0: 0.0, -999.0: -999.0},
        ),
        (values.usable_or_null, {NAN: None, INF: None, -999.0: None, -998.9: -998.9}),
        (values.missing_to_null, {NAN: None, INF: INF, -999.0: None, -0.5: -0.5}),
    ],
)
def test_numeric_functions_handle_boundary_values_and_nulls(spark, function, expected):
    assert apply(spark, function, "double", [*expected, None]) == [
        *expected.values(),
        None,
    ]


@pytest.mark.parametrize(
    "function, valid, invalid",
    [
        (
            values.parse_number,
            {
                "-999.": -999.0,
                "+.25": 0.25,
                " 1e3 ": 1000.0,
                "-9.99E2": -999.0,
                "-Inf": -INF,
                "+INFINITY": INF,
            },
            [
                "",
                ".",
                "abc",
                "NaN",
                "1d",
                "2f",
                "0x1p3",
                "0,25",
                "1 2",
                "1\n",
                "\t1",
                "1e",
                "١",
            ],
        ),
        (
            dates.parse_date,
            {
                "01:02:2020": date(2020, 2, 1),
                "1:2:2020": date(2020, 2, 1),
                "29:2:2000": date(2000, 2, 29),
            },
            [
                "",
                "31:02:2020",
                "29:2:1900",
                "0:1:2020",
                "1:13:2020",
                "1:1:20",
                "1:1:0000",
                "1:1:2020\n",
                "2020-01-01",
            ],
        ),
        (
            dates.parse_time,
            {"12:0:0": "12:00:00", "9:30:5": "09:30:05", "23:59:59": "23:59:59"},
            ["", "24:00:00", "12:60:00", "12:00", "012:0:0", "12:00:00 ", "noon"],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, function, valid, invalid
):
    assert apply(spark, function, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "function, good, bad",
    [
        (dates.parse_date_strictly, "1:2:2020", "31:02:2020"),
        (dates.parse_time_strictly, "1:2:3", "25:00:00"),
    ],
)
def test_strict_parsers_raise_on_invalid_value_and_propagate_null(
    spark, function, good, bad
):
    assert [
        value is None for value in apply(spark, function, "string", [good, None])
    ] == [False, True]
    with pytest.raises(PySparkException, match=f"'{bad}' is not a valid"):
        apply(spark, function, "string", [good, bad])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a", \\é'), min_size=2), min_size=10))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        apply(
            spark,
            lambda line: F.transform(split_fields(line), unquote),
            "string",
            lines,
        )
        == records
    )


def test_split_fields_returns_null_for_malformed_quotes_and_handles_long_lines(spark):
    lines = ['a"b,c', '"a,b', '"a"b,c', ' "a"', '"x",' * 50_000]
    assert apply(
        spark, lambda line: F.array_size(split_fields(line)), "string", lines
    ) == [None] * 4 + [50_001]


def test_swapped_coordinates_are_fixed_idempotently_and_invalid_ones_dropped(spark):
    coordinates = [
        (120.0, 45.0),
        (90.0, 180.0),
        (95.0, 100.0),
        (200.0, 45.0),
        (None, 10.0),
        (NAN, 10.0),
        (-999.0, 10.0),
    ]
    valid_df = filter_valid_positions(
        spark.createDataFrame(coordinates, "latitude double, longitude double")
    )
    assert (
        rows_of(valid_df)
        == rows_of(fix_swapped_positions(valid_df))
        == [(45.0, 120.0), (90.0, 180.0)]
    )


def test_grid_cell_origin_rounds_down_and_clamps_upper_bound(spark):
    origins = {-90.0: -90, -1e-300: -5, 0.0: 0, 4.999999999999999: 0, 5.0: 5, 90.0: 85}
    assert apply(
        spark,
        lambda column: geometry.grid_cell_origin(column, 5, 90),
        "double",
        origins,
    ) == [*origins.values()]


def test_great_circle_distance_across_antimeridian_and_poles(spark):
    km_per_degree = math.radians(geometry.EARTH_RADIUS_KM)
    pairs_df = spark.createDataFrame(
        [
            (0.0, 179.5, 0.0, -179.5),
            (89.0, 0.0, 89.0, 180.0),
            (10.0, 20.0, -10.0, -160.0),
        ]
    )
    distances = [
        row[0]
        for row in pairs_df.select(
            geometry.great_circle_km(*pairs_df.columns)
        ).collect()
    ]
    assert distances == pytest.approx(
        [km_per_degree, 2 * km_per_degree, 180 * km_per_degree]
    )


def test_missing_codes_are_nullified_for_any_column_name_and_type(spark):
    df = spark.createDataFrame(
        [(-999, "-999.0", True), (1, "-999.00", False)], ["a.b", "c`d", "flag"]
    )
    assert rows_of(nullify_missing_codes(df)) == [
        (1, "-999.00", False),
        (None, None, True),
    ]


def test_find_bands_matches_exact_names_in_column_order(spark):
    columns = [
        "aod_1020nm",
        "n_aod_412nm",
        "aod_empty",
        "AOD_440nm",
        "aod_500nm_raw",
        "aod_412nm",
    ]
    df = spark.range(1).select([F.lit(1.0).alias(name) for name in columns])
    assert list(find_bands(df).items()) == [("aod_1020nm", 1020), ("aod_412nm", 412)]
    with pytest.raises(ValueError, match="no band column"):
        find_bands(df.select("aod_empty"))


def test_fitted_exponent_recovers_power_law_at_any_scale(spark):
    spectra = [
        [scale * nm**-1.3 for nm in (440, 675, 870)] for scale in (1.0, 500.0)
    ] + [[0.5, -999.0, 0.0]]
    df = spark.createDataFrame(spectra, ["aod_440nm", "aod_675nm", "aod_870nm"])
    fitted_df = add_fitted_exponent(df, find_bands(df), "exponent", "bands")
    assert rows_of(fitted_df, "bands", "exponent") == [
        (1, None),
        (3, pytest.approx(1.3)),
        (3, pytest.approx(1.3)),
    ]

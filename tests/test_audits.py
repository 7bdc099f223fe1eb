"""Tests for raw table audits, profiling and spectra, with hand-computed expected results."""

import pytest

from hazemart.plans import audits, families, profiling, spectra
from hazemart.queries import steps
from hazemart.queries.geography import boundary_scan
from hazemart.sources.releases import TableSet
from hazemart.sources.tables import FIXED_SCHEMAS
from tests.odd_tables import INF, NAN
from tests.small_tables import day, make_raw_table
from tests.support import assert_rows, rows_of


def test_time_audit_reports_each_issue(spark):
    rows = [
        {"time_text": "12:0:0", "day_of_year": -999},
        {"date_text": "30:2:2020", "time_text": ""},
    ]
    raw_df = make_raw_table(
        spark,
        *rows,
        {"time_text": "9:30:00", "day_of_year": 2},
        {"date_text": None, "time_text": None},
    )
    issues = [
        (2, "bad_date", "30:2:2020"),
        (2, "bad_time", ""),
        (3, "not_noon", "9:30:00"),
    ]
    assert rows_of(audits.audit_time_columns(raw_df)) == [
        *issues,
        (3, "wrong_day_of_year", "2"),
    ]


@pytest.mark.parametrize("row", [{"date_text": "30:2:2020"}, {"time_text": "24:00:00"}])
def test_strict_audit_raises_with_invalid_value_in_message(spark, row):
    with pytest.raises(Exception, match=f"'{next(iter(row.values()))}' is not a valid"):
        audits.audit_time_columns(make_raw_table(spark, {}, row), strict=True).collect()


def test_equivalent_duplicates_count_as_one_version(spark):
    rows = [
        {"aod_500nm": -999.0},
        {"aod_500nm": NAN, "date_text": "01:01:2020"},
        {"aod_500nm": 1.0},
    ]
    raw_df = make_raw_table(spark, *rows, {"instrument_no": 2})
    assert_rows(
        audits.find_duplicate_observations(raw_df), [("A", 1, day(0), 3, 2, 1, 3)]
    )


def test_site_audits_report_position_status_and_name_conflicts(spark):
    rows = [
        {},
        {},
        {"latitude": 100.0},
        {"longitude": 181.0},
        {"site_name": " a", "latitude": -999.0},
    ]
    raw_df = make_raw_table(spark, *rows, {"site_name": "B"})
    assert rows_of(
        audits.audit_site_positions(raw_df),
        "first_row",
        "status",
        "longitude",
        "row_count",
    ) == [
        (1, "valid", 2.0, 2),
        (3, "swapped", 100.0, 1),
        (4, "out_of_range", None, 1),
        (5, "missing", None, 1),
        (6, "valid", 2.0, 1),
    ]
    assert_rows(audits.find_site_name_conflicts(raw_df), [("a", 2, 2, 5)])


def test_instrument_bias_uses_median_of_at_least_three_instruments(spark):
    aod_by_day = {1: [1.0, 2.0, 5.0], 2: [3.0, 2.0, -2.0], 3: [0.0, 9.0]}
    rows = [
        {
            "date_text": f"{day_of_month}:1:2020",
            "instrument_no": instrument,
            "aod_500nm": value,
        }
        for day_of_month, values in aod_by_day.items()
        for instrument, value in enumerate(values)
    ]
    expected = [
        ("A", 0, 2, 0.0, 1.0),
        ("A", 1, 2, 0.0, 0.0),
        ("A", 2, 2, -0.5, 12.5**0.5),
    ]
    assert_rows(
        audits.compute_instrument_biases(make_raw_table(spark, *rows)), expected
    )


def test_refit_and_interpolation_recover_power_law(spark):
    spectrum = {f"aod_{nm}nm": (500 / nm) ** 2 for nm in (440, 500, 870)} | {
        "aod_675nm": -0.1,
        "aod_340nm": 9.0,
    }
    raw_df = make_raw_table(
        spark, spectrum | {"angstrom_exponent": 1.0}, {"aod_500nm": 1.0}
    )
    assert_rows(spectra.refit_exponents(raw_df), [(1, 3, 2.0, 1.0, "fine", "coarse")])
    assert_rows(
        spectra.interpolate_aod_at_wavelength(raw_df, 550),
        [(1, 500, 870, (500 / 550) ** 2)],
    )


def test_fine_and_coarse_components_are_non_negative(spark):
    aod_pairs = [(1.5, 0.75), (1.0, 2.0), (1.0625, 0.0), (-1.0, -1.0), (1.0, -999.0)]
    raw_df = make_raw_table(
        spark,
        *(
            {"aod_500nm": aod_500, "aod_1000nm": aod_1000}
            for aod_500, aod_1000 in aod_pairs
        ),
    )
    components_df = spectra.fine_and_coarse(raw_df)
    assert_rows(
        components_df.drop("site_name", "obs_date"),
        [(1, 1.0, 0.5), (2, 0.0, 1.5), (3, 1.0, 0.0), (4, 0.0, 0.0)],
    )
    assert_rows(
        spectra.compute_yearly_fine_fraction(components_df),
        [("A", 2020, 1, 0.5, 0.5, 0.5)],
    )
    low_exponent_df = spectra.fine_and_coarse(raw_df, fine_exponent=1.0)
    assert_rows(
        low_exponent_df.filter("src_row = 1").select("fine_aod", "coarse_aod"),
        [(1.5, 0.0)],
    )


def test_profile_writes_column_stats_value_counts_and_preview(spark, tmp_path):
    rows = [{"aod_500nm": value} for value in (None, NAN, -999.0, INF, 0.0, 1.0)]
    profiling.write_profile(
        make_raw_table(spark, *rows, {"site_name": "-999", "time_text": "12:0:0"}),
        str(tmp_path),
    )
    tables = TableSet(spark, str(tmp_path)).read()
    column_stats_df = tables["columns"].filter(
        "column_name IN ('aod_500nm', 'site_name')"
    )
    count_columns = ["null_count", "nan_count", "sentinel_count", "present_count"]
    assert rows_of(column_stats_df, "column_name", *count_columns) == [
        ("aod_500nm", 2, 1, 1, 3),
        ("site_name", 0, 0, 1, 6),
    ]
    assert rows_of(tables["value_counts"]) == [
        ("quality_level", "lev20", 7, 1),
        ("site_name", "-999", 1, 2),
        ("site_name", "A", 6, 1),
        ("time_of_day", "12:00:00", 7, 1),
        ("time_text", "12:00:00", 6, 1),
        ("time_text", "12:0:0", 1, 2),
    ]
    expected_preview = [("head", n, n) for n in range(1, 6)] + [
        ("tail", n, n + 2) for n in range(1, 6)
    ]
    assert rows_of(tables["preview"], "side", "position", "src_row") == expected_preview


def test_measurement_counts_cover_only_usable_readings(spark):
    raw_df = make_raw_table(
        spark,
        {"aod_500nm": 1.0},
        {"aod_500nm": 1.0},
        {"aod_500nm": 1.0},
        {"aod_500nm": -999.0},
    )
    counts_df = profiling.count_measurements(
        raw_df.selectExpr("*", "int(10 * src_row - 15) AS n_aod_500nm")
    )
    assert_rows(counts_df, [("A", 500.0, 3, 0.75, 20, 15)])


def test_family_tables_keep_all_columns_and_include_new_bands(spark, tmp_path):
    raw_df = make_raw_table(spark, *[{"aod_500nm": -999.0, "aod_2130nm": INF}] * 7)
    tables = families.write_family_tables(raw_df, str(tmp_path))
    assert rows_of(tables["aod_head"]) == [(n, -999.0, INF) for n in range(1, 6)]
    assert rows_of(tables["tail"]) == rows_of(raw_df)[2:]
    union_df = families.union_family_tables(tables).filter(
        "src_row = 7 AND family IN ('aod', 'metadata')"
    )
    assert rows_of(union_df) == [
        ("aod", 7, 2, [], [], [-999.0, None]),
        ("metadata", 7, 2, ["A"], [1], []),
    ]


def test_shape_with_invalid_geometry_is_skipped_and_logged(spark, tmp_path, caplog):
    shapes_df = spark.createDataFrame(
        [(7, "Nowhere", None, "junk")], FIXED_SCHEMAS["country_shapes"]
    )
    shapes_df.write.parquet(f"{tmp_path}/country_shapes.parquet")
    assert boundary_scan(spark, str(tmp_path)).collect() == []
    assert "Shape 7 (Nowhere) has no usable geometry" in caplog.text


@pytest.mark.parametrize(
    "query, name, value",
    [
        (steps.parse_date_strict, "date", day(0)),
        (steps.parse_time_of_day, "time", "12:00:00"),
    ],
)
def test_parsing_flags_invalid_rows_and_raises_in_strict_mode(
    spark, tmp_path, query, name, value
):
    raw_df = make_raw_table(
        spark, {}, {f"{name}_text": "99:1:1"}, {f"{name}_text": None}
    )
    raw_df.write.parquet(f"{tmp_path}/daily_obs.parquet")
    expected = [
        (1, value, None),
        (2, None, f"bad_{name}"),
        (3, None, f"missing_{name}"),
    ]
    assert rows_of(query(spark, str(tmp_path))) == expected
    with pytest.raises(Exception, match="'99:1:1' is not a valid"):
        query(spark, str(tmp_path), strict=True).collect()

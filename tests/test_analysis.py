"""Tests for star schema analyses, with hand-computed expected results."""

from datetime import date

import pytest

from hazemart.plans import analysis
from tests.odd_tables import NAN
from tests.small_tables import day, make_star
from tests.support import assert_rows, rows_of


def test_rollup_aggregates_by_geo_level_and_year(spark):
    next_year = date(2021, 1, 1)
    facts = [
        {"aod": 1.0},
        {"aod": 3.0, "on": next_year},
        {"aod": 2.0, "site": 3},
        {"aod": 6.0, "site": 4},
        {"aod": NAN},
    ]
    rollup_df = analysis.rollup_aod_by_geography(
        make_star(spark, *facts, {"aod": 9.0, "nm": 440})
    )
    assert_rows(
        rollup_df.filter("year IS NULL").drop("year"),
        [
            ("country", "Alpha", "North", 2, 1, 2.0, 3.0),
            ("country", "Alpha", "South", 1, 1, 2.0, 2.0),
            ("country", None, None, 1, 1, 6.0, 6.0),
            ("continent", "Alpha", None, 3, 2, 2.0, 3.0),
            ("continent", None, None, 1, 1, 6.0, 6.0),
            ("world", None, None, 4, 3, 3.0, 6.0),
        ],
    )
    yearly_df = (
        rollup_df.dropna(subset="year")
        .groupBy("geo_level", "year")
        .sum("readings")
        .drop("geo_level")
    )
    assert rows_of(yearly_df) == [(2020, 3)] * 3 + [(2021, 1)] * 3


@pytest.fixture(scope="module")
def busy_site(spark):
    facts = [
        {"aod": 0.0},
        {"aod": 1.0},
        {"aod": 1.5, "on": day(1)},
        {"aod": 4.0, "site": 2},
        {"aod": 7.0, "nm": 412},
    ]
    return make_star(spark, *facts)


def test_balanced_mean_weights_days_and_sites_equally(busy_site):
    assert_rows(
        analysis.compute_balanced_yearly_means(busy_site),
        [(2020, 500.0, 2, 1.625, 2.5), (2020, 412.0, 1, 7.0, 7.0)],
    )


def test_wavelength_count_includes_bands_without_pivot_column(busy_site):
    columns = ["id_site", "obs_date", "wavelengths", "aod_440nm", "aod_500nm"]
    spectra_df = analysis.pivot_site_day_spectra(busy_site).select(columns)
    assert_rows(
        spectra_df,
        [
            (1, day(0), 2, None, 0.5),
            (1, day(1), 1, None, 1.5),
            (2, day(0), 1, None, 4.0),
        ],
    )


def test_particle_type_quantiles_are_interpolated(busy_site):
    expected = [
        ("fine", 500.0, 4, 1.625, 0.3, 1.25, 3.25),
        ("fine", 412.0, 1, 7.0, 7.0, 7.0, 7.0),
    ]
    assert_rows(analysis.summarize_spectra_by_particle_type(busy_site), expected)


def test_correlation_is_null_for_zero_variance(spark):
    facts = [
        {"aod": aod, "exponent": exponent}
        for aod, exponent in [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0)]
    ]
    star = make_star(spark, *facts, {"aod": 0.1, "site": 4}, {"aod": 0.2, "site": 4})
    expected = [
        ("Alpha", "fine-sensitive", 3, 0.5, 2.5),
        (None, "fine-sensitive", 2, None, None),
    ]
    assert_rows(analysis.correlate_aod_with_exponent(star), expected)


def test_particle_type_shares_count_observations_and_lag_one_calendar_year(spark):
    facts = [
        (2020, 500, 1.5),
        (2020, 440, 1.5),
        (2020, 500, 1.0),
        (2021, 500, 1.2),
        (2023, 500, 1.5),
    ]
    star = make_star(
        spark,
        *(
            {"aod": 1.0, "on": date(year, 1, 1), "nm": nm, "exponent": e}
            for year, nm, e in facts
        )
    )
    expected = [
        (2020, 2, 0.5, 0.0, 0.5, None),
        (2021, 1, 0.0, 1.0, 0.0, 0.5),
        (2023, 1, 1.0, 0.0, 0.0, None),
    ]
    assert_rows(analysis.compute_particle_type_shares(star).drop("continent"), expected)


def test_sky_class_boundary_values_are_classified_as_moderate(spark):
    star = make_star(spark, *({"aod": aod} for aod in (-0.5, 0.1, 1.0, 1.01)))
    assert_rows(
        analysis.compute_sky_class_shares(star), [("North", 1, 4, 0.25, 0.5, 0.25)]
    )


def test_water_vapour_bins_cover_negative_and_extreme_values(spark):
    star = make_star(
        spark,
        *(
            {"aod": 1.0, "water": water}
            for water in (-0.2, 0.5, 0.99, 6.1, 10.2, 1e300, NAN)
        )
    )
    bins = rows_of(
        analysis.aggregate_aod_by_water_vapour(star), "water_from_cm", "readings"
    )
    assert bins == [(-0.5, 1), (0.5, 2), (6.0, 1), (10.0, 1), (1e300, 1)]


def test_top_sites_break_ties_by_site_id(spark):
    star = make_star(
        spark,
        *(
            {"site": n, "aod": aod}
            for n, aod in enumerate([1.0, 2.0, 2.0 + 1e-13, 9.0], 1)
        )
    )
    assert rows_of(analysis.get_top_sites_by_aod(star), "position", "id_site") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


def test_change_point_requires_two_years_on_each_side(spark):
    yearly_means = {2001: 9.0, 2002: 1.0, 2004: 1.0, 2005: 2.0, 2006: 3.0}
    star = make_star(
        spark,
        *({"aod": aod, "on": date(year, 1, 1)} for year, aod in yearly_means.items())
    )
    assert_rows(analysis.detect_change_years(star), [("Alpha", 5, 2004, 5.0, 2.0)])

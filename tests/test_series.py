"""Tests for time series, trends and maps against hand-computed expected values."""

import math
from datetime import date

import pytest

from hazemart.plans import maps, series, trends
from tests.odd_tables import INF
from tests.small_tables import make_daily_series, day, make_raw_table
from tests.support import assert_rows, rows_of


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [0.1, 0.2] * 10 + [3.0, 50.0, 1000.0]
    daily_df = make_daily_series(
        spark, {day(n): value for n, value in enumerate(values)}
    )
    assert_rows(
        series.compute_sigma_clipped_background(daily_df), [("A", 23, 20, 3, 0.15)]
    )


def test_rolling_window_spans_thirty_calendar_days(spark):
    rolling_df = series.compute_rolling_aod(
        make_daily_series(spark, {day(0): 0.9, day(29): 0.1, day(30): 0.3})
    )
    expected = [
        (day(0), 0.9, 1, 0.9, 0.9),
        (day(29), 0.1, 2, 0.5, 0.9),
        (day(30), 0.3, 2, 0.2, 0.3),
    ]
    assert_rows(rolling_df.drop("site_name"), expected)


def test_fills_only_gaps_up_to_three_days(spark):
    filled_df = series.fill_short_gaps(
        make_daily_series(spark, {day(0): 0.0, day(4): 1.0, day(9): 2.0})
    )
    assert_rows(
        filled_df.drop("site_name"),
        [*((day(n), n / 4, 0 < n < 4) for n in range(5)), (day(9), 2.0, False)],
    )


@pytest.fixture(scope="module")
def winters(spark):
    dates = [
        date(2018, 1, 1),
        date(2018, 1, 2),
        date(2019, 1, 1),
        date(2022, 1, 1),
        date(2019, 2, 1),
    ]
    return make_daily_series(spark, dict(zip(dates, [0.125, 0.375, 1.0, 0.5, 0.5])))


def test_seasonal_peak_tie_resolves_to_earlier_month(winters):
    assert_rows(
        series.compute_seasonal_cycle(winters),
        [("A", 1, 4, 3, 0.5, 0.4375, True), ("A", 2, 1, 1, 0.5, 0.5, False)],
    )


def test_monthly_anomaly_baseline_excludes_own_year(winters):
    assert_rows(
        series.compute_monthly_anomalies(winters).drop("site_name"),
        [
            (2018, 1, 2, 0.25, 2, 0.75, -0.5),
            (2019, 1, 1, 1.0, 2, 0.375, 0.625),
            (2022, 1, 1, 0.5, 2, 0.625, -0.125),
            (2019, 2, 1, 0.5, 0, None, None),
        ],
    )


def test_theil_sen_trend_is_median_of_same_month_slopes(winters):
    assert_rows(trends.fit_seasonal_theil_sen_trends(winters), [("A", 3, 0.0625, 1)])


@pytest.mark.parametrize("shift", [0, -9001])
def test_linear_trend_is_invariant_to_date_shift(spark, shift):
    four_yearly_df = make_daily_series(
        spark, {day(shift + 1461 * n): value for n, value in enumerate([0.0, 1.0, 0.5])}
    )
    assert_rows(
        trends.fit_linear_trends(four_yearly_df),
        [("A", 3, 0.5, 0.0625, math.sqrt(0.375 / 32))],
    )
    assert_rows(
        trends.fit_linear_trends(
            make_daily_series(spark, {day(shift + n): 1.0 for n in (0, 1, 364)})
        ),
        [],
    )


def test_episodes_and_coverage_group_consecutive_days(spark):
    readings = [
        (1, 2.0, 0.5),
        (2, 2.0, 1.8),
        (2, 1.1, 1.8),
        (3, 1.0, 1.8),
        (7, 3.0, INF),
        (8, -999.0, 1.0),
    ]
    raw_df = make_raw_table(
        spark,
        *(
            {"date_text": f"{d}:1:2020", "aod_500nm": v, "angstrom_exponent": e}
            for d, v, e in readings
        ),
    )
    expected_episodes = [
        ("A", day(0), day(1), 2, 2.0, day(0), "coarse"),
        ("A", day(6), day(6), 1, 3.0, day(6), None),
    ]
    assert_rows(series.find_heavy_load_episodes(raw_df), expected_episodes)
    assert_rows(series.coverage(raw_df), [("A", day(0), day(6), 4, 4 / 7, 2, 3, 3)])


def test_returning_to_earlier_position_creates_new_version(spark):
    positions = [(1, 2.0), (2, 9.0), (2, 2.0), (5, 3.0), (6, 2.0)]
    raw_df = make_raw_table(
        spark,
        *(
            {"date_text": f"{day_of_month}:1:2020", "latitude": lat}
            for day_of_month, lat in positions
        ),
    )
    history_df = series.build_position_history(raw_df)
    expected = [
        (1, 2.0, day(0), day(4)),
        (2, 3.0, day(4), day(5)),
        (3, 2.0, day(5), None),
    ]
    assert (
        rows_of(history_df, "version_no", "latitude", "valid_from", "valid_to")
        == expected
    )


def test_monthly_grid_averages_site_means_and_clamps_poles(spark):
    rows = [
        {"aod_500nm": 0.0},
        {"aod_500nm": 1.0},
        {"site_name": "B", "aod_500nm": 1.5},
    ]
    grid_df = maps.compute_monthly_grid(
        make_raw_table(
            spark, *rows, {"latitude": 180.0, "longitude": 90.0, "aod_500nm": 0.25}
        )
    )
    assert_rows(grid_df, [(0, 0, 2020, 1, 2, 3, 1.0), (85, 175, 2020, 1, 1, 1, 0.25)])


def test_aod_map_interpolates_across_antimeridian(spark):
    sites = [("East", 177.0, 0.25), ("West", -179.0, 0.75)]
    raw_df = make_raw_table(
        spark,
        *(
            {"site_name": site, "latitude": 1.0, "longitude": lon, "aod_500nm": aod}
            for site, lon, aod in sites
        ),
    )
    nodes_df = maps.interpolate_aod_map(raw_df).filter(
        "node_lat = 1 AND node_lon IN (173, 179, -175, -173)"
    )
    assert_rows(
        nodes_df.select("node_lon", "sites", "aod"),
        [(173, 1, 0.25), (179, 2, 0.5), (-175, 1, 0.75)],
    )


def test_continent_trend_geolocates_each_reading(spark, shapes):
    rows = [
        {"aod_500nm": 0.25, "aod_675nm": 0.75, "angstrom_exponent": 2.0},
        {"latitude": -40.0, "aod_340nm": 1.0},
    ]
    trend_df = maps.compute_continent_trend(make_raw_table(spark, *rows), shapes)
    columns = [
        "continent",
        "year",
        "spectral_band",
        "particle_type",
        "readings",
        "avg_aod",
    ]
    assert_rows(
        trend_df.select(columns),
        [("Alpha", 2020, "VIS", "fine", 2, 0.5), (None, 2020, "UV", None, 1, 1.0)],
    )

"""Tests that approximations and numerical solutions match the exact results within their stated tolerance."""

import math

import numpy as np
import pandas as pd
import pytest

from hazemart.plans import network
from hazemart.plans.observations import (
    compute_daily_site_aod,
    get_reading_days,
    compute_yearly_site_aod,
)
from hazemart.queries.geography import approx_network_growth
from hazemart.queries.reports import approx_continent_quantiles, scatter_sample
from hazemart.queries.series import network_adjusted_trend
from hazemart.sources.tables import daily_obs
from tests.support import assert_same_rows, rows_of


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, tables_dir, odd_dir):
    return f"{tables_dir}/sf0.1" if request.param == "sample" else odd_dir


def test_approx_network_growth_is_within_five_percent(spark, data_dir, tmp_path):
    def approx_count(count):
        return pytest.approx(count, rel=0.05, abs=2)

    def expected_counts(first_year, last_year):
        rows = [
            (name, day)
            for name, day in reading_days
            if first_year <= day.year <= last_year
        ]
        return (
            len(rows),
            approx_count(len({name for name, _ in rows})),
            approx_count(len(set(rows))),
        )

    reading_days = get_reading_days(daily_obs(spark, data_dir)).collect()
    years = sorted({day.year for _, day in reading_days})
    expected = [
        (year, *expected_counts(year, year), expected_counts(0, year)[1])
        for year in years
    ]
    assert rows_of(approx_network_growth(spark, data_dir)) == expected
    sketches = network.write_yearly_sketches(daily_obs(spark, data_dir), str(tmp_path))
    for first_year, last_year in [(2013, 2018), (1, 2)]:
        assert tuple(
            network.estimate_network_size(sketches, first_year, last_year).first()
        ) == expected_counts(first_year, last_year)


def test_adjusted_trend_matches_dense_ridge_regression(spark, data_dir):
    means_pdf = compute_yearly_site_aod(
        compute_daily_site_aod(daily_obs(spark, data_dir))
    ).toPandas()
    design = np.hstack(
        [pd.get_dummies(means_pdf[name], dtype=float) for name in ("year", "site_name")]
    )
    grand_mean = means_pdf.aod.mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (means_pdf.aod - grand_mean),
    )
    yearly_stats = means_pdf.groupby("year").aod.agg(["size", "mean"]).itertuples()
    expected = [
        (*stats, grand_mean + effect) for stats, effect in zip(yearly_stats, effects)
    ]
    assert_same_rows(network_adjusted_trend(spark, data_dir).collect(), expected)

"""Tests for the ETL from a small CSV file to the star schema and its reports, with hand-computed surrogate keys."""

import logging
from dataclasses import replace

import pytest
from hazemart.plans.etl import EtlSettings, load, run_etl
from hazemart.plans.star_build import StarBuilder
from tests.odd_tables import INF
from tests.support import rows_of


@pytest.fixture(scope="module")
def moved_site(spark):
    """Build a table with one site name at two elevations, a null site name, and no optional daily measures."""
    rows = [(1, "Moved", 10.0), (2, "Moved", INF), (3, None, 10.0)]
    base_schema = "src_row long, site_name string, elevation double, date_text string, latitude double, longitude double"
    return spark.createDataFrame(
        [(*row, "1:1:2020", 1.0, 1.0, 0.5) for row in rows],
        f"{base_schema}, aod_500nm double",
    )


def test_join_on_site_name_fans_out_readings_and_warns(moved_site, caplog):
    star = StarBuilder(moved_site).star()
    assert rows_of(star.fact_aod, "fact_id", "id_site") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 3),
    ]
    assert rows_of(star.dim_site, "id_site", "elevation") == [
        (1, 10.0),
        (2, None),
        (3, 10.0),
    ]
    assert "'Moved' has 2" in caplog.text
    assert "geographic enrichment is skipped" in caplog.text


def test_join_on_full_site_key_yields_one_fact_per_reading(moved_site):
    facts_df = StarBuilder(moved_site, site_match="full").fact_aod
    assert rows_of(facts_df, "fact_id", "id_site") == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize(
    "dropped, message",
    [
        (["aod_500nm"], "no band column"),
        (["date_text", "latitude"], "date_text, latitude"),
    ],
)
def test_error_lists_missing_required_columns(moved_site, dropped, message):
    with pytest.raises(ValueError, match=message):
        StarBuilder(moved_site.drop(*dropped))

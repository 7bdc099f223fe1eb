"""Test that every query with a reference SQL statement returns the same schema and rows as that statement."""

import inspect

import pytest

from hazemart.queries import find_queries
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    checks_in_flight,
    new_session_with_settings,
)

QUERIES = find_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def _comparisons(request, spark, data_dir):
    return checks_in_flight(
        request,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name]
        ),
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, tables_dir):
    with _comparisons(request, spark, f"{tables_dir}/sf0.01") as futures:
        yield futures


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "Pacific/Apia"}
    )
    with _comparisons(request, session, odd_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables_without_broadcasts_in_non_utc_time_zone(
    on_odd_tables, name
):
    on_odd_tables[name].result()


def test_only_model_and_approximate_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "aerosol_regimes",
        "approx_continent_quantiles",
        "approx_network_growth",
        "band_imputation",
        "extreme_event_attribution",
        "gap_free_aod_field",
        "network_adjusted_trend",
        "next_day_forecast",
        "particle_type_classifier",
        "scatter_sample",
    }

"""Test merging two networks into one star schema against hand-computed surrogate keys."""

from datetime import date

from pyspark.sql import functions as F

from hazemart.plans.merging import merge_networks
from tests.odd_tables import INF, NAN
from tests.small_tables import make_raw_table, make_star
from tests.support import rows_of


def test_merge_shares_dimension_keys_and_is_idempotent(spark, shapes, tmp_path):
    raw_df = make_raw_table(
        spark,
        {"aod_500nm": 0.5, "aod_870nm": INF, "latitude": 105.0, "longitude": 25.0},
        {"aod_500nm": 0.25, "aod_870nm": -999.0, "angstrom_exponent": 0.5},
        {"aod_500nm": 1.0, "date_text": "junk"},
    )
    earlier_fact = {"aod": 2.0, "nm": 440, "on": date(2019, 1, 1)}
    staged = make_star(
        spark, earlier_fact, {"aod": 3.0}, {"aod": NAN}, {"aod": 1.0, "site": 9}
    )
    sites_df = staged.dim_site.withColumns(
        {"site_name": F.lit("A"), "latitude": F.lit(2.0), "longitude": F.lit(2.0)}
    )
    staged = staged._replace(
        dim_site=sites_df, fact_aod=staged.fact_aod.union(staged.fact_aod)
    )

    tables, rerun_tables = (
        merge_networks(raw_df, staged, shapes, str(tmp_path)) for _ in range(2)
    )
    assert rows_of(tables["dim_site"], "id_site", "network", "latitude", "country") == [
        (1, "main", 25.0, "Isles"),
        (2, "main", 2.0, "Westland"),
        (3, "sister", 2.0, "Westland"),
    ]
    assert rows_of(tables["fact_aod"]) == [
        ("main", 1, 2, 2, 1, None, 0.5, None, None),
        ("main", 2, 2, 2, 2, "coarse", 0.25, None, 0.5),
        ("sister", 0, 1, 1, 3, "fine", 2.0, 1.0, 2.0),
        ("sister", 1, 2, 2, 3, "fine", 3.0, 1.0, 2.0),
    ]
    assert rows_of(tables["staged_ids"]) == [
        ("id_date", 0, 1),
        ("id_date", 1, 2),
        ("id_site", 1, 3),
        ("id_wavelength", 0, 1),
        ("id_wavelength", 1, 2),
    ]
    assert rows_of(tables["quarantine"]) == [
        ("main", 1, 870.0, "nonfinite_aod"),
        ("main", 3, 500.0, "bad_date"),
        ("sister", 2, 500.0, "nonfinite_aod"),
        ("sister", 3, 500.0, "invalid_site"),
    ]
    assert [*map(rows_of, rerun_tables.values())] == [*map(rows_of, tables.values())]

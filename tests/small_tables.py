"""Builders for small synthetic tables, used in tests with hand-computed expected results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators.bands import parse_band_wavelengths
from hazemart.operators.literals import literal_table
from hazemart.schema import Star
from hazemart.sources.tables import FIXED_SCHEMAS, STAGED_TABLE_NAMES

NEW_YEAR = date(2020, 1, 1)

_DEFAULT_ROW = {
    "site_name": ("string", "A"),
    "date_text": ("string", "1:1:2020"),
    "time_text": ("string", "12:00:00"),
    "day_of_year": ("int", None),
    "angstrom_exponent": ("double", None),
    "quality_level": ("string", "lev20"),
    "instrument_no": ("bigint", 1),
    "latitude": ("double", 2.0),
    "longitude": ("double", 2.0),
    "elevation": ("double", 10.0),
}


def day(offset: int) -> date:
    return NEW_YEAR + timedelta(offset)


def make_raw_table(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a wide table with ``src_row`` starting at 1. Each row specifies only its bands and non-default values."""
    bands = parse_band_wavelengths(
        ["aod_500nm", *(name for row in rows for name in row)]
    )
    columns = {
        "src_row": ("bigint", None),
        **_DEFAULT_ROW,
        **dict.fromkeys(bands, ("double", None)),
    }
    numbered_rows = [
        {"src_row": row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    filled_rows = [
        [row.get(name, default) for name, (_, default) in columns.items()]
        for row in numbered_rows
    ]
    return literal_table(
        spark,
        filled_rows,
        ", ".join(f"{name} {dtype}" for name, (dtype, _) in columns.items()),
    )


def make_daily_series(spark: SparkSession, values: dict[date, float]) -> DataFrame:
    """Build a daily AOD series for a single site, A."""
    rows = [("A", *item) for item in values.items()]
    return literal_table(spark, rows, "site_name string, obs_date date, aod double")


def make_star(spark: SparkSession, *facts: dict) -> Star:
    """Build a staged star schema with four sites.

    Sites 1 and 2 are in country North and site 3 is in South, both on continent Alpha. Site 4 has no country or
    continent. Each fact requires ``aod`` and may override ``site``, ``on``, ``nm``, ``water`` and ``exponent``.
    """
    defaults = {"site": 1, "on": NEW_YEAR, "nm": 500, "water": 1.0, "exponent": 2.0}
    indexed_facts = list(enumerate(defaults | fact for fact in facts))
    locations = [
        ("North", "Alpha"),
        ("North", "Alpha"),
        ("South", "Alpha"),
        (None, None),
    ]
    tables = {
        "dim_wavelength": [(n, fact["nm"]) for n, fact in indexed_facts],
        "dim_date": [(n, fact["on"]) for n, fact in indexed_facts],
        "dim_site": [
            (n, f"Site {n}", 0.0, 0.0, 0.0, *location)
            for n, location in enumerate(locations, 1)
        ],
        "fact_aod": [
            (n, n, n, fact["site"], fact["aod"], fact["water"], fact["exponent"])
            for n, fact in indexed_facts
        ],
    }
    return Star(
        *[
            literal_table(spark, rows, FIXED_SCHEMAS[STAGED_TABLE_NAMES[name]])
            for name, rows in tables.items()
        ]
    )

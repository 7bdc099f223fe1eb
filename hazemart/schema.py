"""The warehouse star schema: its four tables, their column types and their constraints."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table, whose primary key shares its name."""

    name: str
    data_type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


DIM_WAVELENGTH = Table(
    "dim_wavelength",
    (
        Field("id_wavelength", "bigint", required=True, unique=True),
        Field("wavelength_nm", "double", required=True, unique=True),
        Field("spectral_band", "string", max_length=10),
        Field("sensitive_aerosol", "string", max_length=20),
    ),
)
DIM_DATE = Table(
    "dim_date",
    (
        Field("id_date", "bigint", required=True, unique=True),
        Field("obs_date", "date", required=True, unique=True),
        Field("year", "int", required=True),
        Field("month", "int", required=True),
        Field("day", "int", required=True),
        Field("day_of_year", "int", required=True),
    ),
)
DIM_SITE = Table(
    "dim_site",
    (
        Field("id_site", "bigint", required=True, unique=True),
        Field("site_name", "string", max_length=150),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
        Field("elevation", "double"),
        Field("country", "string", max_length=120),
        Field("continent", "string", max_length=60),
    ),
)
FACT_AOD = Table(
    "fact_aod",
    (
        Field("fact_id", "bigint", required=True, unique=True),
        Field("id_date", "bigint", required=True, parent="dim_date"),
        Field("id_wavelength", "bigint", required=True, parent="dim_wavelength"),
        Field("id_site", "bigint", required=True, parent="dim_site"),
        Field("particle_type", "string", max_length=10),
        Field("aod_value", "double", required=True),
        Field("precipitable_water", "double"),
        Field("angstrom_exponent", "double"),
    ),
)

DIMENSIONS = (DIM_WAVELENGTH, DIM_DATE, DIM_SITE)
TABLES = (*DIMENSIONS, FACT_AOD)
FOREIGN_KEYS = {field.name: field.parent for field in FACT_AOD.fields if field.parent}


class Star(NamedTuple):
    """DataFrames for the four star schema tables, in load order (dimensions first)."""

    dim_wavelength: DataFrame
    dim_date: DataFrame
    dim_site: DataFrame
    fact_aod: DataFrame

    def rows(self, table_name: str) -> DataFrame:
        return getattr(self, table_name)

    def tables(self) -> Iterator[tuple[Table, DataFrame]]:
        """Iterate over (table definition, DataFrame) pairs."""
        return zip(TABLES, self)

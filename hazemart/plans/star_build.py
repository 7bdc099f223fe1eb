"""Build the star schema from the raw wide table.

A *reading* is a finite band value, other than the missing-value sentinel, in a row with a valid date. Surrogate
keys follow the order of the unpivoted source (by band, then by row), regardless of how the input is partitioned.
"""

import logging
import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.concurrency import run_concurrently
from hazemart.functions.dates import calendar_fields
from hazemart.functions.geometry import (
    COORDINATE_COLUMNS,
    is_valid_position,
    fix_swapped_coordinates,
)
from hazemart.functions.labels import wavelength_labels
from hazemart.functions.values import finite_or_null, is_finite, missing_to_null
from hazemart.operators.bands import (
    band_wavelength,
    nullify_invalid_bands,
    find_bands,
    unpivot_bands,
    decode_band_patterns,
)
from hazemart.operators.cleaning import (
    add_missing_columns,
    filter_valid_positions,
    require_columns,
    select_existing_columns,
)
from hazemart.operators.joins import lookup_join, materialize_if_shuffled
from hazemart.operators.numbering import (
    compute_block_bounds,
    unpivot_with_ids,
    add_row_numbers,
    number_distinct_values,
)
from hazemart.plans.countries import CountryLocator
from hazemart.plans.observations import (
    DAILY_MEASURE_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    filter_dated_rows,
    raw_particle_type,
    extract_dimension_members,
    clean_numeric_columns,
    with_obs_date,
)
from hazemart.schema import DIM_SITE, FACT_AOD, Star
from hazemart.scratch import materialize

log = logging.getLogger(__name__)

_LOCATION_COLUMNS = (*COORDINATE_COLUMNS, "elevation")
_GEOGRAPHY_COLUMNS = ("country", "continent")

# A site's natural key uses the source values, before swapped coordinates are corrected.
_SITE_KEY = ("site_name", *[f"written_{name}" for name in _LOCATION_COLUMNS])
SITE_JOIN_KEYS = {"name": _SITE_KEY[:1], "full": _SITE_KEY}


def source_columns(raw: DataFrame) -> DataFrame:
    """Select the star schema's source columns. Raises, naming what is missing, if a required column or every band is absent."""
    require_columns(raw, REQUIRED_COLUMNS)
    selected_df = select_existing_columns(
        raw, ["src_row", *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS, *find_bands(raw)]
    )
    return add_missing_columns(selected_df, OPTIONAL_COLUMNS, "double")


def build_wavelength_dimension(
    readings_df: DataFrame, bands: Mapping[str, int]
) -> DataFrame:
    """Return the distinct wavelengths with ascending surrogate keys and labels.

    Expects the output of ``filter_rows_with_readings`` or ``extract_dimension_members``.
    """
    wavelengths_df = number_distinct_values(
        decode_band_patterns(readings_df, bands), "wavelength_nm", "id_wavelength"
    )
    return wavelengths_df.withColumns(wavelength_labels("wavelength_nm"))


def build_date_dimension(readings_df: DataFrame) -> DataFrame:
    """Return the distinct dates with ascending surrogate keys and calendar fields.

    Expects the output of ``filter_rows_with_readings`` or ``extract_dimension_members``.
    """
    return number_distinct_values(readings_df, "obs_date", "id_date").withColumns(
        calendar_fields("obs_date")
    )


class StarBuilder:
    """Builds each star schema table lazily. All three dimensions share a single scan of the source.

    Without ``shapes``, country and continent are null. With ``site_match="name"``, a reading joins to every
    site with the same name, so a name with three positions fans out to three facts per reading. With
    ``"full"``, it joins only to the site that also has the same position and elevation.
    """

    def __init__(
        self, raw: DataFrame, shapes: DataFrame | None = None, site_match: str = "name"
    ):
        if site_match not in SITE_JOIN_KEYS:
            raise ValueError(
                f"site_match must be one of {', '.join(SITE_JOIN_KEYS)}, not {site_match!r}"
            )
        require_columns(raw, ["src_row"])
        self._spark = raw.sparkSession
        self._site_keys = SITE_JOIN_KEYS[site_match]
        self._bands = find_bands(raw)
        self._source = source_columns(raw).withColumns(
            {f"written_{name}": missing_to_null(name) for name in _LOCATION_COLUMNS}
        )
        self._shapes = shapes

    @cached_property
    def dim_wavelength(self) -> DataFrame:
        """Wavelength dimension: one row per wavelength with at least one reading."""
        return materialize(build_wavelength_dimension(self._members, self._bands))

    @cached_property
    def dim_date(self) -> DataFrame:
        """Date dimension: one row per date with at least one reading."""
        return materialize(build_date_dimension(self._members))

    @cached_property
    def dim_site(self) -> DataFrame:
        """Site dimension: sites with a reading and a valid position, keyed in first-reading order and enriched with country."""
        if self._countries:
            return materialize(
                self._countries.locate(self._sites).select(DIM_SITE.columns)
            )
        log.warning(
            "No boundaries were given, so geographic enrichment is skipped: sites get no country"
        )
        return add_missing_columns(self._sites, _GEOGRAPHY_COLUMNS, "string").select(
            DIM_SITE.columns
        )

    @property
    def fact_aod(self) -> DataFrame:
        """Fact table: one row per reading and matching site, with consecutive IDs ordered by band, source row and site."""
        return self._facts.select(FACT_AOD.columns)

    def star(self) -> Star:
        """Build all four tables. The country lookup runs concurrently with fact ID assignment."""
        run_concurrently(self._spark, self._number_dimensions, lambda: self._countries)
        sites_df, facts_df = run_concurrently(
            self._spark, lambda: self.dim_site, lambda: self.fact_aod
        )
        return Star(self.dim_wavelength, self.dim_date, sites_df, facts_df)

    def storable_star(self) -> Star:
        """Return the star schema without sites that exceed a column length limit, or their facts. Keys are not reassigned."""
        star = self.star()
        facts_df = self._facts.filter(~F.col("long_name"))
        if self._misplaced_sites:
            facts_df = lookup_join(
                facts_df, self._misplaced_sites.select("id_site"), ["id_site"], "anti"
            )
        sites_df = star.dim_site.filter(
            ~_exceeds_max_length("site_name", *_GEOGRAPHY_COLUMNS)
        )
        return star._replace(
            dim_site=sites_df, fact_aod=facts_df.select(FACT_AOD.columns)
        )

    def rejected_readings(self) -> DataFrame:
        """Return non-missing band values that have no fact or lose one in ``storable_star``, with the first rejection reason.

        A reading with a valid position of its own always matches a site, so only the few candidate rows
        are joined and unpivoted.
        """
        df = with_obs_date(self._source)
        if self._misplaced_sites:
            flagged_sites_df = self._misplaced_sites.select(
                *self._site_keys, F.lit(True).alias("misplaced")
            ).distinct()
            df = lookup_join(
                df,
                flagged_sites_df,
                self._site_keys,
                "left",
                null_safe=True,
                traffic=self._source,
            )
        df = add_missing_columns(df, ["misplaced"], "boolean")
        has_invalid_date = F.col("obs_date").isNull()
        has_invalid_position = ~is_valid_position(
            *fix_swapped_coordinates(*COORDINATE_COLUMNS)
        )
        has_infinity = F.array_contains(F.array(*map(F.abs, self._bands)), math.inf)
        candidates_df = df.filter(
            has_invalid_date
            | has_invalid_position
            | _exceeds_max_length("site_name")
            | F.col("misplaced")
            | has_infinity
        )
        known_sites_df = self._sites.select(
            *self._site_keys, F.lit(True).alias("has_site")
        ).distinct()
        candidates_df = lookup_join(
            candidates_df, known_sites_df, self._site_keys, "left", null_safe=True
        )

        reason = (
            F.when(has_invalid_date, "bad_date")
            .when(~is_finite("aod_value"), "nonfinite_aod")
            .when(F.col("has_site").isNull(), "invalid_site")
            .when(_exceeds_max_length("site_name"), "long_name")
            .when(F.col("misplaced"), "long_country_or_continent")
        )
        unpivoted_df = unpivot_bands(
            candidates_df,
            ["src_row", "site_name", "date_text", "obs_date", "has_site", "misplaced"],
        )
        rejected_df = unpivoted_df.filter(
            missing_to_null("aod_value").isNotNull() & reason.isNotNull()
        )
        return rejected_df.select(
            "src_row", "wavelength_nm", "site_name", "date_text", reason.alias("reason")
        )

    def with_date_key(self, df: DataFrame) -> DataFrame:
        """Look up ``id_date`` by ``obs_date``; unmatched rows get null."""
        return lookup_join(
            df, self.dim_date.select("obs_date", "id_date"), ["obs_date"], "left"
        )

    def with_wavelength_key(self, df: DataFrame) -> DataFrame:
        """Look up ``id_wavelength`` by ``wavelength_nm``; unmatched rows get null."""
        return lookup_join(
            df,
            self.dim_wavelength.select("wavelength_nm", "id_wavelength"),
            ["wavelength_nm"],
            "left",
        )

    def with_site_key(self, df: DataFrame) -> DataFrame:
        """Look up ``id_site``, returning one row per matching site; unmatched rows get null."""
        return lookup_join(
            df,
            self._site_ids,
            self._site_keys,
            "left",
            null_safe=True,
            traffic=self._source,
        )

    def _number_dimensions(self) -> None:
        """Compute the dimension keys and row bounds that facts depend on, running independent steps concurrently."""
        run_concurrently(self._spark, lambda: self._members, lambda: self._row_bounds)
        run_concurrently(
            self._spark,
            lambda: self.dim_wavelength,
            lambda: self.dim_date,
            lambda: self._sites,
        )

    @cached_property
    def _members(self) -> DataFrame:
        return extract_dimension_members(self._source, _SITE_KEY, "src_row")

    @cached_property
    def _row_bounds(self) -> list[int]:
        return compute_block_bounds(self._source, "src_row")

    @cached_property
    def _countries(self) -> CountryLocator | None:
        return None if self._shapes is None else CountryLocator(self._shapes)

    @cached_property
    def _sites(self) -> DataFrame:
        return materialize(_assign_site_ids(self._members))

    @cached_property
    def _misplaced_sites(self) -> DataFrame | None:
        """Sites whose country or continent exceeds its column length limit, or None if there are none."""
        too_long_df = (
            self.dim_site.filter(_exceeds_max_length(*_GEOGRAPHY_COLUMNS))
            if self._countries
            else None
        )
        if too_long_df is None or too_long_df.isEmpty():
            return None
        return materialize(self._site_ids.join(too_long_df, "id_site", "semi"))

    @property
    def _site_ids(self) -> DataFrame:
        return self._sites.select(*self._site_keys, "id_site")

    @cached_property
    def _facts(self) -> DataFrame:
        self._number_dimensions()
        return run_concurrently(
            self._spark, self._numbered_facts, self._warn_about_shared_names
        )[0]

    def _numbered_facts(self) -> DataFrame:
        readings_df = filter_dated_rows(nullify_invalid_bands(self._source))
        keyed_df = self.with_site_key(self.with_date_key(readings_df)).filter(
            F.col("id_site").isNotNull()
        )
        wide_df = keyed_df.select(
            "src_row",
            "id_site",
            "id_date",
            _exceeds_max_length("site_name").alias("long_name"),
            raw_particle_type(),
            *clean_numeric_columns(*DAILY_MEASURE_COLUMNS),
            *self._bands,
        )
        wide_df = materialize_if_shuffled(wide_df, self._site_ids)
        unpivoted_df = unpivot_with_ids(
            wide_df,
            list(self._bands),
            "src_row",
            tie_break=["id_site"],
            bounds=self._row_bounds,
        )
        facts_df = unpivoted_df.withColumnsRenamed(
            {"cell_number": "fact_id", "cell_value": "aod_value"}
        )
        wavelength = band_wavelength(self._bands, F.col("cell_position"))
        return self.with_wavelength_key(
            facts_df.withColumn("wavelength_nm", wavelength)
        )

    def _warn_about_shared_names(self) -> None:
        if self._site_keys != SITE_JOIN_KEYS["name"]:
            return
        duplicate_names_df = (
            self._sites.groupBy("site_name")
            .agg(F.count("*").alias("sites"))
            .filter(F.col("sites") > 1)
        )
        duplicate_count, most_duplicated = duplicate_names_df.agg(
            F.count("*"), F.max(F.struct("sites", "site_name"))
        ).first()
        if duplicate_count:
            log.warning(
                "%d site names have several sites, and their readings count once for each; %r has %d",
                duplicate_count,
                most_duplicated.site_name,
                most_duplicated.sites,
            )


def _assign_site_ids(members_df: DataFrame) -> DataFrame:
    """Assign ``id_site`` to each site with a valid position, keeping both its source and corrected location values."""
    sites_df = members_df.groupBy(*_SITE_KEY).agg(
        F.min(F.struct("first_band", "src_row")).alias("first_reading")
    )
    valid_sites_df = filter_valid_positions(
        sites_df.withColumns(
            {name: finite_or_null(f"written_{name}") for name in _LOCATION_COLUMNS}
        )
    )
    return add_row_numbers(valid_sites_df, ["first_reading"], "id_site").drop(
        "first_reading"
    )


def _exceeds_max_length(*column_names: str) -> Column:
    """Return whether any of the given site dimension columns exceeds its maximum length in the schema."""
    length_checks = [
        F.length(field.name) > field.max_length
        for field in DIM_SITE.fields
        if field.name in column_names
    ]
    return F.array_contains(F.array(*length_checks), True).eqNullSafe(True)

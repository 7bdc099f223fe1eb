"""Merge two networks into one star schema with conformed dimensions, so that reports can cover both.

The ``main`` network arrives as a raw wide table and the ``sister`` network as a staged star schema. Both are converted
to rows with an array of readings, which is unpivoted into facts only after the site and date keys are joined.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.concurrency import run_concurrently
from hazemart.functions.geometry import COORDINATE_COLUMNS, is_valid_position
from hazemart.functions.labels import particle_type, wavelength_labels
from hazemart.functions.values import finite_or_null, missing_to_null
from hazemart.operators.bands import find_bands
from hazemart.operators.cleaning import fix_swapped_positions
from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_row_numbers, number_distinct_values
from hazemart.operators.repeats import without_copies
from hazemart.plans.countries import CountryLocator
from hazemart.plans.observations import (
    DAILY_MEASURE_COLUMNS,
    raw_particle_type,
    clean_numeric_columns,
    with_obs_date,
)
from hazemart.plans.star_build import build_date_dimension, source_columns
from hazemart.schema import FACT_AOD, FOREIGN_KEYS, Star
from hazemart.scratch import materialize, scratch_scope
from hazemart.sources.releases import TableSet

_SITE_KEY = ["network", "site_name", *COORDINATE_COLUMNS]

# Natural key columns of each merged dimension, indexed by its surrogate key.
_NATURAL_KEYS = {
    "id_date": ["obs_date"],
    "id_wavelength": ["wavelength_nm"],
    "id_site": _SITE_KEY,
}


def merge_networks(
    raw: DataFrame, staged: Star, shapes: DataFrame, target_dir: str
) -> dict[str, DataFrame]:
    """Overwrite and return the four merged star schema tables, plus ``staged_ids`` and ``quarantine``.

    Facts are keyed by ``network``, ``source_id`` (the source row or staged id) and wavelength. Sites are keyed by
    network, name and corrected position, and numbered in order of their first fact. Countries come from ``shapes``,
    ignoring any declared value. ``staged_ids`` maps each referenced staged id to its new surrogate key.
    """
    spark = raw.sparkSession
    with scratch_scope(spark):
        combined = fix_swapped_positions(
            _prepare_main_rows(raw).unionByName(
                _prepare_staged_rows(staged), allowMissingColumns=True
            )
        )
        readings = _unpivot_with_reject_reason(combined)
        dimensions = _build_dimensions(
            readings.filter(F.col("reason").isNull()), shapes
        )

        def join_surrogate_key(df: DataFrame, key: str) -> DataFrame:
            key_lookup = dimensions[FOREIGN_KEYS[key]].select(*_NATURAL_KEYS[key], key)
            return lookup_join(
                df.drop(key), key_lookup, _NATURAL_KEYS[key], null_safe=True
            )

        def build_id_mapping(key: str) -> DataFrame:
            valid_staged = readings.filter(
                F.col("reason").isNull() & (F.col("network") == "sister")
            )
            staged_keys = valid_staged.select(
                F.col(key).alias("staged_id"), *_NATURAL_KEYS[key]
            ).distinct()
            return join_surrogate_key(staged_keys, key).select(
                F.lit(key).alias("column_name"), "staged_id", F.col(key).alias("new_id")
            )

        facts = _unpivot_with_reject_reason(
            join_surrogate_key(join_surrogate_key(combined, "id_date"), "id_site")
        ).filter(F.col("reason").isNull())
        other_tables = {
            FACT_AOD.name: join_surrogate_key(facts, "id_wavelength").select(
                "network", "source_id", *FACT_AOD.columns[1:]
            ),
            "staged_ids": reduce(DataFrame.union, map(build_id_mapping, FOREIGN_KEYS)),
            "quarantine": readings.dropna(subset="reason").select(
                "network", "source_id", "wavelength_nm", "reason"
            ),
        }
        return TableSet(spark, target_dir).publish(dimensions, other_tables)


def _prepare_main_rows(raw: DataFrame) -> DataFrame:
    band_structs = [
        F.expr(f"struct({nm}D AS wavelength_nm, {band} AS aod_value)")
        for band, nm in find_bands(raw).items()
    ]
    return with_obs_date(source_columns(raw)).select(
        F.lit("main").alias("network"),
        F.col("src_row").alias("source_id"),
        "obs_date",
        "site_name",
        *COORDINATE_COLUMNS,
        raw_particle_type(),
        *clean_numeric_columns(*DAILY_MEASURE_COLUMNS),
        F.filter(
            F.array(*band_structs),
            lambda reading: missing_to_null(reading.aod_value).isNotNull(),
        ).alias("cells"),
    )


def _prepare_staged_rows(staged: Star) -> DataFrame:
    """Deduplicate the staged facts and join their dimension attributes, keeping the staged ids."""
    facts = without_copies(staged.fact_aod, FACT_AOD.key)
    for key, dimension in FOREIGN_KEYS.items():
        facts = lookup_join(
            facts, staged.rows(dimension), [key], "left", traffic=staged.fact_aod
        )
    denormalized = facts.select(
        F.lit("sister").alias("network"),
        F.col(FACT_AOD.key).alias("source_id"),
        *FOREIGN_KEYS,
        "obs_date",
        "site_name",
        *COORDINATE_COLUMNS,
        particle_type("angstrom_exponent").alias("particle_type"),
        *[finite_or_null(name).alias(name) for name in DAILY_MEASURE_COLUMNS],
        F.array(F.struct("wavelength_nm", "aod_value")).alias("cells"),
    )
    return materialize(denormalized)


def _unpivot_with_reject_reason(df: DataFrame) -> DataFrame:
    """Unpivot to one row per reading, with ``reason`` set to the first failed validation, or null if valid."""
    reason = (
        F.when(F.col("obs_date").isNull(), "bad_date")
        .when(finite_or_null("wavelength_nm").isNull(), "bad_wavelength")
        .when(finite_or_null("aod_value").isNull(), "nonfinite_aod")
        .when(~is_valid_position(*COORDINATE_COLUMNS), "invalid_site")
    )
    return df.select("*", F.inline("cells")).drop("cells").withColumn("reason", reason)


def _build_dimensions(
    valid_readings: DataFrame, shapes: DataFrame
) -> dict[str, DataFrame]:
    """Build the wavelength, date and site dimensions from a single scan of the readings."""
    grouping_sets = list(_NATURAL_KEYS.values())
    members = materialize(
        valid_readings.groupingSets(grouping_sets, *sum(grouping_sets, [])).agg(
            F.min("source_id").alias("first_id")
        )
    )

    def build_dim_site() -> DataFrame:
        numbered = add_row_numbers(
            members.dropna(subset="network"), ["network", "first_id"], "id_site"
        )
        geocoded = CountryLocator(shapes).locate(materialize(numbered))
        return materialize(
            geocoded.select("id_site", *_SITE_KEY, "country", "continent")
        )

    wavelengths = number_distinct_values(members, "wavelength_nm", "id_wavelength")
    dimensions = run_concurrently(
        valid_readings.sparkSession,
        lambda: materialize(
            wavelengths.withColumns(wavelength_labels("wavelength_nm"))
        ),
        lambda: materialize(build_date_dimension(members)),
        build_dim_site,
    )
    return dict(zip(("dim_wavelength", "dim_date", "dim_site"), dimensions))

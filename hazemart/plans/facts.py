"""Fact table filters and dimension joins used by reports.

Labels are derived here rather than read, so reports work on both staged and stored star schemas.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.dates import calendar_fields
from hazemart.functions.labels import wavelength_labels
from hazemart.functions.values import is_finite
from hazemart.operators.joins import lookup_join
from hazemart.plans.observations import STANDARD_NM
from hazemart.schema import DIMENSIONS, Star


def measured(star: Star) -> DataFrame:
    """Return the facts with a finite AOD. Duplicates are kept."""
    return star.fact_aod.filter(is_finite("aod_value"))


def join_date_dim(star: Star, facts: DataFrame) -> DataFrame:
    """Add the date and its calendar fields, dropping facts without a date."""
    dates = star.dim_date.select("id_date", "obs_date").filter(
        F.col("obs_date").isNotNull()
    )
    return lookup_join(
        facts,
        dates.withColumns(calendar_fields("obs_date")),
        ["id_date"],
        traffic=star.fact_aod,
    )


def join_wavelength_dim(
    star: Star, facts: DataFrame, wavelength_nm: float | None = None
) -> DataFrame:
    """Add the wavelength and its labels, keeping facts at ``wavelength_nm`` or, if None, at any finite wavelength."""
    condition = (
        is_finite("wavelength_nm")
        if wavelength_nm is None
        else F.col("wavelength_nm") == wavelength_nm
    )
    wavelengths = star.dim_wavelength.select("id_wavelength", "wavelength_nm").filter(
        condition
    )
    labelled = wavelengths.withColumns(wavelength_labels("wavelength_nm"))
    return lookup_join(facts, labelled, ["id_wavelength"], traffic=star.fact_aod)


def join_continent(star: Star, facts: DataFrame) -> DataFrame:
    """Add the site's continent, dropping facts without a matching site."""
    return lookup_join(
        facts,
        star.dim_site.select("id_site", "continent"),
        ["id_site"],
        traffic=star.fact_aod,
    )


def join_site_dim(star: Star, site_aggregates: DataFrame) -> DataFrame:
    """Join the site dimension to rows already aggregated by ``id_site``.

    The site dimension grows with the fact table. Aggregating first keeps the facts out of this join's shuffle
    and avoids skew from high-volume sites.
    """
    return site_aggregates.join(star.dim_site, "id_site")


def get_spectral_facts(star: Star) -> DataFrame:
    """Return the facts with a finite AOD, exponent and wavelength."""
    return join_wavelength_dim(
        star, measured(star).filter(is_finite("angstrom_exponent"))
    )


def get_dated_facts_at_wavelength(
    star: Star, wavelength_nm: float = STANDARD_NM
) -> DataFrame:
    """Return the facts with a finite AOD and a date at one wavelength, across all IDs for that wavelength."""
    return join_date_dim(star, join_wavelength_dim(star, measured(star), wavelength_nm))


def denormalize(star: Star) -> DataFrame:
    """Inner-join the facts to all three dimensions, keeping every column."""
    facts = star.fact_aod
    for dimension in DIMENSIONS:
        facts = lookup_join(
            facts, star.rows(dimension.name), [dimension.key], traffic=star.fact_aod
        )
    return facts

"""Analytical queries on the star schema: AOD and particle size by region, year and wavelength."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.labels import (
    CLEAR_AOD_THRESHOLD,
    HEAVY_AOD_THRESHOLD,
    PARTICLE_TYPES,
    particle_type,
)
from hazemart.functions.values import is_finite
from hazemart.operators.moments import partial_moments, pool_moments, pooled_correlation
from hazemart.operators.quantiles import exact_quantiles
from hazemart.operators.ranking import filter_rank_candidates, keep_lowest, rank_lowest
from hazemart.plans.facts import (
    get_dated_facts_at_wavelength,
    measured,
    get_spectral_facts,
    join_date_dim,
    join_site_dim,
    join_wavelength_dim,
)
from hazemart.plans.observations import STANDARD_NM
from hazemart.schema import Star
from hazemart.scratch import materialize

# The wavelengths that most instruments measure.
COMMON_WAVELENGTHS_NM = (340, 380, 440, 500, 675, 870, 1020, 1640)

# Means and sums within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-12


def pivot_site_day_spectra(star: Star) -> DataFrame:
    """Pivot the facts to one row per site and day, with the mean AOD of each common wavelength."""
    pivot_aggs = [
        F.max(F.when(F.col("wavelength_nm") == nm, F.col("aod"))).alias(f"aod_{nm}nm")
        for nm in COMMON_WAVELENGTHS_NM
    ]
    means_df = (
        _get_site_readings(star)
        .groupBy("id_site", "obs_date", "wavelength_nm")
        .agg(F.avg("aod_value").alias("aod"))
    )
    return means_df.groupBy("id_site", "obs_date").agg(
        F.count("*").cast("int").alias("wavelengths"), *pivot_aggs
    )


def compute_balanced_yearly_means(star: Star) -> DataFrame:
    """Per year and wavelength, compute the pooled mean AOD and a mean that weights days and sites equally."""
    group_cols = ["year", "wavelength_nm"]
    daily_df = (
        _get_site_readings(star)
        .groupBy(*group_cols, "id_site", "obs_date")
        .agg(*_count_and_sum_aggs())
    )
    per_site_df = daily_df.groupBy(*group_cols, "id_site").agg(
        *_merge_partial_aggs(),
        F.avg(F.col("total") / F.col("readings")).alias("site_aod"),
    )
    return per_site_df.groupBy(group_cols).agg(
        F.count("*").alias("sites"),
        _pooled_mean().alias("pooled_aod"),
        F.avg("site_aod").alias("balanced_aod"),
    )


def summarize_spectra_by_particle_type(star: Star) -> DataFrame:
    """Compute the mean and exact 10th, 50th and 90th percentiles of AOD per particle type and wavelength."""
    group_cols = ["particle_type", "wavelength_nm"]
    readings_df = get_spectral_facts(star).withColumn(
        "particle_type", particle_type("angstrom_exponent")
    )
    means_df = readings_df.groupBy(group_cols).agg(
        F.count("*").alias("readings"), F.avg("aod_value").alias("avg_aod")
    )
    quantiles_df = exact_quantiles(
        readings_df, group_cols, "aod_value", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    return means_df.join(quantiles_df.drop("n"), group_cols)


def correlate_aod_with_exponent(star: Star) -> DataFrame:
    """Per continent and sensitivity class, compute the AOD-exponent correlation and mean exponent at heavy AOD."""
    heavy_exponent = F.when(
        F.col("aod_value") > HEAVY_AOD_THRESHOLD, F.col("angstrom_exponent")
    )
    per_site = get_spectral_facts(star).groupBy("id_site", "sensitive_aerosol")
    per_site = per_site.agg(
        *partial_moments("aod_value", "angstrom_exponent"),
        F.count(heavy_exponent).alias("heavy_n"),
        F.sum(heavy_exponent).alias("heavy_total"),
    )
    sites_df = join_site_dim(star, per_site).select("continent", *per_site.columns)
    return pool_moments(sites_df, ["continent", "sensitive_aerosol"]).agg(
        F.sum("n").alias("readings"),
        pooled_correlation().alias("correlation"),
        F.try_divide(F.sum("heavy_total"), F.sum("heavy_n")).alias(
            "heavy_mean_exponent"
        ),
    )


def compute_particle_type_shares(star: Star) -> DataFrame:
    """Compute yearly particle type shares per continent, deduplicating observations across wavelengths."""
    readings_df = join_date_dim(
        star, measured(star).filter(is_finite("angstrom_exponent"))
    )
    observations_df = readings_df.select(
        "id_site", "obs_date", "angstrom_exponent"
    ).distinct()
    per_site_df = observations_df.groupBy(
        "id_site", F.year("obs_date").alias("year")
    ).agg(
        F.count("*").alias("n"),
        *[
            F.count_if(particle_type("angstrom_exponent") == label).alias(label)
            for label in PARTICLE_TYPES
        ],
    )
    previous_year_window = (
        Window.partitionBy("continent").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        join_site_dim(star, per_site_df)
        .groupBy("continent", "year")
        .agg(F.sum("n").alias("observations"), *map(_share_of, PARTICLE_TYPES))
        .withColumn(
            "previous_fine_share", F.max("fine_share").over(previous_year_window)
        )
    )


def rollup_aod_by_geography(
    star: Star, wavelength_nm: float = STANDARD_NM
) -> DataFrame:
    """Roll up AOD to world, continent and country level, per year and across all years (null year).

    Rolling up the years per site first leaves one row per site in every group, so sites are counted
    without a distinct aggregate.
    """
    by_site_period = get_dated_facts_at_wavelength(star, wavelength_nm).groupingSets(
        [["id_site", "year"], ["id_site"]], "id_site", "year"
    )
    sites_df = join_site_dim(
        star,
        by_site_period.agg(*_count_and_sum_aggs(), F.max("aod_value").alias("max_aod")),
    )

    grouping_sets = [["continent", "country", "year"], ["continent", "year"], ["year"]]
    geo_level = F.when(F.grouping("continent") == 1, "world").when(
        F.grouping("country") == 1, "continent"
    )
    rollup_df = sites_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        geo_level.otherwise("country").alias("geo_level"),
        F.sum("readings").alias("readings"),
        F.count("*").alias("sites"),
        _pooled_mean().alias("avg_aod"),
        F.max("max_aod").alias("max_aod"),
    )
    return rollup_df.select("geo_level", *rollup_df.drop("geo_level").columns)


def compute_sky_class_shares(
    star: Star, wavelength_nm: float = STANDARD_NM
) -> DataFrame:
    """Compute the shares of clear, moderate and heavy AOD readings per country and calendar month."""
    aod = F.col("aod_value")
    sky_classes = {
        "clear": aod < CLEAR_AOD_THRESHOLD,
        "moderate": aod.between(CLEAR_AOD_THRESHOLD, HEAVY_AOD_THRESHOLD),
        "heavy": aod > HEAVY_AOD_THRESHOLD,
    }
    count_aggs = [
        F.count_if(condition).alias(label) for label, condition in sky_classes.items()
    ]
    per_site_df = (
        get_dated_facts_at_wavelength(star, wavelength_nm)
        .groupBy("id_site", "month")
        .agg(F.count("*").alias("n"), *count_aggs)
    )
    by_country_month = join_site_dim(star, per_site_df).groupBy("country", "month")
    return by_country_month.agg(
        F.sum("n").alias("readings"), *map(_share_of, sky_classes)
    )


def aggregate_aod_by_water_vapour(
    star: Star, wavelength_nm: float = STANDARD_NM
) -> DataFrame:
    """Compute mean AOD per continent, particle type and 0.5 cm precipitable water bin starting at ``water_from_cm``.

    Hygroscopic particles swell and attenuate more light, so AOD rising with humidity distinguishes haze from dust.
    All finite water values are binned, including negative ones.
    """
    water = F.col("precipitable_water")
    readings_df = get_dated_facts_at_wavelength(star, wavelength_nm).filter(
        is_finite("angstrom_exponent") & is_finite(water)
    )
    group_exprs = {
        "particle_type": particle_type("angstrom_exponent"),
        "water_from_cm": water
        - water % 0.5
        - F.when(water % 0.5 < 0, 0.5).otherwise(0.0),
    }
    per_site_df = (
        readings_df.withColumns(group_exprs)
        .groupBy("id_site", *group_exprs)
        .agg(*_count_and_sum_aggs())
    )
    grouped = join_site_dim(star, per_site_df).groupBy("continent", *group_exprs)
    return grouped.agg(
        F.count("*").alias("sites"),
        F.sum("readings").alias("readings"),
        _pooled_mean().alias("avg_aod"),
    )


def get_top_sites_by_aod(
    star: Star, count: int = 3, wavelength_nm: float = STANDARD_NM
) -> DataFrame:
    """Return the ``count`` sites with the highest mean AOD per continent and year; ties go to the smaller id."""
    group_cols = ["continent", "year"]
    output_cols = ["id_site", "site_name", "readings", "avg_aod"]
    per_site = get_dated_facts_at_wavelength(star, wavelength_nm).groupBy(
        "id_site", "year"
    )
    per_site = per_site.agg(
        F.count("*").alias("readings"), F.avg("aod_value").alias("avg_aod")
    )
    sites_df = join_site_dim(star, per_site).dropna(subset="continent")
    scored_df = materialize(
        sites_df.select(
            *group_cols, *output_cols, (-F.col("avg_aod")).alias("clearness")
        )
    )
    rank_args = (group_cols, "clearness", _TIE_TOLERANCE, ["id_site"], count)
    ranked_df = rank_lowest(filter_rank_candidates(scored_df, *rank_args), *rank_args)
    return ranked_df.dropna(subset="position").select(
        *group_cols, "position", *output_cols
    )


def detect_change_years(
    star: Star, wavelength_nm: float = STANDARD_NM, min_segment_years: int = 2
) -> DataFrame:
    """Find the change point in each continent's yearly mean AOD by a least-squares fit of two constant segments."""
    per_site_df = (
        get_dated_facts_at_wavelength(star, wavelength_nm)
        .groupBy("id_site", "year")
        .agg(*_count_and_sum_aggs())
    )
    sites_df = join_site_dim(star, per_site_df).dropna(subset="continent")
    yearly_df = sites_df.groupBy("continent", "year").agg(_pooled_mean().alias("aod"))

    year_window = Window.partitionBy("continent").orderBy("year")
    before_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    after_window = year_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    years_before = F.count("*").over(before_window)
    years_after = F.count("*").over(after_window)
    squared_error = years_before * F.var_pop("aod").over(
        before_window
    ) + years_after * F.var_pop("aod").over(after_window)
    splits_df = yearly_df.select(
        "continent",
        (years_before + years_after).cast("int").alias("years"),
        F.col("year").alias("change_year"),
        F.avg("aod").over(before_window).alias("mean_before"),
        F.avg("aod").over(after_window).alias("mean_after"),
        F.when(
            F.least(years_before, years_after) >= min_segment_years, squared_error
        ).alias("misfit"),
    )
    return keep_lowest(
        splits_df, ["continent"], "misfit", _TIE_TOLERANCE, ["change_year"]
    ).drop("misfit")


def _get_site_readings(star: Star) -> DataFrame:
    return join_date_dim(
        star,
        join_wavelength_dim(star, measured(star).filter(F.col("id_site").isNotNull())),
    )


def _count_and_sum_aggs() -> list[Column]:
    return [F.count("*").alias("readings"), F.sum("aod_value").alias("total")]


def _merge_partial_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("readings", "total")]


def _pooled_mean() -> Column:
    return F.sum("total") / F.sum("readings")


def _share_of(count: str) -> Column:
    return (F.sum(count) / F.sum("n")).alias(f"{count}_share")

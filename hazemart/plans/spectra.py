"""Per-row spectral calculations. Row-level transformations are narrow, so they run at scan speed without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.labels import particle_type
from hazemart.functions.values import with_pushdown_barrier, usable_or_null
from hazemart.operators.bands import (
    find_bands,
    first_positive_band,
    weighted_sum,
    add_fitted_exponent,
)
from hazemart.plans.observations import STANDARD_NM, filter_named_dated_rows

# Inclusive wavelength range over which the reported Angstrom exponent is defined.
EXPONENT_RANGE_NM = (440, 870)

# The fine fraction is not meaningful when total AOD is below this threshold.
_ZERO_AOD_TOLERANCE = 1e-9


def get_exponent_bands(raw_df: DataFrame) -> dict[str, int]:
    """Return the bands within the wavelength range of the reported Angstrom exponent."""
    min_nm, max_nm = EXPONENT_RANGE_NM
    return {
        band: wavelength
        for band, wavelength in find_bands(raw_df).items()
        if min_nm <= wavelength <= max_nm
    }


def refit_exponents(raw_df: DataFrame) -> DataFrame:
    """Return the fitted and reported Angstrom exponents for each row with at least two bands."""
    fitted_df = add_fitted_exponent(
        raw_df, get_exponent_bands(raw_df), "fitted", "bands"
    ).filter(F.col("bands") >= 2)
    reported_exponent = usable_or_null("angstrom_exponent")
    return fitted_df.select(
        "src_row",
        "bands",
        "fitted",
        reported_exponent.alias("reported"),
        particle_type("fitted").alias("fitted_type"),
        particle_type(reported_exponent).alias("reported_type"),
    )


def interpolate_aod_at_wavelength(raw_df: DataFrame, wavelength_nm: int) -> DataFrame:
    """Interpolate AOD at a wavelength using a power law between each row's nearest positive bands on either side."""
    bands_by_distance = sorted(
        find_bands(raw_df).items(), key=lambda band: abs(band[1] - wavelength_nm)
    )
    band_below = first_positive_band(
        {band: nm for band, nm in bands_by_distance if nm < wavelength_nm}
    )
    band_above = first_positive_band(
        {band: nm for band, nm in bands_by_distance if nm > wavelength_nm}
    )
    bracketed_df = raw_df.withColumn(
        "lower", with_pushdown_barrier(band_below)
    ).withColumn("upper", with_pushdown_barrier(band_above))

    lower, upper = F.col("lower"), F.col("upper")
    weight = F.ln(wavelength_nm / lower.nm) / F.ln(upper.nm / lower.nm)
    interpolated = F.exp((1 - weight) * F.ln(lower.aod) + weight * F.ln(upper.aod))
    # Clamp the result: floating-point error in the log/exp round trip can push it just outside the two values' range.
    clamped = F.greatest(
        F.least(lower.aod, upper.aod),
        F.least(interpolated, F.greatest(lower.aod, upper.aod)),
    )
    return bracketed_df.dropna(subset=["lower", "upper"]).select(
        "src_row",
        lower.nm.alias("lower_nm"),
        upper.nm.alias("upper_nm"),
        clamped.alias(f"aod_{wavelength_nm}"),
    )


def fine_and_coarse(
    raw_df: DataFrame, fine_exponent: float = 2.0, coarse_exponent: float = 0.0
) -> DataFrame:
    """Decompose each row's spectrum into ``fine_aod`` and ``coarse_aod`` at 500 nm.

    Only rows with a site name, a valid date and at least two usable bands are returned. Each component follows a
    power law in wavelength with its own exponent. The two amplitudes are the non-negative least-squares fit to the
    row's band values: the unconstrained solution if it is non-negative, otherwise the better single-component fit.
    """
    if fine_exponent == coarse_exponent:
        raise ValueError("The fine and the coarse part need different exponents")
    bands = find_bands(raw_df)

    def sum_over_bands(exponent: float, power: int) -> Column:
        return weighted_sum(
            {band: (STANDARD_NM / nm) ** exponent for band, nm in bands.items()}, power
        )

    sum_exprs = {
        "bands": sum_over_bands(0, 0),
        "ff": sum_over_bands(2 * fine_exponent, 0),
        "fc": sum_over_bands(fine_exponent + coarse_exponent, 0),
        "cc": sum_over_bands(2 * coarse_exponent, 0),
        "fy": sum_over_bands(fine_exponent, 1),
        "cy": sum_over_bands(coarse_exponent, 1),
    }
    df = filter_named_dated_rows(raw_df)
    for name, expr in sum_exprs.items():
        df = df.withColumn(name, with_pushdown_barrier(expr))
    band_count, ff, fc, cc, fy, cy = map(F.col, sum_exprs)
    fine, coarse = (
        F.try_divide(numerator, ff * cc - fc * fc)
        for numerator in (fy * cc - cy * fc, cy * ff - fy * fc)
    )
    is_feasible = (fine >= 0) & (coarse >= 0)
    fine_fits_better = fy / F.sqrt(ff) > cy / F.sqrt(cc)
    return df.filter(band_count >= 2).select(
        "src_row",
        "site_name",
        "obs_date",
        F.when(is_feasible, fine)
        .when(fine_fits_better & (fy > 0), fy / ff)
        .otherwise(0.0)
        .alias("fine_aod"),
        F.when(is_feasible, coarse)
        .when(~fine_fits_better & (cy > 0), cy / cc)
        .otherwise(0.0)
        .alias("coarse_aod"),
    )


def compute_yearly_fine_fraction(components_df: DataFrame) -> DataFrame:
    """Average the daily means of ``fine_and_coarse`` output per site and year, and add the fine fraction."""
    mean_exprs = [F.avg(name).alias(name) for name in ("fine_aod", "coarse_aod")]
    daily_df = components_df.groupBy("site_name", "obs_date").agg(*mean_exprs)
    by_site_year = daily_df.groupBy("site_name", F.year("obs_date").alias("year"))
    total_aod = F.col("fine_aod") + F.col("coarse_aod")
    fine_fraction = F.when(
        total_aod >= _ZERO_AOD_TOLERANCE, F.col("fine_aod") / total_aod
    )
    return by_site_year.agg(
        F.count("*").cast("int").alias("days"), *mean_exprs
    ).withColumn("fine_fraction", fine_fraction)

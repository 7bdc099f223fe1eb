"""Additional analytical queries over the staged star schema."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import analysis
from hazemart.queries import sql_parts as sql
from hazemart.sources.tables import staged_star

_SITE_FACTS = "facts WHERE id_site IS NOT NULL AND obs_date IS NOT NULL AND wavelength_nm IS NOT NULL"


def site_day_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the facts to one row per site and day, with a column for each of the eight standard wavelengths."""
    return analysis.pivot_site_day_spectra(staged_star(spark, data_dir))


_PIVOT_COLUMNS = ", ".join(
    f"avg(aod_value) FILTER (wavelength_nm = {nm}) AS aod_{nm}nm"
    for nm in (340, 380, 440, 500, 675, 870, 1020, 1640)
)

SITE_DAY_SPECTRUM_SQL = f"""WITH {sql.FACTS_CTE}
SELECT id_site, obs_date, count(DISTINCT wavelength_nm)::INT AS wavelengths, {_PIVOT_COLUMNS}
FROM {_SITE_FACTS} GROUP BY ALL"""


def aod_angstrom_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate AOD with the Angstrom exponent (higher for finer particles) per continent and sensitivity class."""
    return analysis.correlate_aod_with_exponent(staged_star(spark, data_dir))


AOD_ANGSTROM_CORRELATION_SQL = f"""WITH {sql.FACTS_CTE}
SELECT continent, sensitive_aerosol, count(*) AS readings,
    CASE WHEN count(DISTINCT aod_value) > 1 AND count(DISTINCT angstrom_exponent) > 1
        THEN corr(aod_value, angstrom_exponent) END AS correlation,
    avg(angstrom_exponent) FILTER (aod_value > 1) AS heavy_mean_exponent
FROM spectral WHERE has_site GROUP BY ALL"""


def particle_mix_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly shares of fine, mixed and coarse observations per continent."""
    return analysis.compute_particle_type_shares(staged_star(spark, data_dir))


PARTICLE_MIX_BY_CONTINENT_SQL = f"""WITH {sql.FACTS_CTE},
seen AS (
    SELECT DISTINCT continent, year, id_site, obs_date, angstrom_exponent, {sql.particle_type_case("angstrom_exponent")} AS kind
    FROM facts WHERE isfinite(angstrom_exponent) AND has_site AND year IS NOT NULL),
years AS (
    SELECT continent, year, count(*) AS observations, avg((kind = 'fine')::INT) AS fine_share,
        avg((kind = 'mixed')::INT) AS mixed_share, avg((kind = 'coarse')::INT) AS coarse_share
    FROM seen GROUP BY ALL)
SELECT y.*, p.fine_share AS previous_fine_share
FROM years y LEFT JOIN years p ON y.continent IS NOT DISTINCT FROM p.continent AND y.year = p.year + 1"""


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up AOD at 500 nm to country, continent and world level, per year and across all years."""
    return analysis.rollup_aod_by_geography(staged_star(spark, data_dir))


GEOGRAPHY_ROLLUP_SQL = f"""WITH {sql.FACTS_CTE}
SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END AS geo_level,
    continent, country, year, count(*) AS readings, count(DISTINCT id_site) AS sites,
    avg(aod_value) AS avg_aod, max(aod_value) AS max_aod
FROM at_500 GROUP BY ROLLUP (continent, country), ROLLUP (year) HAVING count(*) > 0"""


def sky_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of readings with clear, moderate and heavy aerosol loading per country and calendar month."""
    return analysis.compute_sky_class_shares(staged_star(spark, data_dir))


SKY_CLASS_SHARES_SQL = f"""WITH {sql.FACTS_CTE}
SELECT country, month(obs_date)::INT AS month, count(*) AS readings, avg((aod_value < 0.1)::INT) AS clear_share,
    avg((aod_value BETWEEN 0.1 AND 1)::INT) AS moderate_share, avg((aod_value > 1)::INT) AS heavy_share
FROM at_500 GROUP BY ALL"""


def aod_by_water_vapour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AOD at 500 nm by continent, particle type and precipitable water bin."""
    return analysis.aggregate_aod_by_water_vapour(staged_star(spark, data_dir))


AOD_BY_WATER_VAPOUR_SQL = f"""WITH {sql.FACTS_CTE}
SELECT continent, {sql.particle_type_case("angstrom_exponent")} AS particle_type,
    floor(precipitable_water / 0.5) * 0.5 AS water_from_cm,
    count(DISTINCT id_site) AS sites, count(*) AS readings, avg(aod_value) AS avg_aod
FROM at_500 WHERE isfinite(angstrom_exponent) AND isfinite(precipitable_water)
GROUP BY ALL"""


def haziest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites by mean AOD at 500 nm for each continent and year."""
    return analysis.get_top_sites_by_aod(staged_star(spark, data_dir))


HAZIEST_SITES_SQL = f"""WITH {sql.FACTS_CTE},
means AS (
    SELECT continent, year, id_site, site_name, count(*) AS readings, avg(aod_value) AS avg_aod
    FROM at_500 WHERE continent IS NOT NULL GROUP BY ALL),
tied AS (
    SELECT *, max(avg_aod) OVER (PARTITION BY continent, year ORDER BY avg_aod DESC RANGE 1e-12 PRECEDING) AS level
    FROM means)
SELECT continent, year, row_number() OVER (PARTITION BY continent, year ORDER BY level DESC, id_site)::INT AS position,
    id_site, site_name, readings, avg_aod
FROM tied QUALIFY position <= 3"""


def site_weighted_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean AOD per wavelength with all sites weighted equally, along with the pooled mean."""
    return analysis.compute_balanced_yearly_means(staged_star(spark, data_dir))


SITE_WEIGHTED_YEARLY_MEAN_SQL = f"""WITH {sql.FACTS_CTE},
pooled AS (SELECT year, wavelength_nm, avg(aod_value) AS pooled_aod FROM {_SITE_FACTS} GROUP BY ALL),
days AS (SELECT year, wavelength_nm, id_site, obs_date, avg(aod_value) AS aod FROM {_SITE_FACTS} GROUP BY ALL),
sites AS (SELECT year, wavelength_nm, id_site, avg(aod) AS aod FROM days GROUP BY ALL)
SELECT year, wavelength_nm, count(*) AS sites, pooled_aod, avg(aod) AS balanced_aod
FROM sites JOIN pooled USING (year, wavelength_nm) GROUP BY ALL"""


def spectrum_by_particle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and percentiles of AOD per wavelength and particle type (fine, mixed or coarse)."""
    return analysis.summarize_spectra_by_particle_type(staged_star(spark, data_dir))


SPECTRUM_BY_PARTICLE_TYPE_SQL = f"""WITH {sql.FACTS_CTE}
SELECT {sql.particle_type_case("angstrom_exponent")} AS particle_type, wavelength_nm, count(*) AS readings,
    avg(aod_value) AS avg_aod, quantile_cont(aod_value, 0.1) AS p10, quantile_cont(aod_value, 0.5) AS p50,
    quantile_cont(aod_value, 0.9) AS p90
FROM spectral GROUP BY ALL"""


def continent_change_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the best-fitting change point in each continent's yearly mean AOD."""
    return analysis.detect_change_years(staged_star(spark, data_dir))


CONTINENT_CHANGE_YEAR_SQL = f"""WITH {sql.FACTS_CTE},
means AS (SELECT continent, year, avg(aod_value) AS aod FROM at_500 GROUP BY ALL),
splits AS (
    SELECT continent, s.year AS change_year, list(m.aod) FILTER (m.year < s.year) AS earlier,
        list(m.aod) FILTER (m.year >= s.year) AS later
    FROM means s JOIN means m USING (continent) GROUP BY ALL),
best AS (
    SELECT *, len(earlier) * list_var_pop(earlier) + len(later) * list_var_pop(later) AS misfit
    FROM splits WHERE len(earlier) >= 2 AND len(later) >= 2
    QUALIFY misfit <= min(misfit) OVER (PARTITION BY continent) + 1e-12)
SELECT continent, (len(earlier) + len(later))::INT AS years, change_year,
    list_avg(earlier) AS mean_before, list_avg(later) AS mean_after
FROM best QUALIFY row_number() OVER (PARTITION BY continent ORDER BY change_year) = 1"""

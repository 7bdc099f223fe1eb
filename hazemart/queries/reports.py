"""Standard reports over the staged star schema, and the aggregates for their charts."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import reports
from hazemart.queries import sql_parts as sql
from hazemart.scratch import scratch_path
from hazemart.sources.tables import staged_star

# The site dimension grows with the fact table, so pre-aggregate the facts per site before joining to it.
AOD_BY_COUNTRY_YEAR_AND_BAND = """
WITH per_site AS (
    SELECT id_site, year, spectral_band, count(*) AS n, sum(aod_value) AS total, max(aod_value) AS highest
    FROM fact_aod JOIN dim_date USING (id_date) JOIN dim_wavelength USING (id_wavelength)
    WHERE abs(aod_value) < double('Infinity') AND year IS NOT NULL AND spectral_band IS NOT NULL
    GROUP BY ALL)
SELECT country, year, spectral_band, sum(n) AS readings, sum(total) / sum(n) AS avg_aod, max(highest) AS max_aod
FROM per_site JOIN dim_site USING (id_site)
GROUP BY ALL"""


def yearly_mean_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term trend report: mean AOD per year across all sites and wavelengths, ordered by year."""
    return reports.yearly_means(staged_star(spark, data_dir)).drop("readings")


YEARLY_MEAN_AOD_SQL = f"""WITH {sql.FACTS_CTE}
SELECT year, avg(aod_value) AS avg_aod FROM facts WHERE year IS NOT NULL GROUP BY ALL ORDER BY year"""


def aod_vs_angstrom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter report: every reading that has an Angstrom exponent, with its sensitivity class."""
    return reports.aod_vs_exponent(staged_star(spark, data_dir))


AOD_VS_ANGSTROM_SQL = f"WITH {sql.FACTS_CTE} SELECT aod_value, angstrom_exponent, sensitive_aerosol FROM spectral"


def aod_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional report: every reading with its site's continent."""
    return reports.aod_by_continent(staged_star(spark, data_dir))


AOD_BY_CONTINENT_SQL = (
    f"WITH {sql.FACTS_CTE} SELECT continent, aod_value FROM facts WHERE has_site"
)


def angstrom_by_wavelength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spectral report: every reading's Angstrom exponent, wavelength and sensitivity class."""
    return reports.exponent_by_wavelength(staged_star(spark, data_dir))


ANGSTROM_BY_WAVELENGTH_SQL = f"""WITH {sql.FACTS_CTE}
SELECT wavelength_nm, angstrom_exponent, sensitive_aerosol FROM spectral"""


def warehouse_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four standard reports and return one summary row per point, box or class in their charts."""
    return reports.write_reports(
        staged_star(spark, data_dir), scratch_path(spark, "reports")
    )


WAREHOUSE_REPORT_SUITE_SQL = f"""WITH {sql.FACTS_CTE}
SELECT 'year' AS report, year::DOUBLE AS x, NULL::VARCHAR AS label, count(*) AS readings, avg(aod_value) AS value
    FROM facts WHERE year IS NOT NULL GROUP BY year
UNION ALL SELECT 'continent', NULL, continent, count(*), median(aod_value)
    FROM facts WHERE continent IS NOT NULL GROUP BY continent
UNION ALL SELECT 'scatter', NULL, sensitive_aerosol, count(*), avg(aod_value) FROM spectral GROUP BY sensitive_aerosol
UNION ALL SELECT 'wavelength', wavelength_nm, sensitive_aerosol, count(*), avg(angstrom_exponent)
    FROM spectral GROUP BY wavelength_nm, sensitive_aerosol"""


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, query: str = AOD_BY_COUNTRY_YEAR_AND_BAND
) -> DataFrame:
    """Run a Spark SQL query on the four star schema tables; defaults to AOD by country, year and spectral band."""
    return reports.run_sql(staged_star(spark, data_dir), query)


WAREHOUSE_SQL_QUERY_SQL = f"""WITH {sql.FACTS_CTE}
SELECT country, year, {sql.SPECTRAL_BAND} AS spectral_band, count(*) AS readings, avg(aod_value) AS avg_aod,
    max(aod_value) AS max_aod
FROM facts WHERE has_site AND year IS NOT NULL AND wavelength_nm IS NOT NULL GROUP BY ALL"""


def continent_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AOD quartiles and whiskers per continent for the box plot."""
    return reports.box_statistics(staged_star(spark, data_dir))


_BOX_STATS_CTE = f"""{sql.FACTS_CTE},
boxes AS (
    SELECT continent, count(*) AS readings, quantile_cont(aod_value, 0.25) AS q1, median(aod_value) AS median,
        quantile_cont(aod_value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM facts GROUP BY continent)"""

CONTINENT_BOX_STATISTICS_SQL = f"""WITH {_BOX_STATS_CTE}
SELECT continent, readings, q1, median, q3, least(q1, min(aod_value) FILTER (aod_value >= low)) AS whisker_low,
    greatest(q3, max(aod_value) FILTER (aod_value <= high)) AS whisker_high
FROM facts JOIN boxes USING (continent) GROUP BY continent, readings, q1, median, q3"""


def continent_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers beyond their continent's whiskers, which indicate extreme dust, fire and pollution events."""
    return reports.box_outliers(staged_star(spark, data_dir))


CONTINENT_BOX_OUTLIERS_SQL = f"""WITH {_BOX_STATS_CTE}
SELECT fact_id, continent, aod_value, if(aod_value < low, 'low', 'high') AS side
FROM facts JOIN boxes USING (continent) WHERE aod_value NOT BETWEEN low AND high"""


def approx_continent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and the 99th percentile of AOD per continent in a single pass."""
    return reports.approximate_quantiles(staged_star(spark, data_dir))


def angstrom_mean_sd_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Angstrom exponent per wavelength with a one-standard-deviation band for the line chart."""
    return reports.exponent_spread(
        reports.exponent_by_wavelength(staged_star(spark, data_dir))
    )


ANGSTROM_MEAN_SD_BAND_SQL = f"""WITH {sql.FACTS_CTE}
SELECT wavelength_nm, sensitive_aerosol, count(*) AS readings, avg(angstrom_exponent) AS mean_exponent,
    stddev_samp(angstrom_exponent) AS sd_exponent,
    mean_exponent - sd_exponent AS band_low, mean_exponent + sd_exponent AS band_high
FROM spectral GROUP BY wavelength_nm, sensitive_aerosol"""


def aod_angstrom_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin AOD against Angstrom exponent into a 2D histogram, so the plot scales to any number of readings."""
    return reports.scatter_density(staged_star(spark, data_dir))


AOD_ANGSTROM_DENSITY_SQL = f"""WITH {sql.FACTS_CTE}
SELECT sensitive_aerosol, least(greatest(floor(aod_value * 16), -1000), 1000)::INT AS aod_bin,
    least(greatest(floor(angstrom_exponent * 8), -1000), 1000)::INT AS exponent_bin,
    count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY sensitive_aerosol) AS share
FROM spectral GROUP BY sensitive_aerosol, aod_bin, exponent_bin"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 1,000 fact rows per sensitivity class for the scatter plot."""
    return reports.scatter_sample(staged_star(spark, data_dir))

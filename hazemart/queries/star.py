"""Queries that build the star schema from raw observations and reconcile the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.operators.bands import find_bands
from hazemart.plans import etl, maps, observations
from hazemart.plans.facts import denormalize
from hazemart.plans.star_build import (
    StarBuilder,
    build_date_dimension,
    build_wavelength_dimension,
)
from hazemart.queries import sql_parts as sql
from hazemart.scratch import scratch_path
from hazemart.sources.tables import country_shapes, daily_obs
from hazemart.sources.warehouses import FolderWarehouse

_MEASURE_COLUMNS = sql.map_columns(
    sql.usable, ["precipitable_water", "angstrom_exponent"]
)

_KEYED_READINGS_CTE = f"""{sql.SITES_CTE},
keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY obs_date)::INT AS id_date,
        dense_rank() OVER (ORDER BY wavelength_nm)::INT AS id_wavelength
    FROM readings)"""

_FACTS_BY_NAME = f"""
SELECT row_number() OVER (ORDER BY band_position, src_row, id_site) AS fact_id, id_date, id_wavelength, id_site,
    {sql.RAW_PARTICLE_TYPE} AS particle_type, aod_value, {_MEASURE_COLUMNS}
FROM keyed r JOIN sites s ON r.site_name IS NOT DISTINCT FROM s.site_name"""


def _with_int_site_key(df: DataFrame) -> DataFrame:
    return df.withColumn("id_site", F.col("id_site").cast("int"))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the wide table: replace sentinel values with null, parse dates and classify each row by particle size."""
    return observations.clean_observations(daily_obs(spark, data_dir))


CLEAN_OBSERVATIONS_SQL = f"""WITH {sql.OBS_CTE}
SELECT src_row, nullif(nullif(site_name, '-999'), '-999.0') AS site_name, obs_date,
    {sql.map_columns(sql.usable, sql.OBS_BANDS)}, {_MEASURE_COLUMNS}, {sql.RAW_PARTICLE_TYPE} AS particle_type,
    {sql.map_columns(sql.usable, ["latitude", "longitude", "elevation"])}
FROM obs"""


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the observations to one labelled row per source row and wavelength with a valid measurement."""
    return observations.unpivot_readings(daily_obs(spark, data_dir))


UNPIVOT_READINGS_SQL = f"""WITH {sql.READINGS_CTE}
SELECT src_row, wavelength_nm, site_name, obs_date, {sql.SPECTRAL_BAND} AS spectral_band,
    {sql.SENSITIVITY} AS sensitive_aerosol, aod_value, {_MEASURE_COLUMNS}
FROM cells WHERE {sql.is_usable("aod_value")}"""


def build_dim_wavelength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wavelength dimension with spectral band and aerosol sensitivity labels."""
    raw_df = daily_obs(spark, data_dir)
    return build_wavelength_dimension(
        observations.filter_rows_with_readings(raw_df), find_bands(raw_df)
    )


BUILD_DIM_WAVELENGTH_SQL = f"""WITH {_KEYED_READINGS_CTE}
SELECT DISTINCT id_wavelength, wavelength_nm, {sql.SPECTRAL_BAND} AS spectral_band,
    {sql.SENSITIVITY} AS sensitive_aerosol
FROM keyed"""


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates that have readings."""
    return build_date_dimension(
        observations.filter_rows_with_readings(daily_obs(spark, data_dir))
    )


BUILD_DIM_DATE_SQL = f"""WITH {_KEYED_READINGS_CTE}
SELECT DISTINCT id_date, obs_date, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
    day(obs_date)::INT AS day, dayofyear(obs_date)::INT AS day_of_year
FROM keyed"""


def build_dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension: distinct sites with fixed coordinates, first-seen keys, country and continent."""
    return _with_int_site_key(
        StarBuilder(
            daily_obs(spark, data_dir), country_shapes(spark, data_dir)
        ).dim_site
    )


_SITE_COLUMNS = f"id_site, site_name, lat AS latitude, lon AS longitude, {sql.finite('written_elevation')} AS elevation"

BUILD_DIM_SITE_SQL = f"""WITH {sql.SITES_CTE}, {sql.country_lookup_cte("sites")}
SELECT {_SITE_COLUMNS}, country, continent FROM sites LEFT JOIN places USING (lat, lon)"""


def build_dim_site_without_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension without country boundaries, warning that the country lookup was skipped."""
    return _with_int_site_key(StarBuilder(daily_obs(spark, data_dir)).dim_site)


BUILD_DIM_SITE_WITHOUT_GEOGRAPHY_SQL = f"""WITH {sql.SITES_CTE}
SELECT {_SITE_COLUMNS}, NULL::VARCHAR AS country, NULL::VARCHAR AS continent FROM sites"""


def build_fact_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with consecutive IDs, joining to sites on name only.

    The join fans out when sites share a name: each reading is duplicated for every matching site.
    """
    return _with_int_site_key(StarBuilder(daily_obs(spark, data_dir)).fact_aod)


BUILD_FACT_AOD_SQL = f"WITH {_KEYED_READINGS_CTE} {_FACTS_BY_NAME}"


def build_fact_by_full_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, joining each reading to its site on name, coordinates and elevation."""
    return _with_int_site_key(
        StarBuilder(daily_obs(spark, data_dir), site_match="full").fact_aod
    )


BUILD_FACT_BY_FULL_SITE_SQL = f"""WITH {_KEYED_READINGS_CTE} {_FACTS_BY_NAME}
    AND r.latitude = s.latitude AND r.longitude = s.longitude
    AND {sql.present("elevation")} IS NOT DISTINCT FROM written_elevation"""


def star_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables and return the facts denormalized with every dimension column."""
    star = StarBuilder(
        daily_obs(spark, data_dir), country_shapes(spark, data_dir)
    ).star()
    return _with_int_site_key(denormalize(star))


STAR_TRANSFORM_SQL = f"""SELECT * FROM ({BUILD_FACT_AOD_SQL})
JOIN ({BUILD_DIM_WAVELENGTH_SQL}) USING (id_wavelength)
JOIN ({BUILD_DIM_DATE_SQL}) USING (id_date)
JOIN ({BUILD_DIM_SITE_SQL}) USING (id_site)"""


def etl_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readings that would fail the load and return them with their rejection reasons."""
    return etl.quarantine_rejected_readings(
        StarBuilder(daily_obs(spark, data_dir)), scratch_path(spark, "quarantine")
    )


_VALIDATED_CELLS_CTE = f"""{sql.SITES_CTE},
verdicts AS (
    SELECT c.*, variants, {sql.present("aod_value")} IS NULL AS is_missing,
        CASE WHEN is_missing THEN NULL WHEN obs_date IS NULL THEN 'bad_date' WHEN isinf(aod_value) THEN 'nonfinite_aod'
            WHEN variants IS NULL THEN 'invalid_site' WHEN length(c.site_name) > 150 THEN 'long_name' END AS reason
    FROM cells c LEFT JOIN (SELECT site_name, count(*) AS variants FROM sites GROUP BY ALL) s
        ON c.site_name IS NOT DISTINCT FROM s.site_name)"""

ETL_REJECTED_READINGS_SQL = f"""WITH {_VALIDATED_CELLS_CTE}
SELECT src_row, wavelength_nm, site_name, date_text, reason FROM verdicts WHERE reason IS NOT NULL"""


def etl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and reconcile each band's source cell count against its missing, rejected and loaded counts."""
    raw_df = daily_obs(spark, data_dir)
    load_dir = scratch_path(spark, "load")
    warehouse = FolderWarehouse(spark, f"{load_dir}/warehouse")
    quarantined = etl.load(StarBuilder(raw_df), warehouse, f"{load_dir}/quarantine")
    return etl.reconcile_load(raw_df, etl.LoadResult(warehouse.read(), *quarantined))


ETL_RECONCILIATION_SQL = f"""WITH {_VALIDATED_CELLS_CTE}
SELECT wavelength_nm, count(src_row) AS source_cells, count(*) FILTER (is_missing) AS missing_cells,
    count(reason) AS rejected_cells, count(*) FILTER (NOT is_missing AND reason IS NULL) AS loaded_cells,
    coalesce(sum(variants) FILTER (NOT is_missing AND reason IS NULL), 0)::BIGINT AS fact_rows
FROM (SELECT unnest({list(sql.OBS_WAVELENGTHS_NM)})::DOUBLE AS wavelength_nm) LEFT JOIN verdicts USING (wavelength_nm)
GROUP BY ALL"""


def site_match_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly fact counts and mean AOD when joining to sites on name only versus the full site key."""
    return etl.compare_site_match_modes(daily_obs(spark, data_dir))


SITE_MATCH_EFFECT_SQL = f"""WITH {sql.READINGS_CTE},
dates AS ({BUILD_DIM_DATE_SQL}),
loads AS (
    SELECT 'name' AS site_match, year, aod_value FROM ({BUILD_FACT_AOD_SQL}) JOIN dates USING (id_date)
    UNION ALL SELECT 'full', year, aod_value FROM ({BUILD_FACT_BY_FULL_SITE_SQL}) JOIN dates USING (id_date)
    UNION ALL SELECT NULL, year(obs_date)::INT, aod_value FROM readings)
SELECT year, count(*) FILTER (site_match IS NULL) AS readings,
    count(*) FILTER (site_match = 'name') AS facts_by_name,
    avg(aod_value) FILTER (site_match = 'name') AS avg_aod_by_name,
    count(*) FILTER (site_match = 'full') AS facts_in_full,
    avg(aod_value) FILTER (site_match = 'full') AS avg_aod_in_full
FROM loads GROUP BY year"""


def etl_to_continent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw observations into AOD trends by continent, year, spectral band and particle type."""
    return maps.compute_continent_trend(
        daily_obs(spark, data_dir), country_shapes(spark, data_dir)
    )


ETL_TO_CONTINENT_TREND_SQL = f"""WITH {sql.READINGS_CTE}, {sql.country_lookup_cte("obs WHERE on_globe")}
SELECT continent, year(obs_date)::INT AS year, {sql.SPECTRAL_BAND} AS spectral_band,
    {sql.RAW_PARTICLE_TYPE} AS particle_type,
    count(*) AS readings, count(DISTINCT site_name) AS sites, avg(aod_value) AS avg_aod
FROM readings LEFT JOIN places USING (lat, lon) WHERE on_globe GROUP BY ALL"""

"""Incremental load queries: persist the observations, then apply the change feed to them."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import incremental
from hazemart.plans.history import ObservationHistory
from hazemart.plans.incremental import (
    OBSERVATION_KEY,
    DimensionKeyStore,
    MonthlySummary,
    ObservationStore,
)
from hazemart.plans.observations import STANDARD_BAND
from hazemart.queries import sql_parts as sql
from hazemart.scratch import scratch_path
from hazemart.sources.tables import daily_obs, obs_feed

_OUTPUT_MEASURES = ["aod_500nm", "aod_1240nm", "aod_412nm", "angstrom_exponent"]
_KEY_JOIN_CONDITION = """s.site_name = w.site_name AND s.obs_date = w.obs_date
    AND s.instrument_no IS NOT DISTINCT FROM w.instrument_no"""

_MERGED_CTE = f"""{sql.OBS_CTE}, {sql.FEED_CTE},
stored AS (
    FROM obs WHERE site_name IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY site_name, instrument_no, obs_date)),
merged AS (FROM stored s ANTI JOIN winners w ON {_KEY_JOIN_CONDITION} UNION ALL BY NAME FROM winners WHERE change_kind = 'upsert')
"""


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored observations and return the result."""
    store = ObservationStore(spark, scratch_path(spark, "store"))
    store.initialize(daily_obs(spark, data_dir))
    store.merge(obs_feed(spark, data_dir))
    return store.read().select(
        *OBSERVATION_KEY, "message_id", "quality_level", *_OUTPUT_MEASURES
    )


UPSERT_OBSERVATIONS_SQL = f"""WITH {_MERGED_CTE}
SELECT site_name, instrument_no, obs_date, message_id, quality_level, {sql.map_columns(sql.usable, _OUTPUT_MEASURES)} FROM merged"""


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what merging the feed would insert, update and delete, with old and new AOD at 500 nm."""
    return incremental.build_revision_report(
        daily_obs(spark, data_dir), obs_feed(spark, data_dir)
    )


REVISION_REPORT_SQL = f"""WITH {_MERGED_CTE},
compared AS (
    SELECT w.*, s.src_row IS NOT NULL AS known, {sql.usable("s.aod_500nm")} AS old_aod,
        if(change_kind = 'upsert', {sql.usable("w.aod_500nm")}, NULL) AS new_aod
    FROM winners w LEFT JOIN stored s ON {_KEY_JOIN_CONDITION})
SELECT site_name, instrument_no, obs_date, message_id,
    CASE WHEN change_kind = 'withdraw' THEN if(known, 'withdrawn', 'ignored') WHEN NOT known THEN 'added'
        WHEN old_aod IS DISTINCT FROM new_aod THEN 'changed' ELSE 'same' END AS outcome,
    old_aod, new_aod
FROM compared"""


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored monthly summary, rewriting only the months affected by the feed."""
    required_columns = ["site_name", "instrument_no", "date_text", STANDARD_BAND]
    feed = obs_feed(spark, data_dir).select(
        "message_id", "issued_at", "change_kind", *required_columns
    )
    store = ObservationStore(spark, scratch_path(spark, "store"))
    summary = MonthlySummary(spark, scratch_path(spark, "summary"), store)
    store.initialize(daily_obs(spark, data_dir).select("src_row", *required_columns))
    summary.rebuild()
    store.merge(feed)
    summary.refresh(feed)
    return summary.read()


REFRESH_CHANGED_MONTHS_SQL = f"""WITH {_MERGED_CTE}
SELECT year(obs_date)::INT AS year, month(obs_date)::INT AS month, count(*) AS observations,
    count(DISTINCT site_name) AS sites, avg({sql.usable("aod_500nm")}) AS avg_aod,
    bool_or(last_day(obs_date) IN (SELECT last_day(obs_date) FROM winners)) AS refreshed
FROM merged GROUP BY 1, 2"""


def extend_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add surrogate keys for the feed's new dates, wavelengths and sites without renumbering; return all keys."""
    key_store = DimensionKeyStore(spark, scratch_path(spark, "keys"))
    key_store.extend(daily_obs(spark, data_dir), arrival="src_row")
    key_store.extend(
        incremental.upserts(obs_feed(spark, data_dir)), arrival="message_id"
    )
    return key_store.read()


EXTEND_DIMENSION_KEYS_SQL = f"""WITH {sql.READINGS_CTE}, {sql.FEED_CTE},
loads AS (
    SELECT 1 AS load_no, src_row AS arrival, obs_date, wavelength_nm::INT AS nm, site_name FROM readings
    UNION ALL SELECT 2, message_id, obs_date, wavelength_nm::INT, site_name
    FROM {sql.unpivot_band_columns("upserts", sql.FEED_WAVELENGTHS_NM)} WHERE {sql.is_usable("aod_value")} AND obs_date IS NOT NULL),
members AS (
    SELECT 'date' AS dimension, obs_date::VARCHAR AS member, min([load_no, obs_date - DATE '2000-01-01']) AS first
        FROM loads GROUP BY obs_date
    UNION ALL SELECT 'wavelength', nm::VARCHAR, min([load_no, nm]) FROM loads GROUP BY nm
    UNION ALL SELECT 'site', site_name, min([load_no, arrival]) FROM loads GROUP BY site_name)
SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY first) AS member_id,
    first[1]::INT AS load_no
FROM members WHERE member IS NOT NULL"""


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored version of each observation with its validity interval (SCD Type 2)."""
    history = ObservationHistory(spark, scratch_path(spark, "history"))
    history.rebuild(daily_obs(spark, data_dir), obs_feed(spark, data_dir))
    version_columns = [
        "version_no",
        "message_id",
        "change_kind",
        "known_from",
        "known_to",
    ]
    return history.read().select(*OBSERVATION_KEY, *version_columns, STANDARD_BAND)


OBSERVATION_HISTORY_SQL = f"""WITH {_MERGED_CTE},
changes AS (FROM feed WHERE change_kind IN ('upsert', 'withdraw') AND site_name IS NOT NULL AND obs_date IS NOT NULL),
versions AS (
    SELECT *, 'initial' AS change_kind FROM stored
    UNION ALL BY NAME FROM changes s ANTI JOIN changes w ON {_KEY_JOIN_CONDITION}
        AND w.received_at <= s.received_at AND (w.issued_at, w.message_id) > (s.issued_at, s.message_id))
SELECT site_name, instrument_no, obs_date, (row_number() OVER in_time)::INT AS version_no, message_id, change_kind,
    received_at AS known_from, lead(received_at) OVER in_time AS known_to,
    if(change_kind = 'withdraw', NULL, {sql.usable("aod_500nm")}) AS aod_500nm
FROM versions WINDOW in_time AS (PARTITION BY site_name, instrument_no, obs_date ORDER BY received_at NULLS FIRST)"""

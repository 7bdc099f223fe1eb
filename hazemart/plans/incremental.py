"""Incremental loads that apply the change feed to stored tables instead of doing a full reload.

An observation is keyed by site name, instrument and date. The message with the latest ``issued_at`` wins, with
ties going to the larger ``message_id``, so merges are idempotent and independent of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.concurrency import run_concurrently
from hazemart.functions.dates import parse_date, year_month
from hazemart.functions.geometry import COORDINATE_COLUMNS
from hazemart.functions.values import usable_or_null
from hazemart.operators.bands import (
    nullify_invalid_bands,
    find_bands,
    decode_band_patterns,
)
from hazemart.operators.cleaning import add_missing_columns
from hazemart.operators.numbering import add_row_numbers
from hazemart.operators.ranking import top_n_per_group
from hazemart.plans.observations import (
    OPTIONAL_COLUMNS,
    STANDARD_BAND,
    extract_dimension_members,
    filter_named_dated_rows,
    clean_numeric_columns,
)
from hazemart.sources.releases import PartitionedTable, monthly_table

OBSERVATION_KEY = ("site_name", "instrument_no", "obs_date")
UPSERT, WITHDRAW = "upsert", "withdraw"


def is_valid_change_kind() -> Column:
    """Return true for an upsert or a withdrawal, and false (never null) otherwise."""
    return F.col("change_kind").isin(UPSERT, WITHDRAW).eqNullSafe(True)


def upserts(feed: DataFrame) -> DataFrame:
    """Return the messages that insert or update an observation."""
    return feed.filter(F.col("change_kind") == UPSERT)


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Keep messages with a site name, a valid date and a known change kind, and add a ``withdrawn`` flag."""
    return filter_named_dated_rows(feed.filter(is_valid_change_kind())).withColumn(
        "withdrawn", F.col("change_kind") == WITHDRAW
    )


def get_initial_snapshot(raw: DataFrame) -> DataFrame:
    """Return the last raw row for each observation key. The ``instrument_no`` column is optional."""
    valid_rows = filter_named_dated_rows(
        nullify_invalid_bands(add_missing_columns(raw, ["instrument_no"], "bigint"))
    )
    return top_n_per_group(valid_rows, OBSERVATION_KEY, [F.desc("src_row")]).select(
        get_stored_columns(raw)
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each observation. Any feed message supersedes an initial snapshot row."""
    return top_n_per_group(
        versions, OBSERVATION_KEY, [F.desc("issued_at"), F.desc("message_id")]
    )


def build_revision_report(
    raw: DataFrame, feed: DataFrame, band: str = STANDARD_BAND
) -> DataFrame:
    """Classify each key's latest message as ``added``, ``same``, ``changed``, ``withdrawn`` or ``ignored``."""
    withdrawn = F.col("withdrawn")
    latest_changes = latest_versions(filter_valid_changes(feed)).withColumn(
        "new_aod", F.when(~withdrawn, usable_or_null(band))
    )
    stored = (
        filter_named_dated_rows(raw)
        .groupBy([F.col(name).alias(f"stored_{name}") for name in OBSERVATION_KEY])
        .agg(F.max_by(usable_or_null(band), "src_row").alias("old_aod"))
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in OBSERVATION_KEY
    ]
    outcome = (
        F.when(
            F.col("stored_site_name").isNull(),
            F.when(withdrawn, "ignored").otherwise("added"),
        )
        .when(withdrawn, "withdrawn")
        .when(F.col("old_aod").eqNullSafe(F.col("new_aod")), "same")
        .otherwise("changed")
    )
    joined = latest_changes.join(stored, join_condition, "left")
    return joined.select(
        *OBSERVATION_KEY, "message_id", outcome.alias("outcome"), "old_aod", "new_aod"
    )


class ObservationStore:
    """The current version of every observation, partitioned by month, with a quarantine table for rejected rows.

    A withdrawn observation is kept as a tombstone so that an older, late-arriving message cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = monthly_table(spark, f"{folder}/observations")
        self._quarantine = PartitionedTable(spark, f"{folder}/quarantine", "from_feed")

    def initialize(self, raw: DataFrame) -> None:
        """Overwrite the store with the result of ``get_initial_snapshot`` and reset the quarantine table."""
        feed_defaults = {
            "message_id": F.lit(None).cast("bigint"),
            "withdrawn": F.lit(False),
        }
        run_concurrently(
            raw.sparkSession,
            lambda: self._table.overwrite(
                get_initial_snapshot(raw).withColumns(feed_defaults)
            ),
            lambda: self._quarantine.overwrite(
                _build_quarantine_rows(raw, "src_row", from_feed=0)
            ),
        )

    def merge(self, feed: DataFrame) -> None:
        """Merge the feed, rewriting only the affected month partitions. New bands are added as new columns."""
        changes = filter_valid_changes(nullify_invalid_bands(feed))
        changes = changes.select(
            *get_stored_columns(feed), "message_id", "issued_at", "withdrawn"
        )
        rejected = _build_quarantine_rows(
            feed,
            "message_id",
            1,
            F.when(~is_valid_change_kind(), "unknown_change_kind"),
        )
        run_concurrently(
            feed.sparkSession,
            lambda: self._table.merge(changes, OBSERVATION_KEY, latest_versions),
            lambda: self._quarantine.merge(
                rejected, ["row_id"], lambda df: df.distinct()
            ),
        )

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read current observations, optionally for given months. ``message_id`` is null for snapshot rows."""
        return self._table.read(months).filter(~F.col("withdrawn")).drop("withdrawn")

    def quarantined(self) -> DataFrame:
        """Read the rejected rows. ``row_id`` is a ``message_id`` if ``from_feed`` is 1, otherwise a ``src_row``."""
        return self._quarantine.read()


class MonthlySummary:
    """A materialized aggregate of an ``ObservationStore``, with one row per month."""

    def __init__(self, spark: SparkSession, folder: str, store: ObservationStore):
        self._table = monthly_table(spark, folder, small=True)
        self._store = store

    def rebuild(self) -> None:
        """Recompute the summary from the entire store."""
        self._table.overwrite(_summarize_by_month(self._store.read(), refreshed=False))

    def refresh(self, feed: DataFrame) -> None:
        """Recompute the months affected by ``feed`` and drop any that are now empty. Call after merging ``feed``."""
        months = self._table.partitions_of(
            filter_valid_changes(feed).select(
                year_month("obs_date").alias("year_month")
            )
        )
        self._table.replace(
            months, _summarize_by_month(self._store.read(months), refreshed=True)
        )

    def read(self) -> DataFrame:
        """Read the summary. ``refreshed`` marks months that a feed has affected since the last rebuild."""
        return self._table.read().drop("year_month")


class DimensionKeyStore:
    """Append-only store of surrogate keys for dates, wavelengths and site names. Existing keys never change."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartitionedTable(spark, folder, "load_no")

    def extend(self, df: DataFrame, arrival: str) -> None:
        """Assign surrogate keys to the new dimension members that have a reading in ``df``.

        New dates and wavelengths are numbered in ascending order, and new sites by their minimum ``arrival`` value.
        """
        members = _members(df, arrival)
        if not self._table.exists():
            self._table.overwrite(_assign_surrogate_keys(members, F.lit(0), load_no=1))
            return
        stored = self._table.read()
        max_exprs = [F.max(name).alias(name) for name in ("member_id", "load_no")]
        high_water_marks = stored.groupBy("dimension").agg(*max_exprs).collect()
        id_offset = F.coalesce(
            *[
                F.when(F.col("dimension") == row.dimension, row.member_id)
                for row in high_water_marks
            ],
            F.lit(0),
        )
        load_no = max((row.load_no for row in high_water_marks), default=1) + 1
        new_members = members.join(stored, ["dimension", "member"], "anti")
        self._table.replace(
            [load_no], _assign_surrogate_keys(new_members, id_offset, load_no)
        )

    def read(self) -> DataFrame:
        """Read every ``member`` of each ``dimension``, with its surrogate key and the load that inserted it."""
        return self._table.read()


def get_stored_columns(df: DataFrame) -> list[Column | str]:
    """Return the columns to persist for dated rows or messages: the key, the month and any available measures."""
    numeric_cols = [
        name for name in (*COORDINATE_COLUMNS, *OPTIONAL_COLUMNS) if name in df.columns
    ]
    string_cols = [name for name in ("quality_level",) if name in df.columns]
    month = year_month("obs_date").alias("year_month")
    return [
        *OBSERVATION_KEY,
        month,
        *string_cols,
        *find_bands(df),
        *clean_numeric_columns(*numeric_cols),
    ]


def _build_quarantine_rows(
    df: DataFrame, id_col: str, from_feed: int, *priority_reasons: Column
) -> DataFrame:
    invalid_key_reason = F.when(F.col("site_name").isNull(), "no_site_name").when(
        parse_date("date_text").isNull(), "bad_date"
    )
    return df.select(
        F.lit(from_feed).alias("from_feed"),
        F.col(id_col).alias("row_id"),
        "site_name",
        "date_text",
        F.coalesce(*priority_reasons, invalid_key_reason).alias("reason"),
    ).dropna(subset="reason")


def _summarize_by_month(observations: DataFrame, refreshed: bool) -> DataFrame:
    month_cols = [
        "year_month",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
    ]
    by_month = add_missing_columns(observations, [STANDARD_BAND], "double").groupBy(
        month_cols
    )
    return by_month.agg(
        F.count("*").alias("observations"),
        F.count_distinct("site_name").alias("sites"),
        F.avg(STANDARD_BAND).alias("avg_aod"),
        F.lit(refreshed).alias("refreshed"),
    )


def _members(df: DataFrame, arrival: str) -> DataFrame:
    """Return the dates, wavelengths and site names that have a reading, with ``rank`` as the numbering sort key."""
    extracted = extract_dimension_members(df, ["site_name"], arrival)
    sites = extracted.groupBy("site_name").agg(F.min(arrival).alias("arrival"))
    wavelengths = decode_band_patterns(extracted, find_bands(df)).selectExpr(
        "bigint(wavelength_nm) AS nm"
    )
    members = (
        sites.selectExpr("'site'", "site_name", "arrival")
        .union(
            extracted.selectExpr("'date'", "string(obs_date)", "unix_date(obs_date)")
        )
        .union(wavelengths.selectExpr("'wavelength'", "string(nm)", "nm"))
    )
    return members.toDF("dimension", "member", "rank").dropna(subset="member")


def _assign_surrogate_keys(
    members: DataFrame, id_offset: Column, load_no: int
) -> DataFrame:
    numbered = add_row_numbers(members, ["rank"], "member_id", within=["dimension"])
    member_id = (F.col("member_id") + id_offset).alias("member_id")
    return numbered.select(
        "dimension", "member", member_id, F.lit(load_no).alias("load_no")
    )

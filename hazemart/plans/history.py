"""Observation version history with validity periods (SCD Type 2), so that past reports can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemart.operators.bands import nullify_invalid_bands
from hazemart.plans.incremental import (
    OBSERVATION_KEY,
    get_initial_snapshot,
    get_stored_columns,
    filter_valid_changes,
)
from hazemart.scratch import materialize, scratch_scope
from hazemart.sources.releases import monthly_table

# Row-level windows are partitioned by observation and arrival day. Daily aggregates carry running totals across days.
_OBSERVATION_DAY_KEY = ["observation", "arrival_day"]


class ObservationHistory:
    """A stored table of observation versions, each valid over [``known_from``, ``known_to``). Null is unbounded."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = monthly_table(spark, folder)

    def rebuild(self, raw_df: DataFrame, change_feed: DataFrame) -> None:
        """Store the raw table's rows as ``initial`` versions, followed by each message that was ever current.

        A message is current while it is the most recently issued of those received, so one that is already stale
        on arrival is dropped. A withdrawal is stored as a tombstone version with null measures.
        """
        with scratch_scope(raw_df.sparkSession):
            initial = _with_observation_day_key(
                get_initial_snapshot(raw_df).withColumn(
                    "known_from", F.lit(None).cast("timestamp_ntz")
                )
            )
            initial = initial.withColumns(
                {"change_kind": F.lit("initial"), "withdrawn": F.lit(False)}
            )
            versions = materialize(
                initial.unionByName(
                    _drop_stale_messages(change_feed), allowMissingColumns=True
                )
            )
            self._table.overwrite(
                _with_validity_periods(versions).drop(*_OBSERVATION_DAY_KEY)
            )

    def read(self) -> DataFrame:
        """Return all versions, numbered from 1 per observation."""
        return self._table.read().drop("withdrawn", "year_month")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the observations as known at a UTC timestamp, including messages received at exactly that time."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_outside_period = (
            (F.col("known_from") > as_of_ts) | (F.col("known_to") <= as_of_ts)
        ).eqNullSafe(True)
        return (
            self._table.read()
            .filter(~is_outside_period & ~F.col("withdrawn"))
            .drop("withdrawn", "year_month")
        )


def _with_observation_day_key(df: DataFrame) -> DataFrame:
    arrival_day = F.coalesce(
        F.unix_date(F.col("known_from").cast("date")), F.lit(-(2**31))
    )
    return df.withColumns(
        {"observation": F.struct(*OBSERVATION_KEY), "arrival_day": arrival_day}
    )


def _drop_stale_messages(change_feed: DataFrame) -> DataFrame:
    metadata_cols = ["message_id", "change_kind", "withdrawn", "issued_at"]
    changes = filter_valid_changes(nullify_invalid_bands(change_feed))
    changes = changes.select(
        *get_stored_columns(change_feed),
        *metadata_cols,
        F.col("received_at").alias("known_from"),
    )
    measure_cols = changes.drop(
        *OBSERVATION_KEY, "year_month", *metadata_cols, "known_from"
    ).columns
    changes = changes.withColumns(
        {name: F.when(~F.col("withdrawn"), F.col(name)) for name in measure_cols}
    )
    messages = materialize(_with_observation_day_key(changes.distinct()))

    sequence_key = F.struct("issued_at", "message_id")
    prior_days_window = (
        Window.partitionBy("observation")
        .orderBy("arrival_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = messages.groupBy(_OBSERVATION_DAY_KEY).agg(
        F.max(F.max(sequence_key)).over(prior_days_window).alias("best_before")
    )
    running_max = F.greatest(
        "best_before",
        F.max(sequence_key).over(
            Window.partitionBy(_OBSERVATION_DAY_KEY).orderBy("known_from")
        ),
    )
    return (
        messages.join(prior_max_df, _OBSERVATION_DAY_KEY)
        .withColumn("leads", sequence_key == running_max)
        .filter("leads")
        .select(messages.columns)
    )


def _with_validity_periods(versions: DataFrame) -> DataFrame:
    daily_window = Window.partitionBy("observation").orderBy("arrival_day")
    daily_stats = versions.groupBy(_OBSERVATION_DAY_KEY).agg(
        (F.sum(F.count("*")).over(daily_window) - F.count("*")).alias(
            "versions_before"
        ),
        F.lead(F.min("known_from")).over(daily_window).alias("next_from"),
    )
    intraday_window = Window.partitionBy(_OBSERVATION_DAY_KEY).orderBy("known_from")
    return versions.join(daily_stats, _OBSERVATION_DAY_KEY).select(
        *versions.columns,
        (F.col("versions_before") + F.row_number().over(intraday_window))
        .cast("int")
        .alias("version_no"),
        F.coalesce(F.lead("known_from").over(intraday_window), "next_from").alias(
            "known_to"
        ),
    )

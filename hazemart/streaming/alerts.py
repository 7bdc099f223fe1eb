"""Streaming jobs that detect outlier readings and episodes of heavy particle load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.dates import year_month
from hazemart.functions.labels import HEAVY_AOD_THRESHOLD
from hazemart.functions.values import is_valid_measurement
from hazemart.operators.joins import lookup_join
from hazemart.operators.quantiles import (
    FENCE_TOLERANCE,
    QUARTILES,
    tukey_fences,
    exact_quantiles,
)
from hazemart.operators.runs import label_consecutive_runs
from hazemart.plans.events import MIN_HISTORY_DAYS
from hazemart.plans.incremental import upserts
from hazemart.plans.observations import STANDARD_BAND
from hazemart.plans.series import filter_heavy_load_rows
from hazemart.scratch import materialize
from hazemart.sources.releases import monthly_table
from hazemart.streaming.job import FeedJob


class ExtremeAlerts(FeedJob):
    """Appends an alert for each message whose AOD exceeds the upper Tukey fence of its site's ``history``.

    Sites with insufficient history fall back to ``HEAVY_AOD_THRESHOLD``.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        valid_history = history.filter(
            is_valid_measurement(STANDARD_BAND) & F.col("site_name").isNotNull()
        )
        quantiles = {name: QUARTILES[name] for name in ("q1", "q3")}
        site_stats = exact_quantiles(
            valid_history, ["site_name"], STANDARD_BAND, quantiles
        ).filter(F.col("n") >= MIN_HISTORY_DAYS)
        self._fences = materialize(
            site_stats.select("site_name", tukey_fences()[1].alias("fence"))
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        readings = (
            upserts(messages)
            .filter(is_valid_measurement(STANDARD_BAND))
            .select("message_id", "site_name", STANDARD_BAND)
        )
        with_thresholds = lookup_join(
            readings, self._fences, ["site_name"], "left"
        ).select(
            *readings.columns,
            F.coalesce("fence", F.lit(HEAVY_AOD_THRESHOLD)).alias("threshold"),
            F.when(F.col("fence").isNull(), "default").otherwise("site").alias("basis"),
        )
        self.append(
            "alerts",
            with_thresholds.filter(
                F.col(STANDARD_BAND) - F.col("threshold") > FENCE_TOLERANCE
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the alerts, each with its ``threshold`` and its ``basis`` (site-specific or default)."""
        return self.read_appended("alerts")


class HeavyEpisodes(FeedJob):
    """Tracks each site's runs of consecutive heavy-load days. Arbitrarily late data can extend a run or merge two.

    Stored runs are split at month boundaries so that a message affects only its own partition, and are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = monthly_table(spark, f"{folder}/episodes")

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        group_keys = [
            "site_name",
            year_month("obs_date").alias("year_month"),
            F.col("obs_date").alias("start_date"),
        ]
        heavy_readings = filter_heavy_load_rows(upserts(messages))
        daily_spans = heavy_readings.groupBy(group_keys).agg(
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("messages"),
            F.max(STANDARD_BAND).alias("peak_aod"),
        )
        self._table.merge(
            daily_spans,
            ["site_name"],
            lambda spans: _merge_spans(spans, "site_name", "year_month"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return all episodes to date, including ongoing ones."""
        return _merge_spans(self._table.read(), "site_name")


def _merge_spans(spans: DataFrame, *group_keys: str) -> DataFrame:
    runs = label_consecutive_runs(spans, group_keys, "start_date", "end_date").groupBy(
        *group_keys, "run_no"
    )
    episodes = runs.agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("messages").alias("messages"),
        F.max("peak_aod").alias("peak_aod"),
    )
    return episodes.drop("run_no")

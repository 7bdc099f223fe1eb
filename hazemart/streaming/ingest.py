"""Streaming jobs that ingest the change feed into observation-level tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.dates import parse_date, year_month
from hazemart.functions.labels import spectral_band
from hazemart.functions.values import is_valid_measurement
from hazemart.operators.bands import unpivot_bands
from hazemart.plans.incremental import (
    OBSERVATION_KEY,
    is_valid_change_kind,
    upserts,
    filter_valid_changes,
)
from hazemart.plans.observations import (
    STANDARD_BAND,
    filter_dated_rows,
    raw_particle_type,
    clean_numeric_columns,
)
from hazemart.sources.releases import monthly_table
from hazemart.streaming.job import FeedJob


class ReadingIngest(FeedJob):
    """Appends the valid readings of every upsert, regardless of lateness, and quarantines malformed messages."""

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        id_columns = ["message_id", "site_name", "obs_date", raw_particle_type()]
        unpivoted = unpivot_bands(
            filter_dated_rows(upserts(messages)), id_columns
        ).filter(is_valid_measurement("aod_value"))
        readings = unpivoted.select(
            "message_id",
            "wavelength_nm",
            "site_name",
            "obs_date",
            spectral_band("wavelength_nm").alias("spectral_band"),
            "particle_type",
            "aod_value",
        )
        reason = F.when(~is_valid_change_kind(), "unknown_change_kind").when(
            parse_date("date_text").isNull(), "bad_date"
        )
        record = F.to_json(F.struct("*")).alias("record")
        malformed = messages.select(
            "message_id", reason.alias("reason"), record
        ).dropna(subset="reason")
        self.append("readings", readings, batch_id)
        self.append("quarantine", malformed, batch_id)

    def read(self) -> DataFrame:
        """Return one row per message and wavelength. The table is append-only, so updates never replace rows."""
        return self.read_appended("readings")

    def quarantined(self) -> DataFrame:
        """Return the messages with an invalid date or unknown change kind, with their ``reason`` and full ``record``."""
        return self.read_appended("quarantine")


class LatestVersions(FeedJob):
    """Maintains each observation's latest message and version count, rewriting only the affected month partitions.

    Deletes are stored as tombstones so that an older, late-arriving upsert cannot restore the observation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = monthly_table(spark, f"{folder}/versions")

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        version = F.struct(
            "issued_at",
            "message_id",
            "withdrawn",
            "quality_level",
            *clean_numeric_columns(STANDARD_BAND),
        )
        columns = {
            "year_month": year_month("obs_date"),
            "latest": version,
            "versions": F.lit(1),
        }

        def merge_versions(df: DataFrame) -> DataFrame:
            grouped = df.groupBy(*OBSERVATION_KEY, "year_month")
            return grouped.agg(
                F.max("latest").alias("latest"), F.sum("versions").alias("versions")
            )

        changes = (
            filter_valid_changes(messages)
            .withColumns(columns)
            .select(*OBSERVATION_KEY, *columns)
        )
        self._table.merge(changes, OBSERVATION_KEY, merge_versions, batch_id)

    def read(self) -> DataFrame:
        """Return the observations whose latest message is an upsert."""
        output_columns = [
            f"latest.{name}" for name in ("message_id", "quality_level", STANDARD_BAND)
        ]
        return (
            self._table.read()
            .filter(~F.col("latest.withdrawn"))
            .select(*OBSERVATION_KEY, *output_columns, "versions")
        )

"""Read the change feed from Parquet files in a landing directory and deduplicate its messages."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.files import Location
from hazemart.operators.bands import parse_band_wavelengths
from hazemart.plans.observations import STANDARD_BAND

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def feed_schema(bands: Sequence[str] = (STANDARD_BAND,)) -> str:
    """Return the DDL schema of a message with the given band columns. Redelivered messages are exact duplicate rows."""
    band_fields = "".join(f"{band} double, " for band in bands)
    return (
        "message_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, change_kind string, "
        f"site_name string, instrument_no bigint, date_text string, {band_fields}precipitable_water double, "
        "angstrom_exponent double, quality_level string, latitude double, longitude double, elevation double"
    )


def stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of every file in ``input_dir``, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        .load(input_dir)
        .select("path")
    )


def read_messages(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the messages in ``paths`` using the feed schema, extended with every band column found in the files."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    columns = (
        spark.read.option("mergeSchema", True).parquet(*escaped_paths).columns
        if paths
        else []
    )
    return spark.read.schema(
        feed_schema(list(parse_band_wavelengths([*columns, STANDARD_BAND])))
    ).parquet(*escaped_paths)


class SeenMessageStore:
    """Deduplication state: the IDs of all processed messages, partitioned by the day they were first received.

    Duplicates share a ``received_at``, so a batch reads only its own day partitions and keeps no state in memory.
    Deduplication is exact however late a message or duplicate arrives. A null ``received_at`` maps to day 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct messages that no earlier batch processed. A replayed batch gets the same result."""
        days = self._days_of(messages) if batch_id else []
        partition_paths = [f"{self._folder}/day={day}" for day in days]
        existing_paths = [
            path for path in partition_paths if Location(self._spark, path).exists()
        ]
        seen_ids = self._spark.read.schema(
            "message_id bigint, batch_id bigint"
        ).parquet(*existing_paths)
        return messages.distinct().join(
            seen_ids.filter(F.col("batch_id") < batch_id), "message_id", "anti"
        )

    def record(self, messages: DataFrame, batch_id: int) -> None:
        """Mark the messages as processed by this batch. Recording them again is harmless."""
        entries = messages.select(
            "message_id",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            _arrival_day(),
        )
        entries.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(self._folder)

    @staticmethod
    def _days_of(messages: DataFrame) -> list[int]:
        return messages.agg(F.collect_set(_arrival_day())).first()[0]


def _arrival_day() -> Column:
    return F.zeroifnull(F.unix_date(F.col("received_at").cast("date"))).alias("day")

"""Helpers for building synthetic feed messages in tests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators.bands import parse_band_wavelengths
from hazemart.streaming.feed import feed_schema

MONDAY = datetime(2024, 1, 1)


def make_message(
    message_id: int, issued_hour: float = 0, delay_hours: float = 1, **overrides
) -> dict:
    """Build a message issued `issued_hour` hours after MONDAY, by default a 500 nm AOD upsert of 0.5 for one site and day."""
    issued_at = MONDAY + timedelta(hours=issued_hour)
    return {
        "message_id": message_id,
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(hours=delay_hours),
        "change_kind": "upsert",
        "site_name": "Inland",
        "date_text": "31:12:2023",
        "aod_500nm": 0.5,
        "latitude": 2.0,
        "longitude": 2.0,
        **overrides,
    }


def make_feed_df(spark: SparkSession, *messages: dict) -> DataFrame:
    """Build a single-partition DataFrame (one output file) whose schema includes only the bands in the messages."""
    bands = parse_band_wavelengths(name for message in messages for name in message)
    return spark.createDataFrame(list(messages), feed_schema(list(bands))).repartition(
        1
    )

"""Incremental aggregations of the change feed, by site and week and by country and month."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.dates import year_month
from hazemart.functions.geometry import COORDINATE_COLUMNS
from hazemart.functions.labels import HEAVY_AOD_THRESHOLD
from hazemart.functions.values import is_valid_measurement, usable_or_null
from hazemart.operators.cleaning import filter_valid_positions
from hazemart.plans.countries import CountryLocator
from hazemart.plans.incremental import upserts
from hazemart.plans.observations import STANDARD_BAND, filter_dated_rows
from hazemart.scratch import materialize
from hazemart.sources.releases import monthly_table
from hazemart.streaming.job import FeedJob

LATE_AFTER_HOURS = 24


class WeeklySiteMeans(FeedJob):
    """Aggregates AOD by site and week of issue, starting Monday. Late messages get a separate count and side table.

    Lateness is derived from a message's ``issued_at`` and ``received_at`` rather than from a watermark, so the
    result does not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = monthly_table(spark, f"{folder}/weeks")

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > F.col("issued_at") + F.make_dt_interval(
            hours=F.lit(LATE_AFTER_HOURS)
        )
        site_upserts = upserts(messages).dropna(subset="site_name")
        self.append("late_messages", site_upserts.filter(is_late), batch_id)

        issue_date = F.col("issued_at").cast("date")
        aod = F.when(~is_late, usable_or_null(STANDARD_BAND))
        week_start = F.date_sub(issue_date, F.weekday(issue_date))
        count_flags = {"on_time": ~is_late, "late": is_late, "values": aod.isNotNull()}
        measures = {name: flag.cast("int") for name, flag in count_flags.items()} | {
            "total": aod
        }
        week_columns = {"year_month": year_month(week_start), "week_start": week_start}

        def aggregate_by_week(df: DataFrame) -> DataFrame:
            return df.groupBy("site_name", *week_columns).agg(
                *_sum_columns(measures), F.max("max_aod").alias("max_aod")
            )

        changes = aggregate_by_week(
            site_upserts.withColumns(week_columns | measures | {"max_aod": aod})
        )
        self._table.merge(
            changes, ["site_name", "week_start"], aggregate_by_week, batch_id
        )

    def read(self) -> DataFrame:
        """Return on-time and late counts per site and week, with the mean and maximum AOD of the on-time messages."""
        avg_aod = F.try_divide("total", "values").alias("avg_aod")
        return self._table.read().select(
            "site_name", "week_start", "on_time", "late", avg_aod, "max_aod"
        )

    def late_messages(self) -> DataFrame:
        """Return the side table of late messages."""
        return self.read_appended("late_messages", mergeSchema=True)


class CountryTotals(FeedJob):
    """Aggregates reading counts, heavy-load counts and mean AOD by country (null at sea) and observation month."""

    def __init__(self, spark: SparkSession, folder: str, shapes: DataFrame):
        super().__init__(spark, folder)
        self._table = monthly_table(spark, f"{folder}/months", small=True)
        self._countries = CountryLocator(shapes)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Reverse geocode the batch's readings to countries and merge them into the stored totals."""
        aod = F.col(STANDARD_BAND)
        readings = filter_dated_rows(
            filter_valid_positions(upserts(messages).filter(is_valid_measurement(aod)))
        )
        measures = {
            "readings": F.lit(1),
            "heavy": (aod > HEAVY_AOD_THRESHOLD).cast("int"),
            "total": aod,
        }
        month_columns = {
            "year_month": year_month("obs_date"),
            "year": F.year("obs_date"),
            "month": F.month("obs_date"),
        }

        def aggregate_by_month(df: DataFrame) -> DataFrame:
            return df.groupBy("country", *month_columns).agg(*_sum_columns(measures))

        geocoded = self._countries.locate(
            readings.select("obs_date", *COORDINATE_COLUMNS, aod)
        )
        self._table.merge(
            materialize(
                aggregate_by_month(geocoded.withColumns(measures | month_columns))
            ),
            ["country"],
            aggregate_by_month,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current totals per country and month."""
        return (
            self._table.read()
            .withColumn("avg_aod", F.col("total") / F.col("readings"))
            .drop("total", "year_month")
        )


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]

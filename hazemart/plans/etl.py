"""End-to-end ETL from the wide CSV file to the warehouse, and post-load reconciliation."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.geometry import (
    COORDINATE_COLUMNS,
    is_valid_position,
    fix_swapped_coordinates,
)
from hazemart.functions.values import (
    is_valid_measurement,
    missing_text_to_null,
    missing_to_null,
)
from hazemart.operators.bands import find_bands, unpivot_bands
from hazemart.operators.joins import lookup_join
from hazemart.plans.deliveries import CsvBatch
from hazemart.plans.loading import store
from hazemart.plans.observations import filter_dated_rows
from hazemart.plans.star_build import StarBuilder, source_columns
from hazemart.schema import Star
from hazemart.scratch import materialize, scratch_scope
from hazemart.sources.boundaries import read_shapes
from hazemart.sources.csv_files import read_delivery_lines, read_export
from hazemart.sources.releases import publish_table
from hazemart.sources.warehouses import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlSettings:
    """Input and output settings for an ETL run.

    ``source`` is a CSV file, or a directory of files whose schemas may differ. The network is inferred from each
    header unless ``network`` is given. A ``verbatim`` source is a lossless export (see ``read_export``).
    See ``StarBuilder`` for ``site_match``.
    """

    source: str
    target: Warehouse
    quarantine_dir: str
    boundaries: str | None = None
    network: str | None = None
    verbatim: bool = False
    site_match: str = "name"


class LoadResult(NamedTuple):
    """The output tables of a load, read back from storage. An export has no malformed lines or refused files."""

    star: Star
    rejected: DataFrame
    malformed_lines: DataFrame | None = None
    refused_files: DataFrame | None = None


def run_etl(settings: EtlSettings) -> LoadResult:
    """Read the CSV, build and validate the star schema, and overwrite the warehouse and the quarantine.

    Lines with too many fields or broken quoting, and files missing a required column, produce no facts or sites.
    They are quarantined alongside the rejected readings. If no file can be loaded, nothing is overwritten.
    """
    spark = settings.target.spark
    with scratch_scope(spark):
        raw_df, error_tables = _extract(settings)
        log.info("Read %d rows from %s", raw_df.count(), settings.source)
        cleaned_df = raw_df.withColumn("site_name", missing_text_to_null("site_name"))
        shapes = (
            read_shapes(spark, settings.boundaries) if settings.boundaries else None
        )
        builder = StarBuilder(cleaned_df, shapes, settings.site_match)
        quarantined = load(
            builder, settings.target, settings.quarantine_dir, **error_tables
        )
    return LoadResult(settings.target.read(), *quarantined)


def load(
    builder: StarBuilder,
    warehouse: Warehouse,
    quarantine_dir: str,
    **error_tables: DataFrame,
) -> list[DataFrame]:
    """Overwrite the warehouse with the builder's star schema and return the stored quarantine tables.

    The quarantine holds the builder's rejected readings and the ``error_tables``.
    """
    star = builder.storable_star()
    stored = store(
        star,
        warehouse,
        quarantine_dir,
        {"rejected_readings": builder.rejected_readings(), **error_tables},
    )
    return list(stored.values())


def _extract(settings: EtlSettings) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the wide table, and the tables of malformed lines and refused files keyed by name."""
    spark = settings.target.spark
    if settings.verbatim:
        return read_export(spark, settings.source, settings.network, source_columns), {}
    batch = CsvBatch(read_delivery_lines(spark, settings.source), settings.network)
    raw_df, malformed_df = batch.parse_for_load()
    return raw_df, {
        "malformed_lines": malformed_df,
        "refused_files": batch.refused_files(),
    }


def quarantine_rejected_readings(
    builder: StarBuilder, quarantine_dir: str
) -> DataFrame:
    """Overwrite the quarantine with the readings that cannot be loaded, and return the stored table."""
    return publish_table(
        builder.rejected_readings(), quarantine_dir, "rejected_readings"
    )


def reconcile_load(raw_df: DataFrame, load_result: LoadResult) -> DataFrame:
    """Reconcile source and target cell counts per band for a load that matched sites by name.

    Each count comes from its own table, so ``source_cells`` equals missing plus rejected plus loaded only
    if the load lost nothing. A loaded cell has exactly one fact under the lowest site ID for its site name.
    """
    band_counts = [
        F.struct(
            F.lit(float(wavelength)).alias("wavelength_nm"),
            F.count("*").alias("source_cells"),
            F.count_if(missing_to_null(band).isNull()).alias("missing_cells"),
        )
        for band, wavelength in find_bands(raw_df).items()
    ]
    source_counts = raw_df.agg(F.array(*band_counts).alias("bands")).select(
        F.inline("bands")
    )
    rejected_counts = load_result.rejected.groupBy("wavelength_nm").agg(
        F.count("*").alias("rejected_cells")
    )

    star = load_result.star
    first_sites = star.dim_site.groupBy("site_name").agg(
        F.min("id_site").alias("id_site")
    )
    loaded_counts = (
        star.fact_aod.groupBy("id_wavelength", "id_site")
        .count()
        .join(
            first_sites.select("id_site", F.lit(1).alias("is_first")), "id_site", "left"
        )
        .groupBy("id_wavelength")
        .agg(
            F.sum(F.col("count") * F.col("is_first")).alias("loaded_cells"),
            F.sum("count").alias("fact_rows"),
        )
        .join(
            star.dim_wavelength.select("id_wavelength", "wavelength_nm"),
            "id_wavelength",
        )
        .drop("id_wavelength")
    )
    return (
        source_counts.join(rejected_counts, "wavelength_nm", "left")
        .join(loaded_counts, "wavelength_nm", "left")
        .fillna(0)
    )


def compare_site_match_modes(raw_df: DataFrame) -> DataFrame:
    """Return the yearly fact count and mean AOD that a load produces under each site matching mode.

    Matching by name counts a reading once per site with that name; matching on the full site key counts it once if
    its own position is valid. The difference between the two means is the bias in the long-term trend report.
    """
    site_key = ["site_name", *COORDINATE_COLUMNS, "elevation"]
    dated_df = filter_dated_rows(source_columns(raw_df)).withColumns(
        {name: missing_to_null(name) for name in site_key[1:]}
    )
    readings = unpivot_bands(
        dated_df, [*site_key, F.year("obs_date").alias("year")]
    ).filter(is_valid_measurement("aod_value"))
    totals = readings.groupBy(*site_key, "year").agg(
        F.count("*").alias("n"), F.sum("aod_value").alias("total")
    )
    totals = materialize(
        totals.withColumn(
            "in_full",
            is_valid_position(*fix_swapped_coordinates(*COORDINATE_COLUMNS)).cast(
                "int"
            ),
        )
    )

    sites = totals.filter(F.col("in_full") == 1).select(site_key).distinct()
    site_counts = materialize(
        sites.groupBy("site_name").agg(F.count("*").alias("by_name"))
    )
    agg_exprs = []
    for weight_col in ("by_name", "in_full"):
        fact_count = F.coalesce(F.sum(F.col("n") * F.col(weight_col)), F.lit(0))
        mean_aod = F.try_divide(F.sum(F.col("total") * F.col(weight_col)), fact_count)
        agg_exprs += [
            fact_count.alias(f"facts_{weight_col}"),
            mean_aod.alias(f"avg_aod_{weight_col}"),
        ]
    by_year = lookup_join(
        totals, site_counts, ["site_name"], "left", null_safe=True
    ).groupBy("year")
    return by_year.agg(F.sum("n").alias("readings"), *agg_exprs)

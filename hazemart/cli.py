"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import etl, families, loading, profiling, reports
from hazemart.plans.deliveries import CsvBatch
from hazemart.plans.history import ObservationHistory
from hazemart.plans.incremental import MonthlySummary, ObservationStore
from hazemart.plans.merging import merge_networks
from hazemart.plans.star_build import SITE_JOIN_KEYS
from hazemart.queries import find_queries
from hazemart.session import build_session
from hazemart.sources.boundaries import read_shapes
from hazemart.sources.csv_files import read_delivery_lines, read_export
from hazemart.sources.database import (
    DatabaseSettings,
    DatabaseUnavailable,
    DatabaseWarehouse,
)
from hazemart.sources.releases import VersionedDirectory, publish_table
from hazemart.sources.tables import country_shapes, daily_obs, obs_feed, staged_star
from hazemart.sources.warehouses import CatalogWarehouse, FolderWarehouse, Warehouse
from hazemart.streaming.alerts import ExtremeAlerts, HeavyEpisodes
from hazemart.streaming.ingest import LatestVersions, ReadingIngest
from hazemart.streaming.totals import CountryTotals, WeeklySiteMeans

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 100

# Streaming job name -> (job class, {CLI option: reader} for its static input, if any).
_STREAM_JOBS = {
    "readings": (ReadingIngest, {}),
    "versions": (LatestVersions, {}),
    "weekly-means": (WeeklySiteMeans, {}),
    "country-totals": (CountryTotals, {"boundaries": read_shapes}),
    "alerts": (
        ExtremeAlerts,
        {"history": lambda spark, path: spark.read.parquet(path)},
    ),
    "episodes": (HeavyEpisodes, {}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message instead of a traceback."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hazemart").setLevel(logging.INFO)
    try:
        arguments.command(build_session(), arguments)
    except (ValueError, FileNotFoundError, DatabaseUnavailable) as error:
        raise SystemExit(f"hazemart: {error}") from error


def _etl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn a wide observation CSV into the star, and replace the warehouse with it."""
    settings = etl.EtlSettings(
        source=arguments.source,
        target=_open_warehouse(spark, arguments),
        quarantine_dir=arguments.quarantine,
        boundaries=arguments.boundaries,
        network=arguments.network,
        verbatim=arguments.verbatim,
        site_match=arguments.site_match,
    )
    result = etl.run_etl(settings)
    print(
        f"Stored {result.star.fact_aod.count():,} facts and quarantined {result.rejected.count():,} readings."
    )
    if not arguments.verbatim:
        _print_row_counts(
            {
                "malformed_lines": result.malformed_lines,
                "refused_files": result.refused_files,
            }
        )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check the four staged tables of a data folder, and replace the warehouse with the rows that pass."""
    warehouse = _open_warehouse(spark, arguments)
    rejected_df = loading.refresh_warehouse(
        staged_star(spark, arguments.data), warehouse, arguments.quarantine
    )
    print(
        f"Stored {warehouse.read().fact_aod.count():,} facts and quarantined {rejected_df.count():,} rows."
    )


def _convert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store a wide observation CSV as a typed Parquet table, such as the daily_obs.parquet of a data folder."""
    _read_wide_table(spark, arguments).write.parquet(arguments.output)


def _deliveries(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a folder of CSV files with differing headers into one table of clean readings."""
    _print_row_counts(
        CsvBatch(read_delivery_lines(spark, arguments.source), arguments.network).load(
            arguments.output
        )
    )


def _profile(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the column profile, value counts and first and last rows of a wide observation CSV."""
    for df in profiling.write_profile(
        _read_wide_table(spark, arguments), arguments.output
    ).values():
        _write_or_show(df)


def _families(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store each family of columns of a wide observation CSV as a table, and show its first and the last rows."""
    for name, df in families.write_family_tables(
        _read_wide_table(spark, arguments), arguments.output
    ).items():
        if name not in families.COLUMN_FAMILIES:
            print(name)
            _write_or_show(df)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the four standard reports of the warehouse, and show the numbers behind their charts."""
    summary_df = reports.write_reports(
        _open_warehouse(spark, arguments).read(), arguments.output
    )
    _write_or_show(summary_df.orderBy("report", "x", "label"))


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query on fact_aod, dim_site, dim_date and dim_wavelength: in a database by itself, else by Spark."""
    warehouse = _open_warehouse(spark, arguments)
    sql = arguments.query
    _write_or_show(
        (
            warehouse.query(sql)
            if arguments.database
            else reports.run_sql(warehouse.read(), sql)
        ),
        arguments.output,
    )


def _combine(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the raw table and the staged star of a data folder into one star with shared keys."""
    inputs = [
        read(spark, arguments.data) for read in (daily_obs, staged_star, country_shapes)
    ]
    _print_row_counts(merge_networks(*inputs, arguments.output))


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the stored versions of all observations, or the observations as they were known at one moment."""
    history = ObservationHistory(spark, arguments.store)
    if arguments.rebuild_from:
        history.rebuild(
            daily_obs(spark, arguments.rebuild_from),
            obs_feed(spark, arguments.rebuild_from),
        )
    _write_or_show(
        history.as_of(arguments.as_of) if arguments.as_of else history.read(),
        arguments.output,
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a table of feed messages into the stored observations, and refresh their monthly summary."""
    store = ObservationStore(spark, arguments.store)
    summary = MonthlySummary(spark, f"{arguments.store}/monthly_summary", store)
    if arguments.start_from:
        store.initialize(spark.read.parquet(arguments.start_from))
        summary.rebuild()
    feed_df = spark.read.parquet(arguments.feed)
    store.merge(feed_df)
    summary.refresh(feed_df)
    print(f"The store holds {store.read().count():,} observations.")


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on the feed files that arrive in a folder."""
    job_class, readers = _STREAM_JOBS[arguments.job]
    for option in readers:
        if not getattr(arguments, option):
            raise ValueError(f"the {arguments.job} job needs --{option}")
    job = job_class(
        spark,
        arguments.folder,
        *[read(spark, getattr(arguments, name)) for name, read in readers.items()],
    )
    if arguments.interval:
        job.start(arguments.inbox, arguments.interval).awaitTermination()
    else:
        job.catch_up(arguments.inbox)
        _write_or_show(job.read())


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    _write_or_show(
        find_queries()[arguments.name](spark, arguments.data), arguments.output
    )


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the subfolders of a warehouse or other output folder that its current release no longer uses."""
    for folder in VersionedDirectory(spark, arguments.folder).superseded():
        print(folder)


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.database:
        return DatabaseWarehouse(spark, DatabaseSettings.from_environment())
    if arguments.catalog:
        return CatalogWarehouse(spark, arguments.catalog)
    return FolderWarehouse(spark, arguments.warehouse)


def _read_wide_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Read all source columns. Quarantine malformed lines, or raise if ``--quarantine`` is not set."""
    if arguments.verbatim:
        return read_export(spark, arguments.source, arguments.network)
    raw_df, malformed_df = CsvBatch(
        read_delivery_lines(spark, arguments.source), arguments.network
    ).parse()
    if arguments.quarantine:
        _print_row_counts(
            {
                "malformed_lines": publish_table(
                    malformed_df, arguments.quarantine, "malformed_lines"
                )
            }
        )
    elif line := malformed_df.orderBy("file_id", "line_no").first():
        raise ValueError(
            f"{line.file_id}, line {line.line_no}: {line.reason}; give --quarantine to go on without it"
        )
    return raw_df


def _print_row_counts(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(f"{name}: {df.count():,}")


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("source", help="the CSV file or folder")
    source_args.add_argument(
        "--network",
        help="the X in the site column's header, X_Site; by default, each file's own",
    )
    export_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    export_args.add_argument(
        "--verbatim",
        action="store_true",
        help="a lossless export: keep all text and fail on junk",
    )
    wide_args = argparse.ArgumentParser(add_help=False, parents=[export_args])
    wide_args.add_argument(
        "--quarantine",
        help="the folder for malformed lines; without it, one stops the command",
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    backends = warehouse_args.add_mutually_exclusive_group(required=True)
    backends.add_argument("--warehouse", help="a warehouse folder")
    backends.add_argument("--catalog", help="a database of Spark's catalog")
    backends.add_argument(
        "--database",
        action="store_true",
        help="the JDBC database that HAZEMART_DB_URL names",
    )

    quarantine_args = argparse.ArgumentParser(add_help=False)
    quarantine_args.add_argument(
        "--quarantine", required=True, help="the folder for what cannot be loaded"
    )
    required_output = argparse.ArgumentParser(add_help=False)
    required_output.add_argument(
        "--output", required=True, help="the folder to store the result in"
    )
    optional_output = argparse.ArgumentParser(add_help=False)
    optional_output.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="hazemart", description="Load and analyse daily aerosol observations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    etl_parser = add_command("etl", _etl, export_args, warehouse_args, quarantine_args)
    etl_parser.add_argument(
        "--boundaries", help="country shapes, as GeoJSON or Parquet"
    )
    etl_parser.add_argument(
        "--site-match",
        choices=list(SITE_JOIN_KEYS),
        default="name",
        help="how readings find their site",
    )
    add_command("load", _load, warehouse_args, quarantine_args).add_argument(
        "data", help="the data folder"
    )
    add_command("convert", _convert, wide_args, required_output)
    add_command("deliveries", _deliveries, source_args, required_output)
    add_command("profile", _profile, wide_args, required_output)
    add_command("families", _families, wide_args, required_output)
    add_command("combine", _combine, required_output).add_argument(
        "data", help="the data folder"
    )
    add_command("report", _report, warehouse_args, required_output)
    add_command("sql", _sql, warehouse_args, optional_output).add_argument(
        "query", help="the query's text"
    )
    add_command("superseded", _superseded).add_argument(
        "folder", help="the folder that holds releases/"
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("feed", help="the Parquet table of messages")
    merge_parser.add_argument(
        "--store", required=True, help="the folder of the stored observations"
    )
    merge_parser.add_argument(
        "--start-from",
        help="first replace the store with this Parquet table of observations",
    )

    history_parser = add_command("history", _history, optional_output)
    history_parser.add_argument(
        "--store", required=True, help="the folder of the stored versions"
    )
    history_parser.add_argument(
        "--rebuild-from",
        help="first replace the versions with those of this data folder",
    )
    history_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="a moment in UTC, such as 2024-03-01T12:00",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=list(_STREAM_JOBS))
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="the folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--boundaries", help="country shapes, for country-totals"
    )
    stream_parser.add_argument(
        "--history", help="the Parquet table of earlier observations, for alerts"
    )

    query_parser = add_command("query", _query, optional_output)
    queries = find_queries()
    query_parser.add_argument(
        "name", choices=list(queries), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data", help="the data folder")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {func.__doc__.splitlines()[0]}" for name, func in queries.items()
    )
    return parser

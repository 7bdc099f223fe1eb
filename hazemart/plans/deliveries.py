"""Audit and load CSV deliveries in which every file has its own header.

The input is one row per line: ``file_id``, ``line_no`` and ``line_text``. Headers are treated as data and joined
to their lines, so any number of file schemas can be handled in one pass.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.csv_text import split_fields, unquote
from hazemart.functions.dates import parse_date
from hazemart.functions.geometry import COORDINATE_COLUMNS, is_valid_position
from hazemart.functions.values import (
    MISSING_CODE,
    column,
    with_pushdown_barrier,
    finite_or_null,
    is_finite,
    is_valid_measurement,
    marker_to_null,
    parse_number,
    usable_or_null,
)
from hazemart.operators.cleaning import coerce_numbers, fix_swapped_positions
from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_exclusive_cumsum
from hazemart.plans.observations import (
    DAILY_MEASURE_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    clean_numeric_columns,
)
from hazemart.scratch import materialize
from hazemart.sources.csv_files import get_column_type, natural_sort_key
from hazemart.sources.headers import (
    BAND_HEADER_PATTERN,
    DEFAULT_NETWORK,
    SITE_SUFFIX,
    column_to_header,
    header_to_column,
)
from hazemart.sources.releases import TableSet

_BAND_HEADER_PATTERN = rf"\A{BAND_HEADER_PATTERN}\z"
_NUMERIC_COLUMNS = (*COORDINATE_COLUMNS, *OPTIONAL_COLUMNS)


class ParsedFiles(NamedTuple):
    """Well-formed lines as one typed wide table, and malformed lines with their file, line number, text and reason."""

    observations: DataFrame
    malformed_lines: DataFrame


class NoLoadableFilesError(ValueError):
    """Raised when no file has the columns required for a load."""


class CsvBatch:
    """The lines of a batch of CSV files, each parsed using line 1 of its own file as the header.

    A line is *malformed* if its quoting is broken or it has more fields than its header. A file whose first
    line is absent, empty or badly quoted has no columns. For duplicate header names, the first occurrence is used.

    Station columns are prefixed with the ``network`` name. If that is None, the network is inferred per file from
    the first header that ends in ``_Site``.
    """

    def __init__(self, lines: DataFrame, network: str | None = DEFAULT_NETWORK):
        self._lines = lines
        self._any_network = network is None
        self._network = network or DEFAULT_NETWORK

    def parse(self) -> ParsedFiles:
        """Parse every column of every file.

        ``src_row`` follows file and line order. Unparseable values and missing-value markers become null.
        """
        return self._parse(F.lit(True), None)

    def parse_for_load(self) -> ParsedFiles:
        """Parse only the columns that a load uses, skipping the ``refused_files``."""
        if self._headers.filter(self._is_loadable()).isEmpty():
            examples = [
                f"{file} lacks {missing}"
                for file, missing in self.refused_files().orderBy("file_id").head(3)
            ]
            raise NoLoadableFilesError(
                f"No file can be loaded: {'; '.join(examples) or 'there is none'}"
            )
        load_headers = [
            column_to_header(name, self._network)
            for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
        ]
        return self._parse(
            F.col("name").rlike(_BAND_HEADER_PATTERN)
            | F.col("name").isin(load_headers),
            self._is_loadable(),
        )

    def refused_files(self) -> DataFrame:
        """Return files that have no band or are missing a required column, with the missing headers in ``lacking``."""
        files = self._with_header(self._lines.select("file_id").distinct()).filter(
            ~self._is_loadable()
        )
        missing_band = F.when(F.size(_band_headers()) == 0, "AOD_<n>nm")
        return files.select(
            "file_id", F.concat_ws(",", self._lacking(), missing_band).alias("lacking")
        )

    def scan(self, texts: list[str], numbers: list[str]) -> DataFrame:
        """Return every non-empty data line with the requested text and numeric columns.

        Absent values and missing-value markers become null, as do unparseable or infinite numbers.
        """
        records = coerce_numbers(self._records([*texts, *numbers]), numbers)
        finite_cols = [finite_or_null(name).alias(name) for name in numbers]
        return records.select("file_id", "line_no", "malformed", *texts, *finite_cols)

    def header_audit(self) -> DataFrame:
        """Report each file's bands, missing required columns and malformed line count."""
        field_count = F.array_size(split_fields("line_text")).alias("width")
        line_counts = self._lines.groupBy("file_id", field_count).agg(
            F.count_if(_is_data_line()).alias("lines")
        )
        malformed_count = F.when(
            _is_malformed(F.col("width"), F.size("header")), F.col("lines")
        ).otherwise(0)
        by_file = self._with_header(line_counts).groupBy(
            "file_id",
            F.size("header").alias("column_count"),
            F.array_join(_band_headers(), ",").alias("band_columns"),
            F.array_join(self._lacking(), ",").alias("lacking"),
            self._is_loadable().alias("loadable"),
        )
        return by_file.agg(
            F.sum("lines").alias("data_lines"),
            F.sum(malformed_count).alias("malformed_lines"),
        )

    def coercion_report(self) -> DataFrame:
        """Count the missing, unparseable, sentinel, infinite and valid cells in each numeric column."""
        non_band_headers = [column_to_header(name) for name in _NUMERIC_COLUMNS]
        numeric_headers = F.array_distinct(
            F.filter(
                "header",
                lambda name: name.rlike(_BAND_HEADER_PATTERN)
                | name.isin(non_band_headers),
            )
        )
        text, number = F.col("text"), F.col("number")
        count_conditions = {
            "missing_cells": text.isNull(),
            "junk_cells": text.isNotNull() & number.isNull(),
            "sentinel_cells": number == MISSING_CODE,
            "infinite_cells": ~is_finite(number),
            "valid_cells": is_valid_measurement(number),
        }
        by_column = (
            self._cells(numeric_headers)
            .withColumn("number", parse_number(text))
            .groupBy("column_name")
        )
        report = by_column.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min(usable_or_null(number)).alias("min_value"),
            F.max(usable_or_null(number)).alias("max_value"),
        )
        column_names = self._headers.select(
            F.explode(numeric_headers).alias("column_name")
        ).distinct()
        return column_names.join(report, "column_name", "left").fillna(
            0, list(count_conditions)
        )

    def column_families(self) -> DataFrame:
        """Return one row per file, column and matching profiling family, with the column's non-null cell count."""
        cells = self._records([]).select(
            "file_id", F.posexplode("fields").alias("index", "field")
        )
        non_null_counts = cells.groupBy("file_id", "index").agg(
            F.count(marker_to_null(unquote("field"))).alias("filled")
        )
        columns = self._headers.select(
            "file_id", F.posexplode("header").alias("index", "column_name")
        )
        return columns.join(non_null_counts, ["file_id", "index"], "left").select(
            "file_id",
            (F.col("index") + 1).alias("position"),
            F.explode(classify_header(F.col("column_name"), self._network)).alias(
                "family"
            ),
            "column_name",
            F.coalesce("filled", F.lit(0)).alias("filled_cells"),
        )

    def family_cells(self, family: str) -> DataFrame:
        """Return the non-null cells, as text, of the columns in one profiling family."""
        family_headers = F.filter(
            "header",
            lambda name: F.array_contains(classify_header(name, self._network), family),
        )
        return self._cells(F.array_distinct(family_headers)).dropna(subset="text")

    def load(self, target_dir: str) -> dict[str, DataFrame]:
        """Overwrite and return the ``readings``, ``quarantined_lines`` and ``refused_files`` tables.

        A file that has no band or is missing a required column is rejected entirely. In the other files, lines that
        are malformed or have an invalid date or position are quarantined. Each valid band cell in the remaining
        lines becomes a reading.
        """
        column_names = ["site_name", "date_text", *_NUMERIC_COLUMNS]
        records = self._records(
            column_names,
            self._is_loadable(),
            bands=_with_header_positions(_band_headers()),
        )
        typed = coerce_numbers(records, _NUMERIC_COLUMNS).withColumn(
            "obs_date", parse_date("date_text")
        )
        reason = (
            F.when(F.col("malformed"), "malformed")
            .when(F.col("obs_date").isNull(), "bad_date")
            .when(~is_valid_position(*COORDINATE_COLUMNS), "bad_position")
        )
        validated = fix_swapped_positions(typed).withColumn(
            "reason", with_pushdown_barrier(reason)
        )

        cells = validated.filter(F.col("reason").isNull()).select(
            "*", F.inline("bands")
        )
        cells = cells.withColumn(
            "aod_value", with_pushdown_barrier(parse_number(_field_at("position")))
        )
        readings = cells.filter(is_valid_measurement("aod_value")).select(
            "file_id",
            "line_no",
            F.col("column_name").alias("band_column"),
            F.regexp_extract("column_name", _BAND_HEADER_PATTERN, 1)
            .cast("double")
            .alias("wavelength_nm"),
            "site_name",
            "obs_date",
            *clean_numeric_columns(
                *COORDINATE_COLUMNS, "elevation", "aod_value", *DAILY_MEASURE_COLUMNS
            ),
        )
        quarantined = validated.dropna(subset="reason").select(
            "file_id", "line_no", "reason", "line_text"
        )
        tables = {
            "readings": readings,
            "quarantined_lines": quarantined,
            "refused_files": self.refused_files(),
        }
        return TableSet(self._lines.sparkSession, target_dir).publish(tables)

    @cached_property
    def _headers(self) -> DataFrame:
        """The column names of each file with a parseable header."""
        first_lines = self._lines.filter(
            (F.col("line_no") == 1) & (F.col("line_text") != "")
        )
        headers = first_lines.select(
            "file_id", F.transform(split_fields("line_text"), unquote).alias("header")
        )
        if self._any_network:
            site_header = F.get(
                F.filter("header", lambda name: name.endswith(SITE_SUFFIX)), 0
            )
            headers = headers.withColumn(
                "prefix",
                with_pushdown_barrier(F.regexp_replace(site_header, r"Site\z", "")),
            )
            headers = headers.withColumn(
                "header", F.transform("header", _normalize_header)
            ).drop("prefix")
        return materialize(headers.dropna(subset="header"))

    def _parse(self, column_filter: Column, file_filter: Column | None) -> ParsedFiles:
        headers = (
            self._headers if file_filter is None else self._headers.filter(file_filter)
        )
        columns = headers.select(
            "file_id", F.posexplode("header").alias("position", "name")
        ).filter(column_filter)
        first_seen = columns.groupBy("name").agg(
            F.min(F.struct("file_id", "position")).alias("place")
        )
        # Spark column names are case-insensitive, so keep the first of any names that differ only in case.
        names_by_lowercase = {"src_row": "src_row"}
        for _, header in sorted(
            first_seen.filter(F.col("name") != "").select("place", "name").collect()
        ):
            names_by_lowercase.setdefault(
                header_to_column(header, self._network).lower(),
                header_to_column(header, self._network),
            )
        _, *column_names = names_by_lowercase.values()

        line_counts = self._lines.groupBy("file_id").agg(
            (F.max("line_no") - 1).alias("size")
        )
        sort_keys = [natural_sort_key(F.col("file_id").cast("string")), "file_id"]
        offsets = materialize(
            add_exclusive_cumsum(
                line_counts, sort_keys, F.col("size"), "lines_before"
            ).drop("size")
        )
        reason = F.when(split_fields("line_text").isNull(), "broken_quoting").otherwise(
            "too_many_fields"
        )
        parse_error = F.when(
            F.col("malformed"),
            F.struct("file_id", "line_no", "line_text", reason.alias("reason")),
        )
        src_row = (F.col("lines_before") + F.col("line_no") - 1).alias("src_row")
        records = lookup_join(
            self._typed_records(column_names, file_filter),
            offsets,
            ["file_id"],
            traffic=self._lines,
        )
        parsed = materialize(
            records.select(
                src_row, *map(column, column_names), parse_error.alias("fault")
            )
        )
        return ParsedFiles(
            parsed.filter(F.col("fault").isNull()).drop("fault"),
            parsed.dropna(subset="fault").select("fault.*"),
        )

    def _typed_records(
        self, column_names: list[str], file_filter: Column | None
    ) -> DataFrame:
        """Return ``_records`` with each requested column cast to its declared type.

        Numeric columns are parsed in a single array transform. One expression per column would generate a method
        too large for the JVM to compile.
        """
        texts = [
            name for name in column_names if get_column_type(name) in ("string", "long")
        ]
        numbers = [name for name in column_names if name not in texts]
        positions = F.array(
            *[
                F.array_position("header", column_to_header(name, self._network))
                for name in numbers
            ]
        )
        records = self._records(
            texts, file_filter, _places=positions.cast("array<int>")
        )
        parsed_numbers = F.transform(
            "_places", lambda position: parse_number(_field_at(position))
        )
        values = {name: column(name) for name in texts} | {
            name: F.col("_numbers")[i] for i, name in enumerate(numbers)
        }
        typed_cols = {
            name: value.try_cast(get_column_type(name))
            for name, value in values.items()
        }
        return records.withColumn(
            "_numbers", with_pushdown_barrier(parsed_numbers)
        ).withColumns(typed_cols)

    def _records(
        self,
        column_names: list[str],
        file_filter: Column | None = None,
        **header_cols: Column,
    ) -> DataFrame:
        """Return the data lines with ``malformed``, ``fields`` (null if malformed) and the requested columns as text.

        ``file_filter`` keeps only the files whose header meets a condition, and ``header_cols`` adds columns that
        are computed once per header.
        """
        positions = {
            f"_at_{name}": F.array_position(
                "header", column_to_header(name, self._network)
            )
            for name in column_names
        }
        headers = (
            self._headers if file_filter is None else self._headers.filter(file_filter)
        )
        layouts = materialize(
            headers.withColumns(
                {"_width": F.size("header"), **positions, **header_cols}
            ).drop("header")
        )
        return (
            lookup_join(
                self._lines.filter(_is_data_line()),
                layouts,
                ["file_id"],
                "left" if file_filter is None else "inner",
            )
            .withColumn("fields", with_pushdown_barrier(split_fields("line_text")))
            .withColumn(
                "malformed", _is_malformed(F.array_size("fields"), F.col("_width"))
            )
            .withColumn("fields", F.when(~F.col("malformed"), F.col("fields")))
            .withColumns(
                {
                    name: marker_to_null(_field_at(f"_at_{name}"))
                    for name in column_names
                }
            )
            .drop("_width", *positions)
        )

    def _cells(self, selected_headers: Column) -> DataFrame:
        """Unpivot to one row per well-formed line and selected column; ``text`` is null for a missing cell."""
        records = self._records(
            [], wanted=_with_header_positions(selected_headers)
        ).filter(~F.col("malformed"))
        cells = records.select("file_id", "line_no", "fields", F.inline("wanted"))
        return cells.select(
            "file_id",
            "line_no",
            "column_name",
            marker_to_null(_field_at("position")).alias("text"),
        )

    def _with_header(self, df: DataFrame) -> DataFrame:
        empty_header = F.array().cast("array<string>")
        return df.join(self._headers, "file_id", "left").withColumn(
            "header", F.coalesce("header", empty_header)
        )

    def _lacking(self) -> Column:
        return F.array_except(
            F.lit([column_to_header(name, self._network) for name in REQUIRED_COLUMNS]),
            "header",
        )

    def _is_loadable(self) -> Column:
        return (F.size(_band_headers()) > 0) & (F.size(self._lacking()) == 0)


def classify_header(header: Column, network: str = DEFAULT_NETWORK) -> Column:
    """Return the profiling families of a header name, or ``other``. Matching is literal and case-sensitive."""
    is_metadata = header.contains(network)
    is_count = header.contains("N") & ~is_metadata
    family_conditions = {
        "metadata": is_metadata,
        "time": header.contains("Time")
        | header.isin(column_to_header("date_text"), column_to_header("day_of_year")),
        "position": header.isin(
            [column_to_header(name) for name in (*COORDINATE_COLUMNS, "elevation")]
        ),
        "counts": is_count,
        "aod": header.contains("AOD") & ~header.contains("N[AOD"),
        "angstrom": header.contains("Angstrom_Exponent") & ~is_count,
        "water": header.contains("Precipitable_Water") & ~header.contains("N[P"),
        "quality": header.contains("Data_Quality_Level"),
    }
    matched = F.array_compact(
        F.array(
            *[
                F.when(condition, family)
                for family, condition in family_conditions.items()
            ]
        )
    )
    return F.when(F.size(matched) > 0, matched).otherwise(F.lit(["other"]))


def _normalize_header(header: Column) -> Column:
    """Map a station header with the row's network ``prefix`` to its name in the default network."""
    renamed = [
        F.when(
            header == F.concat("prefix", F.lit(column_to_header(name, "")[1:])),
            column_to_header(name),
        )
        for name in ("site_name", "instrument_no")
    ]
    return F.coalesce(*renamed, header)


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _is_malformed(field_count: Column, header_field_count: Column) -> Column:
    return F.coalesce(field_count > header_field_count, F.lit(True))


def _band_headers() -> Column:
    return F.array_distinct(
        F.filter("header", lambda name: name.rlike(_BAND_HEADER_PATTERN))
    )


def _with_header_positions(names: Column) -> Column:
    """Pair each name with the 1-based position of its first occurrence in the header."""
    return F.transform(
        names,
        lambda name: F.struct(
            name.alias("column_name"),
            F.array_position("header", name).alias("position"),
        ),
    )


def _field_at(position: Column | str) -> Column:
    """Return the field text at a 1-based position, or null if the position is 0 or the line is too short."""
    return unquote(F.get("fields", column(position).cast("int") - 1))

"""Tests for reading and writing CSV files. The malformed files are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from hazemart.plans.deliveries import CsvBatch
from hazemart.sources.csv_files import (
    read_delivery_lines,
    read_export,
    write_observation_csv,
)
from hazemart.sources.tables import csv_lines, daily_obs
from tests.support import rows_of, new_session_with_settings


@pytest.fixture(scope="module")
def tiny_splits(spark):
    return new_session_with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    )


def parse(spark, path):
    return (
        CsvBatch(read_delivery_lines(spark, str(path)), network=None)
        .parse()
        .observations
    )


def test_export_round_trip_preserves_schema_and_rows(spark, odd_dir, tmp_path):
    raw_df = daily_obs(spark, odd_dir)
    write_observation_csv(
        raw_df.repartition(3), f"{tmp_path}/export", network="EXAMPLE"
    )
    restored_df = read_export(spark, f"{tmp_path}/export")
    assert restored_df.dtypes == raw_df.dtypes
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, raw_df.collect())
    )


def test_records_are_numbered_in_file_order_across_files_and_splits(
    tiny_splits, tmp_path
):
    for file_name, first_value in (("part-9.csv", 1), ("part-10.csv", 301)):
        (tmp_path / file_name).write_text(
            "AOD_500nm\n"
            + "".join(f"{first_value + index}.0\n" for index in range(300))
        )
    assert rows_of(parse(tiny_splits, tmp_path)) == [
        (row, float(row)) for row in range(1, 601)
    ]


def test_handles_duplicate_wrong_case_and_unknown_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "NETWORK_Site,aod_500nm,AOD_500nm,AOD_Empty,AOD_Empty,aod_412nm,N[AOD_500nm],,v1.2\r\n"
        "NA,1,2,3,4,5,6.0,7,x\r\n"
        '"a,""b""",1,1d,3\r\n',
        encoding="utf-8-sig",
    )
    df = parse(spark, tmp_path / "a.csv").drop("src_row", "extra_aod_500nm")
    assert df.columns == [
        "site_name",
        "aod_500nm",
        "aod_empty",
        "extra_aod_412nm",
        "n_aod_500nm",
        "extra_v1.2",
    ]
    assert rows_of(df) == [
        ('a,"b"', None, 3.0, None, None, None),
        (None, 2.0, 3.0, "5", 6, "x"),
    ]


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("AOD_500nm,AOD_440nm\n1,2\n")
    (tmp_path / "b.csv").write_text("AOD_440nm,AOD_500nm\n1,2\n")
    assert rows_of(parse(spark, tmp_path), "aod_500nm", "aod_440nm") == [
        (1.0, 2.0),
        (2.0, 1.0),
    ]


def test_network_prefix_is_inferred_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ONE_Site_Name,ONE_Site,Backup_Site,ONE_Instrument_Number\nx,first,y,7\n"
    )
    (tmp_path / "b.csv").write_text("TWO_Site,NETWORK_Site\nsecond,z\n")
    assert rows_of(parse(spark, tmp_path), "site_name", "instrument_no") == [
        ("first", 7),
        ("second", None),
    ]


def test_delivery_lines_preserve_file_name_and_line_number(tiny_splits, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 401)]
    (tmp_path / "one file+.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "parts").mkdir()
    for part in range(20):
        (tmp_path / "parts" / f"{part}.csv").write_text(
            "".join(f"{line}\n" for line in lines[part * 20 :][:20])
        )
    expected = [
        (name, line_no, line)
        for name in ("one file+.csv", "parts")
        for line_no, line in enumerate(lines, 1)
    ]
    assert rows_of(read_delivery_lines(tiny_splits, f"{tmp_path}/")) == expected


def test_load_writes_readings_quarantined_lines_and_rejected_files(
    spark, odd_dir, tmp_path
):
    tables = CsvBatch(csv_lines(spark, odd_dir)).load(str(tmp_path))
    required_headers = "NETWORK_Site,Date(dd:mm:yyyy),Site_Latitude(Degrees),Site_Longitude(Degrees),AOD_<n>nm"
    assert dict(rows_of(tables["refused_files"])) == {
        2: "NETWORK_Site,Date(dd:mm:yyyy),Site_Latitude(Degrees)",
        8: "AOD_<n>nm",
        **dict.fromkeys([3, 4, 5, 9], required_headers),
    }
    reasons_df = (
        tables["quarantined_lines"]
        .groupBy("reason")
        .agg(F.sort_array(F.collect_list("line_no")))
    )
    assert dict(rows_of(reasons_df)) == {
        "malformed": [9, 10, 11, 12],
        "bad_date": [13, 17],
        "bad_position": [8, 14],
    }
    assert rows_of(
        tables["readings"],
        "file_id",
        "line_no",
        "wavelength_nm",
        "site_name",
        "latitude",
        "aod_value",
    ) == [
        (1, 2, 500.0, "Inland", 2.0, 0.25),
        (1, 3, 500.0, 'Coast, "old"', 25.0, 0.25),
        (1, 6, 500.0, " Padded ", 2.0, 1000.0),
        (1, 16, 500.0, "Wordy", 2.0, 0.5),
        (1, 18, 500.0, "Inland", 2.0, 0.25),
        (7, 4, 500.0, "After a gap", -90.0, 0.0),
    ]

"""End-to-end CLI tests that follow the usage shown in the README."""

import re

import pytest

from hazemart.cli import main
from hazemart.sources.releases import TableSet
from tests.messages import make_feed_df, make_message
from tests.odd_tables import WORKED_EXAMPLE
from tests.support import rows_of


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout.

    ``@`` in the command expands to a temporary directory containing ``in/daily.csv``.
    """
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "daily.csv").write_text(WORKED_EXAMPLE)

    def run_command(command: str, *extra_args: str) -> str:
        main([*command.replace("@", str(tmp_path)).split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def test_etl_then_reports_and_sql(run, odd_dir):
    boundaries_arg = f"--boundaries {odd_dir}/country_shapes.parquet"
    output = run(
        f"etl @/in/daily.csv {boundaries_arg} --warehouse @/star --quarantine @/rejects"
    )
    assert "Stored 8 facts and quarantined 3 readings" in output
    assert "Alpha" in run("report --warehouse @/star --output @/reports")
    assert "Ocean" in run(
        "sql --warehouse @/star", "SELECT site_name FROM dim_site WHERE country IS NULL"
    )


def test_malformed_lines_are_quarantined_and_excluded_from_facts_and_sites(
    run, spark, tmp_path
):
    # Synthetic bad input: a short line, a decimal comma, an unclosed quote, and a file without coordinates.
    (tmp_path / "dirty").mkdir()
    (tmp_path / "dirty" / "other.csv").write_text(
        "X_Site,Date(dd:mm:yyyy),AOD_500nm\nA,1:1:2020,9\n"
    )
    (tmp_path / "dirty" / "lines.csv").write_text(
        "X_Site,Date(dd:mm:yyyy),AOD_500nm,Site_Latitude(Degrees),Site_Longitude(Degrees),Remarks\n"
        'A,1:1:2020,0.5,10,20\nA,2:1:2020,0,25,10,20,ok\n"A,3:1:2020,0.5,10,20,ok\nA,4:1:2020,0.75,10,20,"a, b"\n'
    )
    assert "malformed_lines: 2\nrefused_files: 1" in run(
        "etl @/dirty --warehouse @/star --quarantine @/rejects"
    )
    star, quarantine = (
        TableSet(spark, f"{tmp_path}/{name}").read() for name in ("star", "rejects")
    )
    assert rows_of(star["fact_aod"], "aod_value") == [(0.5,), (0.75,)]
    assert rows_of(star["dim_site"], "site_name", "latitude") == [("A", 10)]
    assert rows_of(quarantine["malformed_lines"]) == [
        ("lines.csv", 3, "A,2:1:2020,0,25,10,20,ok", "too_many_fields"),
        ("lines.csv", 4, '"A,3:1:2020,0.5,10,20,ok', "broken_quoting"),
    ]
    with pytest.raises(SystemExit, match="lines.csv, line 3: too_many_fields"):
        run("convert @/dirty --output @/table")
    assert "malformed_lines: 2" in run(
        "convert @/dirty --output @/table --quarantine @/lines"
    )


def test_stream_picks_up_band_column_added_in_later_file(run, spark, tmp_path):
    for message in (make_message(1), make_message(2, aod_412nm=0.625)):
        make_feed_df(spark, message).write.mode("append").parquet(f"{tmp_path}/feed")
        output = run("stream readings --inbox @/feed --folder @/readings")
    assert re.search(r"412\.0.*0\.625", output)


def test_history_and_combine(run, odd_dir):
    assert "version_no" in run(
        f"history --store @/versions --rebuild-from {odd_dir} --as-of 2024-03-01T12:00"
    )
    assert re.search("staged_ids: [1-9]", run(f"combine {odd_dir} --output @/merged"))


def test_profile_and_deliveries(run):
    assert re.search(
        r"aod_head\n.*\n\|src_row\|aod_1020nm\|aod_675nm\|",
        run("families @/in --output @/families"),
    )
    assert "sentinel_count" in run(
        "profile @/in/daily.csv --network EXAMPLE --output @/profile"
    )
    assert "readings: 8" in run("deliveries @/in --network EXAMPLE --output @/readings")
    assert run("superseded @/readings") == ""


def test_convert_then_query_merge_and_stream(run, spark, tmp_path):
    make_feed_df(spark, make_message(1, aod_500nm=2.0)).write.parquet(
        f"{tmp_path}/feed"
    )
    run("convert @/in/daily.csv --network EXAMPLE --output @/data/daily_obs.parquet")
    assert "out_of_range" in run("query site_position_audit @/data")
    assert "8 observations" in run(
        "merge @/feed --store @/store --start-from @/data/daily_obs.parquet"
    )
    assert "2023-12-31" in run("stream episodes --inbox @/feed --folder @/episodes")


@pytest.mark.parametrize(
    "command, complaint",
    [
        (
            "etl @/in --network OTHER --warehouse @/star --quarantine @/rejects",
            "daily.csv lacks OTHER_Site",
        ),
        ("report --warehouse @/nothing --output @/reports", "Nothing has been stored"),
        ("stream alerts --inbox @/in --folder @/alerts", "needs --history"),
    ],
)
def test_user_errors_exit_with_clear_message(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)

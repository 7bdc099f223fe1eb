"""Tests for streaming jobs across micro-batches and restarts, with late and redelivered messages."""

from datetime import date

import pytest

from hazemart.streaming.alerts import ExtremeAlerts, HeavyEpisodes
from hazemart.streaming.ingest import LatestVersions, ReadingIngest
from hazemart.streaming.totals import CountryTotals, WeeklySiteMeans
from tests.messages import make_feed_df, make_message
from tests.odd_tables import INF
from tests.support import LARGE_DATA_SETTINGS, rows_of, new_session_with_settings


def deliver_and_run_job(job, *messages):
    """Append one file of messages to the inbox, then run the job from its checkpoint until it catches up."""
    inbox_dir = f"{job.folder}/inbox"
    make_feed_df(job.spark, *messages).write.mode("append").parquet(inbox_dir)
    job.catch_up(inbox_dir)


def test_ingest_deduplicates_readings_and_quarantined_messages(spark, tmp_path):
    job = ReadingIngest(spark, str(tmp_path))
    first_batch = [
        make_message(1, aod_340nm=0.7, aod_870nm=-999.0, angstrom_exponent=INF),
        make_message(2, date_text="30:2:2024"),
    ]
    deliver_and_run_job(job, *first_batch, *first_batch)
    deliver_and_run_job(
        job,
        *first_batch,
        make_message(3, site_name=None),
        make_message(4, change_kind=None),
        make_message(5, change_kind="withdraw"),
    )
    assert rows_of(job.read().drop("obs_date")) == [
        (1, 340.0, "Inland", "UV", "fine", 0.7),
        (1, 500.0, "Inland", "VIS", "fine", 0.5),
        (3, 500.0, None, "VIS", None, 0.5),
    ]
    assert rows_of(job.quarantined(), "message_id", "reason") == [
        (2, "bad_date"),
        (4, "unknown_change_kind"),
    ]


def test_deduplicates_month_late_messages_and_prunes_id_partitions(spark, tmp_path):
    job = ReadingIngest(spark, str(tmp_path))
    deliver_and_run_job(job, make_message(1), make_message(2, issued_hour=800))
    # Corrupt the latest day's message ID partition so a batch fails if it is not pruned.
    for file in max(tmp_path.glob("message_ids/day=*")).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    for _ in range(2):
        make_feed_df(spark, make_message(1), make_message(3)).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
    query = job.start(f"{tmp_path}/inbox", files_per_batch=1)
    query.awaitTermination()
    assert rows_of(job.read(), "message_id") == [(1,), (2,), (3,)]
    assert (query.lastProgress.batchId, query.lastProgress.stateOperators) == (2, [])


def test_deduplicates_redelivered_message_with_null_received_at(spark, tmp_path):
    job = ReadingIngest(spark, str(tmp_path))
    deliver_and_run_job(job, make_message(1, received_at=None))
    deliver_and_run_job(
        job, make_message(1, received_at=None), make_message(2, received_at=None)
    )
    assert rows_of(job.read(), "message_id") == [(1,), (2,)]


def test_stale_upsert_does_not_override_withdrawal_or_newer_version(spark, tmp_path):
    job = LatestVersions(spark, str(tmp_path))
    latest_messages = [
        make_message(1, 9, change_kind="withdraw", site_name="Coast"),
        make_message(3, 9, aod_500nm=0.3),
    ]
    deliver_and_run_job(job, *latest_messages)
    deliver_and_run_job(
        job,
        *latest_messages,
        make_message(2, 9),
        make_message(4, 1),
        make_message(5, 1, site_name="Coast"),
    )
    assert rows_of(job.read()) == [
        ("Inland", None, date(2023, 12, 31), 3, None, 0.3, 3)
    ]


@pytest.mark.parametrize(
    "job_class, shown, expected",
    [
        (LatestVersions, "versions", [(2, 2)]),
        (ReadingIngest, "aod_value", [(1, 0.5), (2, 0.5)]),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, job_class, shown, expected
):
    class CrashingJob(job_class):
        def apply(self, messages, batch_id):
            super().apply(messages, batch_id)
            raise OSError("a crash before the progress is saved, made up for the test")

    with pytest.raises(Exception, match="a crash before"):
        deliver_and_run_job(CrashingJob(spark, str(tmp_path)), make_message(1))
    job = job_class(spark, str(tmp_path))
    deliver_and_run_job(job, make_message(1), make_message(2))
    assert rows_of(job.read(), "message_id", shown) == expected


def test_weekly_windows_start_on_monday_and_allow_24_hours_of_lateness(spark, tmp_path):
    job = WeeklySiteMeans(
        new_session_with_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}),
        str(tmp_path),
    )
    late_message = make_message(3, delay_hours=24.001, aod_500nm=9.0)
    deliver_and_run_job(
        job, make_message(1, -0.001), make_message(2, delay_hours=24), late_message
    )
    deliver_and_run_job(
        job,
        late_message,
        make_message(4, 167.9, aod_500nm=1.5),
        make_message(5, aod_500nm=-999.0),
    )
    assert rows_of(job.read()) == [
        ("Inland", date(2023, 12, 25), 1, 0, 0.5, 0.5),
        ("Inland", date(2024, 1, 1), 3, 1, 1.0, 1.5),
    ]
    assert rows_of(job.late_messages(), "message_id") == [(3,)]


def test_country_totals_accumulate_across_micro_batches(spark, shapes, tmp_path):
    inbox_dir = f"{tmp_path}/inbox"
    later_messages = [
        make_message(2, aod_500nm=1.5),
        make_message(3, latitude=-40.0),
        make_message(4, latitude=None),
    ]
    for batch in ([make_message(1)], [make_message(1), *later_messages]):
        make_feed_df(spark, *batch).write.mode("append").parquet(inbox_dir)
    job = CountryTotals(spark, str(tmp_path), shapes)
    query = job.start(inbox_dir, interval="100 milliseconds", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert rows_of(job.read()) == [
        ("Westland", 2023, 12, 2, 1, 1.0),
        (None, 2023, 12, 1, 0, 0.5),
    ]


def test_alerts_use_site_threshold_only_with_enough_history(spark, tmp_path):
    session = new_session_with_settings(spark, LARGE_DATA_SETTINGS)
    history = (
        [("Inland", 0.25)] * 20
        + [("Coast", 0.25)] * 19
        + [("Coast", -999.0)]
        + [(None, 0.25)] * 20
    )
    job = ExtremeAlerts(
        session,
        str(tmp_path),
        session.createDataFrame(history, "site_name string, aod_500nm double"),
    )
    deliver_and_run_job(
        job,
        make_message(1, aod_500nm=0.25),
        make_message(2, site_name="Coast"),
        make_message(3, aod_500nm=INF),
    )
    assert rows_of(job.read()) == []
    for _ in range(2):
        deliver_and_run_job(
            job, make_message(4), make_message(5, site_name=None, aod_500nm=1.5)
        )
    assert rows_of(job.read()) == [
        (4, "Inland", 0.5, 0.25, "site"),
        (5, None, 1.5, 1.0, "default"),
    ]


def test_late_data_merges_episodes_across_year_boundary(spark, tmp_path):
    def make_heavy_load_message(message_id, date_text, aod=2.0):
        return make_message(message_id, date_text=date_text, aod_500nm=aod)

    job = HeavyEpisodes(spark, str(tmp_path))
    deliver_and_run_job(
        job,
        make_heavy_load_message(1, "31:12:2022"),
        make_heavy_load_message(2, "2:1:2023", 3.0),
        make_heavy_load_message(3, "1:1:2024"),
        make_heavy_load_message(4, "3:1:2023", 1.0),
    )
    assert job.read().count() == 3
    deliver_and_run_job(
        job,
        make_heavy_load_message(1, "31:12:2022"),
        make_heavy_load_message(5, "1:1:2023"),
        make_heavy_load_message(6, "2:1:2023"),
        make_heavy_load_message(7, "31:12:2023"),
    )
    assert rows_of(job.read().drop("site_name")) == [
        (date(2022, 12, 31), date(2023, 1, 2), 4, 3.0),
        (date(2023, 12, 31), date(2024, 1, 1), 2, 2.0),
    ]


@pytest.mark.parametrize(
    "job_class, table", [(LatestVersions, "versions"), (HeavyEpisodes, "episodes")]
)
def test_single_message_rewrites_only_its_month_partition(
    spark, tmp_path, job_class, table
):
    job = job_class(spark, str(tmp_path))
    deliver_and_run_job(
        job,
        *(
            make_message(month, date_text=f"1:{month}:2020", aod_500nm=2.0)
            for month in range(1, 13)
        ),
    )
    existing_revisions = set(tmp_path.glob(f"{table}/revision=*"))
    deliver_and_run_job(job, make_message(20, date_text="9:3:2020", aod_500nm=2.0))
    (new_revision,) = set(tmp_path.glob(f"{table}/revision=*")) - existing_revisions
    assert (
        rows_of(spark.read.parquet(str(new_revision)), "year_month"),
        job.read().count(),
    ) == ([(202003,)] * 2, 13)

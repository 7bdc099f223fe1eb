"""Test the invariants of incrementally merging the change feed into stored tables."""

from datetime import date, timedelta

import pytest

from hazemart.plans.history import ObservationHistory
from hazemart.plans.incremental import (
    DimensionKeyStore,
    MonthlySummary,
    ObservationStore,
)
from tests.messages import MONDAY, make_feed_df, make_message
from tests.support import rows_of

REVISION = make_message(1, issued_hour=5, aod_1240nm=0.05)
WITHDRAWAL = make_message(
    2, issued_hour=5, change_kind="withdraw", date_text="01:06:2020"
)
OUTDATED_MESSAGES = [
    make_message(3, aod_500nm=0.9),
    make_message(4, date_text="1:6:2020"),
    make_message(5, change_kind="test"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (1, "Inland", "31:12:2023", 0.1),
        (2, "Inland", "31:12:2023", 0.2),
        (3, "Inland", "1:6:2020", 0.3),
        (4, "Coast", "1:6:2010", 0.4),
        (5, None, "1:6:2010", 0.4),
    ]
    schema = "src_row long, site_name string, date_text string, aod_500nm double, instrument_no long"
    return spark.createDataFrame([(*row, None) for row in rows], schema)


@pytest.mark.parametrize(
    "feeds",
    [
        [[REVISION, WITHDRAWAL], OUTDATED_MESSAGES, OUTDATED_MESSAGES],
        [OUTDATED_MESSAGES, [REVISION, WITHDRAWAL, REVISION]],
    ],
)
def test_merge_is_idempotent_and_order_independent(spark, raw, tmp_path, feeds):
    store = ObservationStore(spark, str(tmp_path))
    store.initialize(raw)
    for messages in feeds:
        store.merge(make_feed_df(spark, *messages))
    assert rows_of(
        store.read(), "obs_date", "message_id", "aod_500nm", "aod_1240nm"
    ) == [
        (date(2010, 6, 1), None, 0.4, None),
        (date(2023, 12, 31), 1, 0.5, 0.05),
    ]
    assert rows_of(store.quarantined(), "from_feed", "row_id", "reason") == [
        (0, 5, "no_site_name"),
        (1, 5, "unknown_change_kind"),
    ]
    assert len(list(tmp_path.glob("observations/*/shelf=2010"))) == 1


def test_refresh_updates_only_affected_months_and_drops_empty_ones(
    spark, raw, tmp_path
):
    store = ObservationStore(spark, f"{tmp_path}/store")
    summary = MonthlySummary(spark, f"{tmp_path}/summary", store)
    store.initialize(raw)
    summary.rebuild()
    assert summary.read().count() == 3
    feed_df = make_feed_df(spark, REVISION, WITHDRAWAL)
    store.merge(feed_df)
    summary.refresh(feed_df)
    assert rows_of(summary.read()) == [
        (2010, 6, 1, 1, 0.4, False),
        (2023, 12, 1, 1, 0.5, True),
    ]


def test_extend_assigns_sequential_surrogate_keys_and_is_idempotent(
    spark, raw, tmp_path
):
    key_store = DimensionKeyStore(spark, str(tmp_path))
    key_store.extend(raw, "src_row")
    initial_keys = rows_of(key_store.read())
    feed_df = make_feed_df(
        spark,
        REVISION,
        make_message(7, site_name="Bay", date_text="1:1:2000"),
        make_message(6, site_name="Cape"),
    )
    new_keys = [
        ("date", "2000-01-01", 4, 2),
        ("site", "Cape", 3, 2),
        ("site", "Bay", 4, 2),
        ("wavelength", "1240", 2, 2),
    ]
    for _ in range(2):
        key_store.extend(feed_df, "message_id")
        assert rows_of(key_store.read()) == sorted(initial_keys + new_keys)


def test_history_supports_point_in_time_queries(spark, raw, tmp_path):
    def at_hour(hour):
        return MONDAY + timedelta(hours=hour)

    simultaneous_messages = [
        make_message(1, 1, 1, aod_500nm=0.7),
        make_message(2, 0, 2, aod_500nm=0.8),
    ]
    later_messages = [
        make_message(3, 5, 1, change_kind="withdraw"),
        make_message(4, 3, 70),
        make_message(5, 99, 1, aod_1240nm=0.1),
    ]
    history = ObservationHistory(spark, str(tmp_path))
    history.rebuild(
        raw.filter("src_row < 3"),
        make_feed_df(spark, *simultaneous_messages, *later_messages, *later_messages),
    )
    assert rows_of(
        history.read(),
        "version_no",
        "message_id",
        "known_from",
        "known_to",
        "aod_500nm",
    ) == [
        (1, None, None, at_hour(2), 0.2),
        (2, 1, at_hour(2), at_hour(6), 0.7),
        (3, 3, at_hour(6), at_hour(100), None),
        (4, 5, at_hour(100), None, 0.5),
    ]
    snapshots = [
        rows_of(history.as_of(at_hour(hour)), "aod_500nm", "aod_1240nm")
        for hour in (1, 2, 80, 100)
    ]
    assert snapshots == [[(0.2, None)], [(0.7, None)], [], [(0.5, 0.1)]]

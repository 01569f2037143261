"""Streaming results do not depend on arrival order, batch boundaries, redelivery or stops."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from shoptide.cli import main
from shoptide.codes import PAIR_KEYS
from shoptide.ml.forest import ForestSettings, fit_forest, save_forest, score_pairs
from shoptide.operators import joins
from shoptide.operators.activity import complete_actions
from shoptide.operators.demographics import purchases
from shoptide.operators.features import scoring_features
from shoptide.plans import live
from shoptide.plans.models import load_examples
from shoptide.session import settings
from shoptide.sources.schemas import FEED, LOG, PROFILES
from shoptide.sources.tables import Tables
from shoptide.streaming.activity import LivePairActivity, MerchantHours
from shoptide.streaming.boards import (
    BuyerSharesBoard,
    HotItemsBoard,
    YoungMerchantsBoard,
)
from shoptide.streaming.buyers import LiveNewBuyers, LivePairScores
from shoptide.streaming.carts import EVENTS_SCHEMA, CartOutcomes, match_carts
from shoptide.streaming.feed import FeedJob, read_feed
from shoptide.streaming.landing import LogLanding
from tests import hostile
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    stopping,
    write_parquet,
)

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2023, 11, 11, 12)
# Each job, the stored table that it needs, and its result in SQL.
TABLE_JOBS = [
    (HotItemsBoard, (), live.FEED_HOT_ITEMS_SQL),
    (YoungMerchantsBoard, ("profiles",), live.FEED_YOUNG_MERCHANTS_SQL),
    (BuyerSharesBoard, ("profiles",), live.FEED_BUYER_DEMOGRAPHICS_SQL),
    (LivePairActivity, (), live.FEED_PAIR_ACTIVITY_SQL),
    (MerchantHours, (), live.MERCHANT_HOURS_SQL),
    (LiveNewBuyers, ("log",), live.FEED_NEW_BUYERS_SQL),
    (CartOutcomes, (), live.CART_OUTCOMES_SQL),
]


class StreamHarness:
    """Delivers files into a folder, and runs jobs over it with one batch per file."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def deliver(self, records: list[tuple]) -> None:
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", records, FEED
        )

    def run(self, job: FeedJob):
        feed = read_feed(job.spark, str(self.folder), files_per_batch=1)
        return job.run(feed, state_partitions=2)


@pytest.fixture
def collector(tmp_path):
    return StreamHarness(tmp_path / "feed")


@pytest.fixture(scope="module")
def deliveries():
    """Three deliveries in no order of time, with records repeated within and across them."""
    records = hostile.tables()["log_feed"]
    return [records[0::3], records[1::3], records[2::3] + records[:50]]


def expect_stream_stop():
    return pytest.raises(StreamingQueryException, match="Stopped")


def make_feed_record(
    number, item=1, day="1111", action=2, acted_at=NOON, received_at=NOON, seller=100
):
    return number, received_at, acted_at, 1, item, 1, seller, 1, day, action


@pytest.mark.parametrize(
    ("job_type", "inputs", "sql"),
    TABLE_JOBS,
    ids=[job.__name__ for job, *_ in TABLE_JOBS],
)
def test_a_job_resumes_wherever_it_is_stopped(
    spark, hostile_data, collector, deliveries, tmp_path, job_type, inputs, sql
):
    def run_anew():
        stored = [getattr(Tables(spark, hostile_data), name) for name in inputs]
        return collector.run(job_type(spark, str(tmp_path / "job"), *stored))

    collector.deliver(deliveries[0])
    first = rows(run_anew())
    collector.deliver(deliveries[1])
    with stopping("version=1"), expect_stream_stop():
        run_anew()
    while not list(tmp_path.glob("job/table/*/version=1")):
        with stopping("version=1", after_writing=True), expect_stream_stop():
            run_anew()
    collector.deliver(deliveries[2])
    final = run_anew()
    assert_matches_sql(final, hostile_data, sql)
    assert first and first != rows(final)


def test_landing_appends_each_record_once(
    spark, hostile_data, collector, deliveries, tmp_path
):
    job = LogLanding(spark, str(tmp_path / "job"))
    assert rows(job.read()) == []
    for delivery in deliveries:
        collector.deliver(delivery)
        command = [
            "stream-log",
            str(collector.folder),
            job.folder,
            "--state-partitions",
            "2",
        ]
        assert main(command) == 0
    assert_matches_sql(job.read(), hostile_data, live.LANDED_LOG_SQL)


def test_an_item_off_the_board_keeps_its_count(spark, collector, tmp_path):
    job = HotItemsBoard(spark, str(tmp_path / "job"), k=1)
    collector.deliver(
        [
            make_feed_record(1, item=5),
            make_feed_record(2, item=6),
            make_feed_record(3, item=6),
        ]
    )
    assert rows(collector.run(job)) == [(1, 6, 2)]
    collector.deliver(
        [
            make_feed_record(3, item=6),
            make_feed_record(4, item=5),
            make_feed_record(5, item=5),
        ]
    )
    assert rows(collector.run(job)) == [(1, 5, 3)]


def test_a_running_job_publishes_after_each_batch(spark, collector, tmp_path):
    job = HotItemsBoard(spark, str(tmp_path / "job"))
    (query,) = job.start(
        read_feed(spark, str(collector.folder)), "0 seconds", state_partitions=2
    )
    try:
        for number in (1, 2):
            collector.deliver([make_feed_record(number)])
            query.processAllAvailable()
            assert rows(job.read()) == [(1, 1, number)]
    finally:
        query.stop()


def test_a_late_earlier_purchase_withdraws_a_new_buyer(
    spark, table, collector, tmp_path
):
    job = LiveNewBuyers(spark, str(tmp_path / "job"), table([], LOG))
    collector.deliver([make_feed_record(1)])
    assert rows(collector.run(job)) == [(1, 100, 1, NOON)]
    collector.deliver([make_feed_record(2, day="1105")])
    assert rows(collector.run(job)) == []


def test_a_late_purchase_settles_carts_up_to_24_hours_old(spark, collector, tmp_path):
    tick = timedelta(microseconds=1)
    day = timedelta(hours=24)
    ages = [day + tick, day, timedelta(0), -tick]
    job = CartOutcomes(spark, str(tmp_path / "job"))
    collector.deliver(
        [
            make_feed_record(n, action=1, acted_at=NOON - age)
            for n, age in enumerate(ages)
        ]
    )
    assert [bought_at for *_, bought_at in rows(collector.run(job))] == [None] * 4
    collector.deliver([make_feed_record(9, received_at=NOON + 4 * day)])
    assert [bought_at for *_, bought_at in rows(collector.run(job))] == [
        None,
        NOON,
        NOON,
        None,
    ]


def test_a_batch_of_carts_reads_only_the_days_in_reach(spark, collector, tmp_path):
    job = CartOutcomes(spark, str(tmp_path / "job"))
    day = timedelta(hours=24)
    cart = make_feed_record(1, action=1, acted_at=NOON + day)
    purchase = make_feed_record(2, acted_at=NOON + 2 * day)
    collector.deliver([cart, purchase])
    collector.run(job)
    (far,) = tmp_path.glob(
        f"job/events/*/*/bucket={(NOON - EPOCH).days % 366 + 2}/*.parquet"
    )
    far.write_bytes(b"unreadable")
    collector.deliver([make_feed_record(3, action=1)])
    assert [bought_at for *_, bought_at in rows(collector.run(job))] == [
        NOON + 2 * day,
        None,
    ]


def test_a_batch_writes_only_the_merchants_that_it_changes(
    spark, table, collector, tmp_path
):
    job = YoungMerchantsBoard(spark, str(tmp_path / "job"), table([], PROFILES), k=1)
    collector.deliver(
        [
            make_feed_record(n, seller=seller)
            for n, seller in enumerate([5, 5, None, 6, 7])
        ]
    )
    assert rows(collector.run(job)) == [(1, 5, 2)]
    collector.deliver(
        [make_feed_record(8, seller=None), make_feed_record(9, seller=None)]
    )
    assert rows(collector.run(job)) == [(1, None, 3)]
    assert job.totals.changes.read([1]).count() == 1


def test_every_record_is_counted_in_an_hour_or_set_aside(
    spark, collector, deliveries, tmp_path
):
    job = MerchantHours(spark, str(tmp_path / "job"))
    for delivery in deliveries:
        collector.deliver(delivery)
    counted = sum(row.n_actions for row in collector.run(job).collect())
    aside = job.read_set_aside().collect()
    assert counted + len(aside) == len(
        {number for each in deliveries for number, *_ in each}
    )
    assert {row.reason for row in aside} == {"no_time", "no_merchant", "late"}


def test_hours_ignore_the_time_zone(spark, collector, tmp_path):
    skipped_in_berlin = datetime(2023, 3, 26, 2, 30)
    collector.deliver(
        [make_feed_record(1, acted_at=skipped_in_berlin, received_at=skipped_in_berlin)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        hours = rows(collector.run(MerchantHours(spark, str(tmp_path / "job"))))
    assert hours == [(100, datetime(2023, 3, 26, 2), 1, 1, 1)]


def test_carts_ignore_the_time_zone(spark, table):
    moments = [datetime(2023, 3, 26, *time) for time in [(1, 0), (2, 50), (3, 10)]]
    events = [(n, 1, 1, moment, 2 if n else 1) for n, moment in enumerate(moments)]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert rows(match_carts(table(events, EVENTS_SCHEMA))) == [
            (0, 1, 1, *moments[:2])
        ]


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["good hashes", "colliding hashes"]
)
def test_live_scores_equal_batch_scores(
    spark, hostile_data, collector, deliveries, tmp_path, monkeypatch, colliding
):
    if colliding:
        # All pairs of a merchant collide, and the last batch brings only a few users.
        monkeypatch.setattr(joins, "key_hash", lambda on: xxhash64(on[-1]))
        deliveries = [deliveries[0], deliveries[1] + deliveries[2], deliveries[0][:5]]
    tables = Tables(spark, hostile_data)
    model_path = str(tmp_path / "model")
    forest = fit_forest(load_examples(spark, hostile_data), ForestSettings(trees=3))
    save_forest(spark, forest, model_path)

    def run_anew():
        job = LivePairScores(
            spark, str(tmp_path / "job"), model_path, tables.log, tables.profiles
        )
        return collector.run(job)

    for delivery in deliveries:
        collector.deliver(delivery)
    with stopping("table/changes/version=1"), expect_stream_stop():
        run_anew()
    actions = complete_actions(tables.feed.distinct()).select(*LOG.names)
    features = scoring_features(
        purchases(actions), tables.log.union(actions), tables.profiles
    )
    expected = rows(
        score_pairs(forest, features).select(*PAIR_KEYS, "total_logs", "prob")
    )
    assert len({prob for *_, prob in expected}) > 1
    assert_same_rows(run_anew().collect(), expected)


def test_live_scores_are_empty_without_training_rows(spark, empty_data):
    scores = live.stream_pair_scores(spark, empty_data)
    assert scores.columns == [*PAIR_KEYS, "total_logs", "prob"] and rows(scores) == []


def test_the_whole_live_job_trains_and_scores_every_buyer(spark, hostile_data):
    tables = Tables(spark, hostile_data)
    actions = complete_actions(tables.feed.distinct()).select(*LOG.names)
    features = scoring_features(
        purchases(actions), tables.log.union(actions), tables.profiles
    )
    scored = score_pairs(fit_forest(load_examples(spark, hostile_data)), features)
    expected = rows(scored.select(*PAIR_KEYS, "total_logs", "prob"))
    assert len({prob for *_, prob in expected}) > 1
    assert_same_rows(live.stream_pair_scores(spark, hostile_data).collect(), expected)


def test_the_live_job_scores_with_a_forest_kept_in_a_table(
    spark, hostile_data, monkeypatch
):
    monkeypatch.setattr("shoptide.ml.forest.FEW_ROWS", 0)
    test_the_whole_live_job_trains_and_scores_every_buyer(spark, hostile_data)

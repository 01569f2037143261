"""Tests that query results are unaffected by repeated executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from shoptide.plans import affinity, features, live, models, popularity
from tests.support import assert_same_rows


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Repeatedly drop all shuffle output and cached blocks, with exponential backoff."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_executor_state() -> None:
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                env.blockManager().master().removeRdd(rdd_id, False)
            delay_seconds *= 1.3

    thread = Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.filterwarnings("error::pytest.PytestUnhandledThreadExceptionWarning")
@pytest.mark.parametrize(
    "query",
    [
        popularity.full_item_ranking,
        features.pair_activity_refresh,
        affinity.copurchase_item_groups,
        models.repeat_buyer_scores,
        live.stream_pair_activity,
    ],
)
def test_executor_loss_does_not_change_results(spark, sample_data, query):
    expected = query(spark, sample_data).collect()
    with losing_executors(spark):
        actual = query(spark, sample_data).collect()
    assert_same_rows(actual, expected)

"""Tests that jobs produce the same result when shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from hemicycle.cli import discover_commands
from tests.support import assert_matches_definition

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> None:
        failure_count = 0
        while failure_count < NUM_FAILURES and not stop_event.wait(0.15):
            if spark.sparkContext.statusTracker().getActiveStageIds():
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                failure_count += 1

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["absence_streaks", "voting_blocs", "stream_live_tallies"]
)
def test_lost_shuffle_output_does_not_change_results(spark, as_if_large, odd, name):
    with losing_shuffle_output(spark):
        assert_matches_definition(discover_commands()[name](spark, odd), name, odd)

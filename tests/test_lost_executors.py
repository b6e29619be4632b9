"""Verify that job results are unchanged when executor shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from gridtally.jobs import JOBS
from tests.comparing import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_LOSSES = 3


def lose_shuffle_output(spark) -> None:
    """Simulate executor loss by unregistering all shuffle output on the local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losing_shuffle_output(spark):
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(0.4):
                lose_shuffle_output(spark)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "combine_raw_exports",
        "merge_reading_updates",
        "sort_readings",
        "carbon_duration_curve",
        "runs_by_size_api",
    ],
)
def test_job_recovers_from_lost_shuffle_output(spark, small_data, as_if_large, name):
    with losing_shuffle_output(spark):
        result_df = JOBS[name](spark, small_data)
    lose_shuffle_output(spark)
    assert_matches_sql(result_df, JOBS[name], small_data)

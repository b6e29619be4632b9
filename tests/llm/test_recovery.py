"""Results must not change when executors lose their shuffle output."""

import threading

import pytest

from gridtally.llm.jobs import near_copy_groups, packed_pieces, source_mix
from tests.comparing import assert_rows_equal
from tests.test_lost_executors import NUM_EXECUTOR_LOSSES, lose_shuffle_output


@pytest.mark.parametrize("job", [near_copy_groups, source_mix, packed_pieces])
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_data, job):
    expected = job(spark, small_data).collect()
    failure_timers = [
        threading.Timer(1 + index, lose_shuffle_output, [spark])
        for index in range(NUM_EXECUTOR_LOSSES)
    ]
    for timer in failure_timers:
        timer.start()
    result = job(spark, small_data)
    assert_rows_equal(result, expected)
    for timer in failure_timers:
        timer.join()
    lose_shuffle_output(spark)
    assert_rows_equal(result, expected)

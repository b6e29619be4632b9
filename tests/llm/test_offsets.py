from itertools import accumulate

from pyspark.sql import functions as F

from gridtally.llm.offsets import shuffle_position, with_offsets
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal


def test_offsets_are_running_totals_per_group_with_tiebreaker(spark, as_if_large):
    rows = [
        (group, index // 3 / 40, index, index % 7)
        for group in ("a", None)
        for index in range(120)
    ]
    df = make_dataframe(
        spark, "group string, place double, index int, size long", rows[::-1]
    )
    totals = list(accumulate((index % 7 for index in range(120)), initial=0))
    actual = with_offsets(df, "at", ["group"], F.col("place"), ["index"], "size")
    assert_rows_equal(actual, [(*row, totals[row[2]]) for row in rows])


def test_single_group_is_distributed_evenly_across_partitions(spark, as_if_large):
    ranked = with_offsets(spark.range(8000), "rank", [], shuffle_position("id")).select(
        "rank", F.spark_partition_id()
    )
    ranks, partition_ids = zip(*ranked.collect())
    assert sorted(ranks) == list(range(8000))
    assert max(map(partition_ids.count, set(partition_ids))) < 8000 / 3

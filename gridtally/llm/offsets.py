"""Running totals within arbitrarily large groups, ordered by a sort key uniformly distributed over [0, 1).

A plain window would send each group to a single task. Instead, the key is range-partitioned into slices, a window
runs within each slice of a group, and the totals of the preceding slices are added. The result is independent of
the slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.tables import get_shuffle_partitions

_SLICES_PER_PARTITION = 4


def shuffle_position(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(2**53)


def with_offsets(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[str] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the number of preceding rows in the group, or the sum of their ``size_col`` if given.

    Rows are ordered by ``sort_key``, a value in [0, 1), and then by ``tiebreakers``. Null keys form their own group.
    ``df`` is evaluated twice, so it should be materialised or cheap to recompute.
    """
    slice_index = F.floor(
        sort_key * _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    sliced = df.select(
        F.struct(
            F.struct(F.lit(0), *group_cols).alias("group"), slice_index.alias("number")
        ).alias("slice"),
        F.struct(sort_key, *tiebreakers).alias("order"),
        (F.lit(1) if size_col is None else F.col(size_col)).alias("size"),
        F.struct("*").alias("row"),
    )
    slice_offsets = (
        sliced.groupBy("slice")
        .agg(F.sum("size").alias("size"))
        .select(
            "slice", _preceding_size_sum("slice.group", "slice.number").alias("start")
        )
    )
    row_offsets = sliced.join(slice_offsets, "slice").select(
        "row", (F.col("start") + _preceding_size_sum("slice", "order")).alias("at")
    )
    return row_offsets.select(
        F.col("row").withField(output_col, F.col("at")).alias("row")
    ).select("row.*")


def _preceding_size_sum(partition_col: str, order_col: str) -> Column:
    preceding_rows = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(preceding_rows))

"""Row positions, ranks and running totals for tables and groups too large to sort in one task.

A window function processes each group in a single task. These operators use range partitioning instead,
which Spark balances regardless of skew, then add each partition's starting offset. A slice is the part
of one group within one range partition. Sorted rows are checkpointed because range boundaries are
sampled, so recomputing them could move rows between partitions.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.operators.joins import LookupTable
from gridtally.workspace import checkpoint, checkpoint_and_measure

Order = Sequence[Column | str]

# Row count up to which sorting in a single task is acceptable.
WINDOW_ROWS = 100_000

_GROUP_BUCKETS = 16_384
_MAX_SKEW_FACTOR = 4


def position_over(window: WindowSpec) -> Column:
    """Return the zero-based row number in a window. Use for groups bounded by the calendar or a fixed value set."""
    return F.row_number().over(window).cast("long") - 1


def with_positions(rows: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``rows`` and add a consecutive, zero-based ``position``. The result stays sorted."""
    rows, measures = checkpoint_and_measure(rows, size=F.count("*"))
    if measures["size"] > WINDOW_ROWS:
        return _positions_by_range(rows, order_by)
    return (
        rows.coalesce(1)
        .sortWithinPartitions(*order_by)
        .withColumn("position", F.monotonically_increasing_id())
    )


def with_scan_positions(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add positions like ``with_positions`` to rows read directly from a scan, with any number of duplicates."""
    return _positions_by_range(_with_scan_ids(rows), [*order_by, "scan_id"]).drop(
        "scan_id"
    )


def with_group_positions(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    weight: str | None = None,
    next_of: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``: the number of preceding rows in the group, or the sum of their ``weight``.

    For each column in ``next_of``, ``next_NAME`` holds its value in the group's next row. Group sizes are
    checked first, and only groups that may be too large for a window use the slower range-partitioned path.
    """
    rows, measures = checkpoint_and_measure(rows, size=F.count("*"))
    size = F.lit(1) if weight is None else F.col(weight)
    group_window = Window.partitionBy(*group_keys).orderBy(*order_by)
    lead_cols = {f"next_{name}": F.lead(name).over(group_window) for name in next_of}
    window_cols = {"position": _exclusive_prefix_sum(size, group_window), **lead_cols}
    if measures["size"] <= WINDOW_ROWS:
        return rows.coalesce(1).withColumns(window_cols)

    # Count rows per hash bucket rather than per group to minimize the shuffle.
    bucket = F.pmod(F.xxhash64(*group_keys), _GROUP_BUCKETS)
    skew_threshold = max(
        WINDOW_ROWS, _MAX_SKEW_FACTOR * measures["size"] / _GROUP_BUCKETS
    )
    hot_buckets = [
        row[0]
        for row in rows.groupBy(bucket)
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    ]
    if not hot_buckets:
        return rows.withColumns(window_cols)
    hot_rows = _group_positions_by_range(
        rows.filter(bucket.isin(hot_buckets)), group_keys, order_by, size, next_of
    )
    return (
        rows.filter(~bucket.isin(hot_buckets))
        .withColumns(window_cols)
        .unionByName(hot_rows)
    )


def with_scan_ranks(
    rows: DataFrame, group_keys: Sequence[str], value: str, tiebreakers: Order
) -> DataFrame:
    """Rank rows read directly from a scan by a non-null numeric column within each group, in a single shuffle.

    Adds a zero-based ``position``, ``rank`` (the number of rows with a lower ``value``) and ``group_size``.
    Any number of rows may tie: per-slice statistics propagate their rank across partition boundaries.
    """
    count_ties_udf = F.arrow_udf(_count_preceding_ties, "long").asNondeterministic()
    sorted_rows = _with_scan_ids(rows).orderBy(
        *group_keys, value, *tiebreakers, "scan_id"
    )
    partitioned = _checkpoint_with_range_ids(
        sorted_rows.select(*rows.columns, count_ties_udf(value).alias("equal_before"))
    )

    row_id = F.col("row_id")
    slice_start = F.col("slice_start")
    group_window = Window.partitionBy(*group_keys).orderBy("range_id")
    is_boundary_tie = F.lag("highest").over(group_window) == F.col("lowest")
    slice_stats = (
        partitioned.groupBy("range_id", *group_keys)
        .agg(
            F.count("*").alias("slice_size"),
            F.min(row_id).alias("first_id"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.greatest(
                F.max(row_id - F.col("equal_before")) - F.min(row_id), F.lit(0)
            ).alias("below_highest"),
        )
        .withColumn("slice_start", _exclusive_prefix_sum("slice_size", group_window))
        .withColumn(
            "highest_rank",
            F.min(slice_start + F.col("below_highest")).over(
                Window.partitionBy(*group_keys, "highest")
            ),
        )
        .select(
            "range_id",
            *group_keys,
            "lowest",
            F.when(is_boundary_tie, F.lag("highest_rank").over(group_window))
            .otherwise(slice_start)
            .alias("lowest_rank"),
            (slice_start - F.col("first_id")).alias("shift"),
            F.sum("slice_size")
            .over(Window.partitionBy(*group_keys))
            .alias("group_size"),
        )
    )
    position = row_id + F.col("shift")
    rank = F.when(F.col(value) == F.col("lowest"), F.col("lowest_rank")).otherwise(
        position - F.col("equal_before")
    )
    ranked = LookupTable(slice_stats, ["range_id", *group_keys]).attach(partitioned)
    return ranked.select(
        *rows.columns, position.alias("position"), rank.alias("rank"), "group_size"
    )


def _count_preceding_ties(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Count the consecutive equal values immediately preceding each value in a partition."""
    last_value, last_run_length = np.nan, 0
    for batch in filter(len, batches):
        values = batch.to_numpy(zero_copy_only=False)
        index = np.arange(len(batch))
        is_run_start = values != np.append(last_value, values[:-1])
        preceding_ties = index - np.maximum.accumulate(
            np.where(is_run_start, index, -last_run_length)
        )
        last_value = values[-1]
        last_run_length = preceding_ties[-1] + 1
        yield pa.array(preceding_ties)


def _exclusive_prefix_sum(size: Column | str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_scan_ids(rows: DataFrame) -> DataFrame:
    """Add ``scan_id`` in scan order. It is stable across task retries and lets duplicates span range partitions."""
    return rows.withColumn("scan_id", F.monotonically_increasing_id())


def _checkpoint_with_range_ids(sorted_rows: DataFrame) -> DataFrame:
    id_cols = {
        "range_id": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_rows.withColumns(id_cols))


def _positions_by_range(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add a per-partition offset to the row IDs. Offsets are literals because a join could break the sort order."""
    partitioned = _checkpoint_with_range_ids(rows.orderBy(*order_by))
    range_stats = partitioned.groupBy("range_id").agg(
        F.count("*").alias("size"), F.min("row_id").alias("first_id")
    )
    summary = sorted(range_stats.collect())
    starts = accumulate((entry.size for entry in summary), initial=0)
    offsets = {
        entry.range_id: start - entry.first_id for entry, start in zip(summary, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        *rows.columns,
        F.expr(f"row_id + array({offsets_sql})[range_id]").alias("position"),
    )


def _group_positions_by_range(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    size: Column,
    next_of: Sequence[str],
) -> DataFrame:
    """Apply the window per slice, propagating offsets and lead values across slice boundaries."""
    partitioned = _checkpoint_with_range_ids(rows.orderBy(*group_keys, *order_by))
    # Wrapping the key in a struct makes the join null-safe.
    slice_key = F.struct("range_id", *group_keys).alias("slice")
    lead_struct = F.struct("row_id", *next_of)
    group_window = Window.partitionBy(*group_keys).orderBy("range_id")
    slice_stats = (
        partitioned.groupBy("range_id", *group_keys)
        .agg(F.sum(size).alias("slice_size"), F.min(lead_struct).alias("first_row"))
        .select(
            slice_key,
            _exclusive_prefix_sum("slice_size", group_window).alias("slice_start"),
            F.lead("first_row").over(group_window).alias("row_after_slice"),
        )
    )
    slice_window = Window.partitionBy("slice").orderBy("row_id")
    position = (F.col("slice_start") + _exclusive_prefix_sum(size, slice_window)).alias(
        "position"
    )
    next_row = F.coalesce(F.lead(lead_struct).over(slice_window), "row_after_slice")
    lead_cols = [next_row[name].alias(f"next_{name}") for name in next_of]
    return (
        partitioned.select("*", slice_key)
        .join(slice_stats, "slice")
        .select(*rows.columns, position, *lead_cols)
    )

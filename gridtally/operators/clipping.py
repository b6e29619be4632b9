"""Sigma clipping: iteratively removing outliers far from their group's mean until convergence."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.numbers import TOLERANCE
from gridtally.operators.joins import LookupTable, union_all
from gridtally.workspace import checkpoint

# Groups with more rows than this are pre-aggregated into distinct values and their counts.
LARGE_GROUP = 50_000

# Groups with up to this many values (16 MB including their counts) are clipped within a single task.
TASK_VALUES = 1_000_000

_RESULT_SCHEMA = "rounds int, kept bigint, dropped bigint, mean double, stddev double"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "rounds": pa.int32(),
        "kept": pa.int64(),
        "dropped": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
    }
)


def sigma_clipped_stats(
    rows: DataFrame, group_keys: Sequence[str], value: str, deviations: float = 3.0
) -> DataFrame:
    """Sigma-clip each group and return its ``rounds``, ``kept``, ``dropped``, ``mean`` and ``stddev``.

    Each round permanently drops values more than ``deviations`` sample standard deviations from the
    mean of the remaining values; ``rounds`` counts those that dropped something. Rounded measurements
    have low cardinality, so even a very large group can usually be clipped within a single task.
    High-cardinality groups stay distributed and take one aggregation per round.
    """
    if deviations < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could drop every value"
        )
    values = rows.select(*group_keys, F.col(value).alias("value")).filter(
        F.col("value").isNotNull()
    )
    large_groups = LookupTable(
        values.groupBy(*group_keys).count().filter(F.col("count") > LARGE_GROUP),
        group_keys,
    )
    large_group_values, small_group_values = large_groups.split(values)
    results = [
        _clip_within_tasks(
            small_group_values.withColumn("copies", F.lit(1)), group_keys, deviations
        )
    ]
    if large_groups.row_count:
        value_counts = checkpoint(
            large_group_values.groupBy(*group_keys, "value").agg(
                F.count("*").alias("copies")
            )
        )
        group_sizes = value_counts.groupBy(*group_keys).agg(
            F.count("*").alias("distinct"), F.sum("copies").alias("size")
        )
        high_cardinality = LookupTable(
            group_sizes.filter(F.col("distinct") > TASK_VALUES), group_keys
        )
        results.append(
            _clip_within_tasks(
                high_cardinality.split(value_counts)[1], group_keys, deviations
            )
        )
        if high_cardinality.row_count:
            results += _clip_across_tasks(
                high_cardinality.matching(values),
                high_cardinality.table,
                group_keys,
                deviations,
            )
    return union_all(results)


def _clip_within_tasks(
    values: DataFrame, group_keys: Sequence[str], deviations: float
) -> DataFrame:
    schema = StructType(
        [*values.select(*group_keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    grouped = values.groupBy(*group_keys).agg(
        F.collect_list(F.struct("value", "copies")).alias("values")
    )
    return grouped.mapInArrow(partial(_clip_batches, deviations), schema)


def _clip_batches(
    deviations: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clipped = [
            _clip(*map(np.asarray, entries.values.flatten()), deviations)
            for entries in batch["values"]
        ]
        keys = batch.drop_columns("values")
        columns = [*keys.columns, *pa.array(clipped, _ARROW_RESULT_TYPE).flatten()]
        yield pa.record_batch(
            columns, names=[*keys.column_names, *_ARROW_RESULT_TYPE.names]
        )


def _clip(
    values: np.ndarray, counts: np.ndarray, deviations: float
) -> tuple[int, int, int, float, float | None]:
    total_count, rounds = counts.sum(), 0
    while True:
        kept_count = counts.sum()
        mean = values @ counts / kept_count
        stddev = (
            np.sqrt((values - mean) ** 2 @ counts / (kept_count - 1))
            if kept_count > 1
            else None
        )
        is_inlier = np.abs(values - mean) <= deviations * (stddev or 0.0) + TOLERANCE
        if is_inlier.all():
            return rounds, kept_count, total_count - kept_count, mean, stddev
        values = values[is_inlier]
        counts = counts[is_inlier]
        rounds = rounds + 1


def _clip_across_tasks(
    values: DataFrame,
    group_sizes: DataFrame,
    group_keys: Sequence[str],
    deviations: float,
) -> Iterator[DataFrame]:
    """Yield stats for the groups that converge in each round, tracking inliers by lower and upper bounds."""
    values = checkpoint(values)
    bounds = LookupTable(
        group_sizes.withColumns({"low": F.lit(-np.inf), "high": F.lit(np.inf)}),
        group_keys,
    )
    max_distance = deviations * F.zeroifnull("stddev") + TOLERANCE
    low = F.col("mean") - max_distance
    high = F.col("mean") + max_distance
    converged = (F.col("least") >= low) & (F.col("greatest") <= high)
    rounds = 0
    while bounds.row_count:
        inliers = bounds.attach(values).filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        stats = checkpoint(
            inliers.groupBy(*group_keys, "size").agg(
                F.count("*").alias("kept"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("stddev"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            )
        )
        dropped = (F.col("size") - F.col("kept")).alias("dropped")
        yield stats.filter(converged).select(
            *group_keys,
            F.lit(rounds).alias("rounds"),
            "kept",
            dropped,
            "mean",
            "stddev",
        )
        next_bounds = [
            F.greatest(low, "least").alias("low"),
            F.least(high, "greatest").alias("high"),
        ]
        bounds = LookupTable(
            stats.filter(~converged).select(*group_keys, "size", *next_bounds),
            group_keys,
        )
        rounds += 1

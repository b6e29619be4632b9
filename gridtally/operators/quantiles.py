"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import log_bin
from gridtally.operators.joins import LookupTable
from gridtally.operators.ordering import with_group_positions


def exact_quantiles(
    rows: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and one linearly interpolated quantile per named probability for each group.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. To avoid that, the first pass
    builds a histogram to find the bins containing the target ranks, and the second sorts only those bins.
    """
    value = F.col(value_col)
    binned = rows.filter(value.isNotNull()).select(
        *group_keys, value_col, log_bin(value).alias("bin")
    )
    ranks = {
        name: (F.col("value_count") - 1) * float(probability)
        for name, probability in probabilities.items()
    }

    target_bins = LookupTable(
        _find_rank_bins(binned, group_keys, ranks.values()), [*group_keys, "bin"]
    )
    counts = (
        target_bins.attach(binned)
        .groupBy(*target_bins.table.columns, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_group_positions(
        counts, target_bins.keys, [value_col], weight="copies"
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("bin_start") + F.col("position") <= rank, value))

    def interpolate(rank: Column) -> Column:
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return ranked.groupBy(*group_keys, "value_count").agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )


def _find_rank_bins(
    binned: DataFrame, group_keys: Sequence[str], ranks: Iterable[Column]
) -> DataFrame:
    """Return the bins containing the floor or ceiling of any of ``ranks``, with each bin's starting rank."""
    bin_size = F.col("count")
    bin_start = F.col("bin_start")
    group_window = Window.partitionBy(*group_keys)
    totals = {
        "bin_start": F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size,
        "value_count": F.sum(bin_size).over(group_window),
    }
    is_target_bin = reduce(
        or_, ((rank > bin_start - 1) & (rank < bin_start + bin_size) for rank in ranks)
    )
    return (
        binned.groupBy(*group_keys, "bin")
        .count()
        .withColumns(totals)
        .filter(is_target_bin)
        .drop("count")
    )


def approximate_quantiles(
    rows: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``value_count`` and, per named probability, a value from the group within ``rank_error`` of that rank.

    Runs in a single pass and shuffles only one bounded-size sketch per task and group.
    """
    # Double the accuracy because merging many sketches can slightly exceed the nominal error.
    sketch = F.percentile_approx(
        value_col, list(probabilities.values()), round(2 / rank_error)
    )
    estimates = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("value_count"), sketch.alias("estimates"))
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return estimates.select(*group_keys, "value_count", *quantile_cols)

"""Aggregates shared across jobs. All use partial aggregation before the shuffle, so hot keys don't cause skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.schema import CARBON, CFE, METRICS

_STATISTICS = {"mean": F.avg, "min": F.min, "max": F.max}

STAT_COLUMNS = [
    f"{metric}_{statistic}" for metric in METRICS for statistic in _STATISTICS
]


def metric_stats(
    statistics: Sequence[str] = tuple(_STATISTICS), metrics: Mapping[str, str] = METRICS
) -> list[Column]:
    """Return one aggregate per metric and statistic, named like ``carbon_mean``. Nulls are ignored per column."""
    return [
        _STATISTICS[statistic](column).alias(f"{metric}_{statistic}")
        for metric, column in metrics.items()
        for statistic in statistics
    ]


def report_means() -> list[Column]:
    """Return the means of both metrics, aliased to the column names used in monthly tables."""
    return [F.avg(CARBON).alias("carbon_intensity"), F.avg(CFE).alias("cfe")]


def spread_stats(value: Column | str) -> list[Column]:
    """Return ``mean``, sample ``stddev`` (null for a single value) and ``count`` aggregates."""
    return [
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.count(value).alias("count"),
    ]


def row_count() -> Column:
    """Count rows as ``row_count``."""
    return F.count("*").alias("row_count")


def unpivot_metrics(value_name: str, metrics: Mapping[str, str] = METRICS) -> Column:
    """Return a generator that emits one row per metric, with its name in ``metric`` and value in ``value_name``."""
    structs = (
        F.struct(F.lit(name).alias("metric"), F.col(column).alias(value_name))
        for name, column in metrics.items()
    )
    return F.inline(F.array(*structs))


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, plus any ``extra_aggs`` over the key's rows.

    Unlike a window function, this partially aggregates before the shuffle. Nulls sort lowest.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("winner"),
        *extra_aggs,
    )
    extra_columns = latest_df.columns[len(keys) + 1 :]
    return latest_df.select(*keys, "winner.*", *extra_columns).select(
        *df.columns, *extra_columns
    )

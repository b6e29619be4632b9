"""Resample raw readings into regular per-zone time series.

Readings are first aggregated to one value per zone and hour. This bounds the size of each zone-day and
zone-month regardless of the number of raw readings, so windows and arrays over them stay small.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtally.functions.periods import day_of, from_epoch_hour
from gridtally.schema import CARBON, METRICS, TIME, ZONE_HOUR

HOURS_PER_DAY = 24

_BLOCK_DAYS = 180


def hourly_means(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean ``carbon`` and ``cfe``, plus any ``extra_aggs``, for each zone and hour with readings."""
    return readings.groupBy(*ZONE_HOUR).agg(
        *(F.avg(column).alias(name) for name, column in METRICS.items()), *extra_aggs
    )


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return one row per zone and ``day`` with a ``profile`` array of 24 hourly carbon means, null where missing."""
    values = readings.filter(F.col(CARBON).isNotNull()).select(
        "zone_id", day_of(TIME).alias("day"), F.hour(TIME).alias("hour"), CARBON
    )
    means_sql = ", ".join(
        f"avg({CARBON}) FILTER (WHERE hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    return values.groupBy("zone_id", "day").agg(
        F.expr(f"array({means_sql})").alias("profile")
    )


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23, used to index a profile."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def series_window() -> WindowSpec:
    """Return the window for ``with_lookback``, partitioned by zone and block and ordered by ``epoch_hour``."""
    return Window.partitionBy("zone_id", "block").orderBy("epoch_hour")


def with_lookback(
    profiles: DataFrame, lookback_hours: int, window_cols: Mapping[str, Column]
) -> DataFrame:
    """Explode ``daily_profiles`` into one row per hour with non-null ``carbon``, and add ``window_cols``.

    ``window_cols`` are window functions over ``series_window()`` that look back at most ``lookback_hours``.
    Any additional columns in ``profiles`` must also be arrays indexed by hour, and are unpacked the same way.

    Each zone's series is partitioned into blocks of a few months that are processed independently. Lookback
    days are replicated into each block and dropped afterwards. The shuffle runs before profiles are exploded.
    """
    day, hour = F.unix_date("day"), F.col("hour")
    primary_block = F.floor(day / _BLOCK_DAYS)
    blocks = F.sequence(
        primary_block,
        F.floor((day + math.ceil(lookback_hours / HOURS_PER_DAY)) / _BLOCK_DAYS),
    )
    extra_cols = {
        name: F.get(name, hour)
        for name in profiles.columns
        if name not in ("zone_id", "day", "profile")
    }
    return (
        profiles.withColumn("block", F.explode(blocks))
        .repartition("zone_id", "block")
        .select("*", F.posexplode("profile").alias("hour", "carbon"))
        .filter(F.col("carbon").isNotNull())
        .withColumns({"epoch_hour": day * HOURS_PER_DAY + hour, **extra_cols})
        .withColumns(dict(window_cols))
        .filter(F.col("block") == primary_block)
        .select(
            "zone_id",
            from_epoch_hour("epoch_hour").alias(TIME),
            "carbon",
            *extra_cols,
            *window_cols,
        )
    )


def trailing_sum(value: Column | str, window_hours: int, lag_hours: int = 0) -> Column:
    """Return the rolling sum over ``window_hours`` clock hours ending ``lag_hours`` before each row's hour.

    Each window is summed independently, since subtracting cumulative sums would lose precision after one huge value.
    """
    window = series_window().rangeBetween(1 - lag_hours - window_hours, -lag_hours)
    return F.zeroifnull(F.sum(value).over(window))


def trailing_count(
    value: Column | str, window_hours: int, lag_hours: int = 0
) -> Column:
    """Count non-null values in the ``trailing_sum`` window. Cumulative counts are exact, so subtracting is safe."""

    def count_up_to(hours_ago: int) -> Column:
        return F.count(value).over(
            series_window().rangeBetween(Window.unboundedPreceding, -hours_ago)
        )

    return count_up_to(lag_hours) - count_up_to(lag_hours + window_hours)

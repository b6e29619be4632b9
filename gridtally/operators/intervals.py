"""Intervals of consecutive hours: ``zone_id``, ``first_hour`` and ``last_hour`` (both inclusive), and ``peak``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.periods import epoch_hour, hours_interval, month_start


def interval_hours() -> Column:
    """Return the number of hours in an interval."""
    return epoch_hour("last_hour") - epoch_hour("first_hour") + 1


def merge_within_months(spells: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals per zone and month. Inputs must not cross a month boundary.

    Duplicate intervals don't affect the result and are combined before the shuffle.
    """
    return _merge_intervals(
        spells.withColumn("month", month_start("first_hour")), "month"
    )


def merge_across_months(spells: DataFrame) -> DataFrame:
    """Merge ``merge_within_months`` output across months. Only intervals at a month boundary are shuffled."""
    at_boundary = month_start(F.col("first_hour") - hours_interval(1)) != month_start(
        F.col("last_hour") + hours_interval(1)
    )
    return spells.filter(~at_boundary).unionByName(
        _merge_intervals(spells.filter(at_boundary))
    )


def _merge_intervals(spells: DataFrame, *extra_keys: str) -> DataFrame:
    gap_duration = F.make_interval(hours=interval_hours().cast("int"), mins=F.lit(1))
    sessions = spells.groupBy(
        "zone_id", *extra_keys, F.session_window("first_hour", gap_duration)
    )
    merged = sessions.agg(
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.max("peak").alias("peak"),
    )
    return merged.drop("session_window", *extra_keys)

"""Detect per-zone hourly outliers that would distort a reported minimum or maximum."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.arrays import transform_with_scalar, array_median
from gridtally.functions.numbers import TOLERANCE
from gridtally.functions.periods import hours_interval, day_start, month_start
from gridtally.operators.series import daily_profiles, hours_of_day
from gridtally.schema import TIME
from gridtally.sources.tables import read_table

OUTLIER_MADS = 6.0
MIN_HOURS = 24


def find_monthly_outliers(
    readings: DataFrame, mads: float = OUTLIER_MADS, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Find hourly values more than ``mads`` median absolute deviations from the median of their zone and month.

    A zone-month has at most 744 hourly values, so both medians are computed exactly from one small array.
    """
    median = F.col("median")
    abs_deviations = transform_with_scalar(
        "sorted", median, lambda value, median_value: F.abs(value - median_value)
    )
    monthly_stats = (
        daily_profiles(readings)
        .groupBy("zone_id", month_start("day"))
        .agg(F.collect_list(F.struct("day", "profile")).alias("days"))
        .withColumn("sorted", F.sort_array(F.array_compact(F.flatten("days.profile"))))
        .withColumn(
            "median", F.when(F.size("sorted") >= min_hours, array_median("sorted"))
        )
        .withColumn("sorted", F.sort_array(abs_deviations))
        .withColumn("mad", array_median("sorted"))
    )
    threshold = mads * F.col("mad") + TOLERANCE
    outlier_hours = F.filter(
        hours_of_day(), lambda hour: F.abs(F.get("profile", hour) - median) > threshold
    )
    timestamp = day_start("day") + hours_interval("hour")
    carbon = F.get("profile", "hour")
    return (
        monthly_stats.select("zone_id", F.inline("days"), "median", "mad")
        .withColumn("hour", F.explode(outlier_hours))
        .select(
            "zone_id", timestamp.alias(TIME), carbon.alias("carbon"), "median", "mad"
        )
    )


def carbon_outliers(
    spark: SparkSession, data_dir: str, mads: float = OUTLIER_MADS
) -> DataFrame:
    """Detect carbon intensity outliers that would distort a reported minimum or maximum.

    Returns one row per outlier zone-hour, with its month's ``median`` and median absolute deviation (``mad``).
    """
    return find_monthly_outliers(read_table(spark, data_dir, "readings"), mads)

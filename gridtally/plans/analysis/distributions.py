"""Exact metric distributions per country and year.

Readings can be heavily skewed by country, so these jobs avoid sorting a whole country in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.aggregates import unpivot_metrics
from gridtally.operators.ordering import with_scan_ranks
from gridtally.operators.quantiles import exact_quantiles
from gridtally.schema import CARBON, TIME
from gridtally.sources.tables import read_table

_GROUP_KEYS = ["country", "year"]
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def quartiles(readings: DataFrame) -> DataFrame:
    """Compute the exact quartiles of each metric per country and year."""
    values = readings.select(
        "country", F.year(TIME).alias("year"), unpivot_metrics("value")
    )
    return exact_quantiles(values, [*_GROUP_KEYS, "metric"], "value", _QUARTILES)


def duration_curve(readings: DataFrame) -> DataFrame:
    """Compute each reading's position by descending carbon per country and year, and the share at or above it.

    Readings are ranked in ascending order and then reversed, so that each rank depends only on preceding rows.
    """
    values = readings.filter(F.col(CARBON).isNotNull()).select(
        "country",
        F.year(TIME).alias("year"),
        TIME,
        "zone_id",
        F.col(CARBON).alias("carbon"),
    )
    group_size = F.col("group_size")
    return with_scan_ranks(
        values, _GROUP_KEYS, "carbon", [F.desc(TIME), F.desc("zone_id")]
    ).select(
        *_GROUP_KEYS,
        (group_size - 1 - F.col("position")).alias("position"),
        TIME,
        "zone_id",
        "carbon",
        ((group_size - F.col("rank")) / group_size).alias("share_at_or_above"),
    )


def yearly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country and year with exact quartiles, which are robust to outliers.

    Returns one row per country, year and ``metric`` with non-null values.
    """
    return quartiles(read_table(spark, data_dir, "readings"))


def carbon_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a duration curve per country and year, ranking readings from highest to lowest carbon intensity.

    Returns one row per reading with a non-null carbon intensity. ``share_at_or_above`` is the fraction of the
    country's readings that year with at least that intensity.
    """
    return duration_curve(read_table(spark, data_dir, "readings"))

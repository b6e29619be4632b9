"""Approximate distinct counts of zone-hours across tables, using stored, mergeable sketches.

Uses theta sketches. Unlike HyperLogLog, their merged estimate depends only on the set of values
and not on insertion order, and small sets are counted exactly.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import month_start
from gridtally.operators.aggregates import row_count
from gridtally.operators.joins import union_with_source
from gridtally.schema import TIME, ZONE_HOUR
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder

# 2**14 hashes: a standard error of 0.8 percent, and at most 256 KB per sketch.
SKETCH_SIZE_LOG2 = 14


def build_monthly_sketches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and a theta sketch of zone-hours per source table, country and month."""
    zone_hours = union_with_source(
        {name: table.select("country", *ZONE_HOUR) for name, table in tables.items()},
        "source_table",
    )
    sketch = F.theta_sketch_agg(F.xxhash64(*ZONE_HOUR), SKETCH_SIZE_LOG2).alias(
        "sketch"
    )
    return zone_hours.groupBy(
        "source_table", "country", month_start(TIME).alias("month")
    ).agg(row_count(), sketch)


def estimate_yearly_zone_hours(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into row counts and estimated distinct zone-hours per year and country, and per year."""
    level = F.when(F.grouping("country") == 0, "country").otherwise("year")
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_LOG2))
    return (
        sketches.withColumn("year", F.year("month"))
        .groupingSets([["year", "country"], ["year"]], "year", "country")
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            estimate.alias("zone_hours"),
        )
        .select("level", "year", "country", "row_count", "zone_hours")
    )


def approx_distinct_zone_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct zone-hours across readings and updates without deduplicating them.

    Overwrites ``zone_hour_summaries`` and estimates from the saved sketches. Returns one row per year and country,
    plus one total per year.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("readings", "reading_updates")
    }
    sketches = save_table(
        build_monthly_sketches(tables),
        f"{resolve_output_folder(spark, output)}/zone_hour_summaries",
    )
    return estimate_yearly_zone_hours(sketches)

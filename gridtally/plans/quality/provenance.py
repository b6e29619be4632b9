"""Summarise the provenance of the readings by publisher and estimation status."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.operators.aggregates import metric_stats, row_count
from gridtally.schema import CARBON, CFE, LIFECYCLE, RENEWABLE, TIME
from gridtally.sources.tables import read_table

_ALL_METRICS = {
    "carbon": CARBON,
    "lifecycle": LIFECYCLE,
    "cfe": CFE,
    "renewable": RENEWABLE,
}


def estimation_breakdown(readings: DataFrame) -> DataFrame:
    """Aggregate readings by country, year, status (measured, estimated or unknown) and estimation method."""
    is_estimated = F.col("data_estimated")
    status = (
        F.when(is_estimated, "estimated")
        .when(~is_estimated, "measured")
        .otherwise("unknown")
    )
    method = F.when(is_estimated, F.col("data_estimation_method"))
    grouped = readings.groupBy(
        "country",
        F.year(TIME).alias("year"),
        status.alias("status"),
        method.alias("method"),
    )
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("country", "year")
    )
    return grouped.agg(row_count(), *metric_stats(["mean"], _ALL_METRICS)).select(
        "country",
        "year",
        "status",
        "method",
        "row_count",
        share.alias("share"),
        *(f"{m}_mean" for m in _ALL_METRICS),
    )


def publisher_usage(readings: DataFrame) -> DataFrame:
    """Count readings, distinct zones and single-source readings per publisher and year.

    Readings are pre-aggregated by source list, so each list is split once per group rather than once per row.
    """
    source_list_counts = readings.groupBy(
        "data_source", F.year(TIME).alias("year"), "zone_id"
    ).agg(row_count())
    tokens = F.split(
        F.translate("data_source", string.ascii_uppercase, string.ascii_lowercase), ";"
    )
    sources = F.array_distinct(
        F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")
    )
    return (
        source_list_counts.withColumn("sources", sources)
        .withColumn(
            "sole_rows", F.when(F.size("sources") > 1, 0).otherwise(F.col("row_count"))
        )
        .withColumn("source", F.explode_outer("sources"))
        .groupBy("source", "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("zone_id").alias("zones"),
            F.sum("sole_rows").alias("sole_rows"),
        )
    )


def estimated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's share of estimated readings and how they compare with measured readings.

    Returns one row per country, year, ``status`` and estimation method, with its ``share`` of the rows and the
    means of all four metrics.
    """
    return estimation_breakdown(read_table(spark, data_dir, "readings"))


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data depends on each publisher.

    Returns one row per publisher and year. ``sole_rows`` counts the readings that have no other source.
    """
    return publisher_usage(read_table(spark, data_dir, "readings"))

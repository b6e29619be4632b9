"""Standardise the country and zone name across each zone's readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import epoch_micros
from gridtally.operators.joins import LookupTable
from gridtally.schema import TIME
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def get_canonical_zone_labels(readings: DataFrame) -> DataFrame:
    """Return each zone's most frequent country and latest name.

    Nulls and empty strings are ignored. Ties resolve to the lexicographically smallest value.
    """

    def get_top_label(column: str, score: Column) -> Column:
        return F.min(
            F.when(
                F.col(column) != "",
                F.struct((-score).alias("rank"), F.col(column).alias("label")),
            )
        )

    return (
        readings.groupBy("zone_id", "country", "zone_name")
        .agg(F.count("*").alias("rows"), F.max(TIME).alias(TIME))
        .groupBy("zone_id", "country")
        .agg(
            F.sum("rows").alias("rows"),
            get_top_label("zone_name", epoch_micros(TIME)).alias("name"),
        )
        .groupBy("zone_id")
        .agg(
            get_top_label("country", F.col("rows"))["label"].alias("usual_country"),
            F.min("name")["label"].alias("last_name"),
        )
    )


def with_repaired_labels(readings: DataFrame) -> DataFrame:
    """Apply the labels from ``get_canonical_zone_labels`` to every row and flag changed rows as ``repaired``."""
    canonical_labels = {
        "country": F.col("usual_country"),
        "zone_name": F.col("last_name"),
    }
    is_repaired = ~F.array(*canonical_labels).eqNullSafe(
        F.array(*canonical_labels.values())
    )
    labelled = LookupTable(get_canonical_zone_labels(readings), ["zone_id"]).attach(
        readings
    )
    return labelled.withColumns({**canonical_labels, "repaired": is_repaired}).select(
        *readings.columns, "repaired"
    )


def repair_zone_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fix missing or misspelt countries and outdated zone names, which would otherwise split report groups.

    Overwrites and returns ``repaired_readings.parquet``, which the reports can read like any other dataset.
    """
    repaired = with_repaired_labels(read_table(spark, data_dir, "readings"))
    return save_table(
        repaired, f"{resolve_output_folder(spark, output)}/repaired_readings.parquet"
    )

"""Reconcile a new download against the stored readings before overwriting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.numbers import TOLERANCE
from gridtally.operators.joins import LookupTable, union_all
from gridtally.plans.ingest.validate import parse_valid_readings
from gridtally.schema import CARBON, TIME, ZONE_HOUR
from gridtally.sources.exports import hourly_data_lines
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint

_ZONE_YEAR = ["zone_id", "year"]


def reconcile_carbon_readings(downloaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Count added, missing, changed and unchanged hours for each zone and year with carbon values in ``downloaded``.

    Both inputs are reduced to hourly means in one aggregation, so duplicate hours can't cause join fan-out.
    """

    def select_carbon_as(alias: str, readings: DataFrame) -> DataFrame:
        non_null_readings = readings.filter(F.col(CARBON).isNotNull())
        return non_null_readings.select(
            *ZONE_HOUR, F.year(TIME).alias("year"), F.col(CARBON).alias(alias)
        )

    incoming = select_carbon_as(
        "new", checkpoint(downloaded.select(*ZONE_HOUR, CARBON))
    )
    matching_stored = LookupTable(
        incoming.select(*_ZONE_YEAR).distinct(), _ZONE_YEAR
    ).matching(select_carbon_as("old", stored))
    new, old = F.col("new"), F.col("old")
    return (
        union_all([incoming, matching_stored])
        .groupBy(*ZONE_HOUR)
        .agg(F.avg(new).alias("new"), F.avg(old).alias("old"))
        .groupBy("zone_id", F.year(TIME).alias("year"))
        .agg(
            F.count_if(old.isNull()).alias("added_hours"),
            F.count_if(new.isNull()).alias("lacking_hours"),
            F.count_if(F.abs(new - old) > TOLERANCE).alias("changed_hours"),
            F.count_if(F.abs(new - old) <= TOLERANCE).alias("equal_hours"),
            F.max(F.abs(new - old)).alias("largest_change"),
        )
    )


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the downloads with the stored readings and count added, missing and changed hours.

    Returns one row per zone and year for which a valid downloaded line has a carbon intensity.
    """
    downloaded = parse_valid_readings(
        hourly_data_lines(read_table(spark, data_dir, "export_lines"))
    )
    return reconcile_carbon_readings(
        downloaded, read_table(spark, data_dir, "readings")
    )

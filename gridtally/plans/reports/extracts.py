"""Row-level extracts of the readings for use outside the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import (
    join_labels,
    day_start,
    month_digits,
    month_label,
    month_start,
    year_label,
)
from gridtally.functions.places import to_country_code
from gridtally.operators.ordering import with_scan_positions
from gridtally.schema import CARBON, CFE, TIME
from gridtally.sources.results import save_csv
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def select_report_columns(readings: DataFrame) -> DataFrame:
    """Select the columns used by the reports, adding period labels and the country code."""
    return readings.select(
        TIME,
        "zone_id",
        F.year(TIME).alias("year"),
        month_digits(TIME).alias("month"),
        month_label(TIME).alias("month_label"),
        day_start(month_start(TIME)).alias("month_start"),
        to_country_code().alias("country"),
        join_labels(year_label(F.year(TIME)), to_country_code()).alias("year_country"),
        F.col(CARBON).alias("carbon"),
        F.col(CFE).alias("cfe"),
    )


def in_global_order(readings: DataFrame) -> DataFrame:
    """Sort readings globally by country, time, zone and both metrics (nulls first), adding each row's ``position``."""
    projected = readings.select(
        "country",
        TIME,
        "zone_id",
        F.col(CARBON).alias("carbon"),
        F.col(CFE).alias("cfe"),
    )
    return with_scan_positions(projected, projected.columns).select(
        "position", *projected.columns
    )


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the readings to a narrow extract that can be grouped by year, month or country.

    Returns one row per reading, including duplicates.
    """
    return select_report_columns(read_table(spark, data_dir, "readings"))


def sort_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all readings for sequential consumers as numbered CSV rows sorted by country, time and zone.

    Overwrites ``sorted_readings``, which is globally sorted when read in filename order. Returns the same rows.
    """
    sorted_readings = in_global_order(read_table(spark, data_dir, "readings"))
    save_csv(sorted_readings, f"{resolve_output_folder(spark, output)}/sorted_readings")
    return sorted_readings

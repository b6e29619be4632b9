"""Audit the download folder for missing exports and schema drift."""

import calendar
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.export_fields import (
    BOOLEAN_PATTERN,
    is_valid_timestamp,
    is_valid,
    split_fields,
)
from gridtally.functions.numbers import PLAIN_DECIMAL_PATTERN
from gridtally.sources.exports import hourly_data_lines
from gridtally.sources.tables import read_table

# The years for which every zone should have an export.
EXPORT_YEARS = (2021, 2022, 2023, 2024)

# One bit flag per type, narrowest first. A column's inferred type is the first that all its values fit.
_INTEGER = 1
_DOUBLE = 2
_TIMESTAMP = 4
_BOOLEAN = 8
_TYPE_BITS = {
    "integer": _INTEGER,
    "double": _DOUBLE,
    "timestamp": _TIMESTAMP,
    "boolean": _BOOLEAN,
}


def export_status(lines: DataFrame, years: Sequence[int] = EXPORT_YEARS) -> DataFrame:
    """Report whether the hourly export exists and is complete, for each year and each zone in the file names."""
    file_name = F.col("file_name")
    zone_id = F.col("zone_id")
    exports = (
        lines.groupBy("file_name")
        .agg((F.count("*") - 1).alias("data_lines"))
        .withColumn("zone_id", F.substring_index(file_name, "_", 1))
        .filter(file_name.contains("_") & (zone_id != ""))
    )

    def summarise_year(year: int) -> Column:
        is_expected = file_name == F.concat(zone_id, F.lit(f"_{year}_hourly.csv"))
        return F.struct(
            F.lit(year).alias("year"),
            F.max(F.when(is_expected, F.col("data_lines"))).alias("data_lines"),
            F.lit(24 * (365 + calendar.isleap(year))).alias("year_hours"),
        )

    exports_by_zone = exports.groupBy("zone_id").agg(
        F.array(*map(summarise_year, years)).alias("exports")
    )
    line_count = F.col("data_lines")
    status = (
        F.when(line_count.isNull(), "missing")
        .when(line_count == 0, "empty")
        .when(line_count < F.col("year_hours"), "short")
        .otherwise("full")
    )
    return exports_by_zone.select("zone_id", F.inline("exports")).select(
        "zone_id", "year", line_count, status.alias("status")
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the empty values for each field of each file, without sampling."""
    line, value = F.col("line_text"), F.col("value")
    field_values = lines.filter(is_valid(line, [])).select(
        "file_name", F.posexplode(split_fields(line)).alias("index", "value")
    )
    is_number = value.rlike(rf"^{PLAIN_DECIMAL_PATTERN}\z")
    # Check the first character and the length to rule out most types before evaluating any regex.
    type_mask = (
        F.when(value == "", None)
        .when(
            F.ascii(value) <= ord("9"),
            F.when(
                is_number,
                F.when(value.contains("."), _DOUBLE).otherwise(_INTEGER | _DOUBLE),
            )
            .when(is_valid_timestamp(value), _TIMESTAMP)
            .otherwise(0),
        )
        .when(
            (F.octet_length(value) <= len("false"))
            & value.rlike(rf"^{BOOLEAN_PATTERN}\z"),
            _BOOLEAN,
        )
        .otherwise(0)
    )
    field_stats = field_values.groupBy(
        "file_name", (F.col("index") + 1).alias("field_no")
    ).agg(
        F.bit_and(type_mask).alias("shared_types"),
        F.count_if(value == "").alias("empty_values"),
    )
    shared_types = F.col("shared_types")
    inferred_type = F.when(shared_types.isNull(), "empty")
    for type_name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(shared_types.bitwiseAND(bit) != 0, type_name)
    return field_stats.select(
        "file_name",
        "field_no",
        inferred_type.otherwise("string").alias("inferred_type"),
        "empty_values",
    )


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the missing, empty or incomplete exports that need to be downloaded again.

    Returns one row per zone and expected year, with the file's ``data_lines`` count and a ``status`` of missing,
    empty, short or full.
    """
    return export_status(read_table(spark, data_dir, "export_lines"))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exports for which schema inference would produce the wrong column type.

    Returns one row per hourly file and ``field_no``, with the narrowest type that all its values fit. A single
    ``n/a`` causes a numeric column to be inferred as a string.
    """
    return column_types(hourly_data_lines(read_table(spark, data_dir, "export_lines")))

"""Build the yearly report directly from raw exports, as a preview before conversion."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.ingest.validate import parse_valid_readings
from gridtally.plans.reports.yearly import yearly_stats
from gridtally.schema import CARBON, CFE, TIME
from gridtally.sources.exports import drop_headers, read_exports, restore_downloads
from gridtally.workspace import resolve_output_folder


def yearly_stats_from_exports(spark: SparkSession, downloads_dir: str) -> DataFrame:
    """Compute the yearly report from the hourly exports in ``downloads_dir``, read as plain text.

    Only the fields used by the report are validated; lines where any of them is malformed are skipped.
    """
    lines = drop_headers(read_exports(spark, downloads_dir, "*hourly*"))
    return yearly_stats(
        parse_valid_readings(lines, columns=[TIME, "country", CARBON, CFE])
    )


def yearly_stats_from_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a preliminary yearly report from the raw text of the downloads, before conversion.

    Returns one row per year and country, aggregated over all hourly exports.
    """
    return yearly_stats_from_exports(
        spark, restore_downloads(spark, data_dir, resolve_output_folder(spark, output))
    )

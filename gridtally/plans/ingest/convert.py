"""Convert headerless CSV datasets to typed Parquet or Avro, and check consistency across formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.aggregates import metric_stats, row_count
from gridtally.operators.joins import union_with_source
from gridtally.plans.ingest.combine import DATASET_PATTERNS, combine_exports
from gridtally.plans.ingest.validate import parse_valid_readings, get_rejected_lines
from gridtally.schema import TIME
from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.datasets import (
    FORMATS,
    combined_folder,
    dataset_path,
    list_datasets,
    read_readings,
    write_readings,
)
from gridtally.sources.exports import restore_downloads
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder

TYPED_FORMATS = ("parquet", "avro")


def convert_datasets(
    spark: SparkSession, folder: str, file_format: str, by_country: bool = False
) -> None:
    """Convert every ``NAME.csv`` in ``folder`` to ``NAME.parquet`` or ``NAME.avro``, overwriting existing output.

    Invalid lines are written to the ``quarantine/NAME`` table in the same folder, with their rejection reason.
    ``by_country`` partitions the readings by country.
    """
    if file_format not in TYPED_FORMATS:
        raise ValueError(
            f"Can only convert to one of {TYPED_FORMATS}, not {file_format!r}"
        )
    write_tasks = []
    for path in list_datasets(spark, folder, "csv"):
        stem = path.rpartition("/")[2].removesuffix(".csv")
        lines = spark.read.text(files.escape_glob(path)).toDF("line_text")
        write_tasks.append(
            partial(
                write_readings,
                parse_valid_readings(lines),
                f"{folder}/{stem}.{file_format}",
                by_country,
            )
        )
        write_tasks.append(
            partial(
                save_table, get_rejected_lines(lines), f"{folder}/quarantine/{stem}"
            )
        )
    run_concurrently(spark, write_tasks)


def convert_to_parquet(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_country: bool = False,
) -> DataFrame:
    """Convert the combined datasets to typed Parquet, the fastest input format for the reports.

    Combines the downloads first. Returns the valid readings of each ``dataset`` as read back from its files.
    """
    return _combine_and_convert(
        spark, data_dir, resolve_output_folder(spark, output), "parquet", by_country
    )


def convert_to_avro(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    by_country: bool = False,
) -> DataFrame:
    """Convert the combined datasets to typed Avro, for row-oriented consumers.

    Combines the downloads first. Returns the valid readings of each ``dataset`` as read back from its files.
    """
    return _combine_and_convert(
        spark, data_dir, resolve_output_folder(spark, output), "avro", by_country
    )


def _combine_and_convert(
    spark: SparkSession, data_dir: str, root: str, file_format: str, by_country: bool
) -> DataFrame:
    folder = combined_folder(root)
    datasets = combine_exports(
        spark,
        restore_downloads(spark, data_dir, root, DATASET_PATTERNS.values()),
        folder,
    )
    convert_datasets(spark, folder, file_format, by_country)
    return union_with_source(
        {
            name: read_readings(spark, dataset_path(folder, name, file_format))
            for name in datasets
        },
        "dataset",
    )


def summarise_zones(readings: DataFrame) -> DataFrame:
    """Compute a per-zone summary covering every column type, for comparing two copies of a dataset."""
    return readings.groupBy("zone_id", "country", "zone_name").agg(
        row_count(),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        *metric_stats(["mean"]),
        F.count_if("data_estimated").alias("estimated_rows"),
    )


def scan_by_suffix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the readings through CSV, Parquet and Avro, inferring each format from the path suffix.

    Writes the three datasets to ``dataset/combined``. Returns a summary per format and zone, which must match
    across formats.
    """
    folder = combined_folder(resolve_output_folder(spark, output))
    readings = read_table(spark, data_dir, "readings")
    paths = {
        file_format: dataset_path(folder, "all", file_format) for file_format in FORMATS
    }
    run_concurrently(
        spark, [partial(write_readings, readings, path) for path in paths.values()]
    )
    summaries = {
        name: summarise_zones(read_readings(spark, path))
        for name, path in paths.items()
    }
    return union_with_source(summaries, "file_format")

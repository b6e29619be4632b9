"""Datasets partitioned by country."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.periods import month_label, month_start
from gridtally.operators.aggregates import report_means, row_count
from gridtally.operators.joins import union_with_source
from gridtally.plans.ingest.convert import TYPED_FORMATS
from gridtally.schema import TIME
from gridtally.session import run_concurrently
from gridtally.sources.datasets import (
    dataset_path,
    read_readings,
    overwrite_country_partition,
    write_readings,
)
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def store_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None, reload: str = "Italy"
) -> DataFrame:
    """Write the readings partitioned by country, so each country can be read or reloaded independently.

    Overwrites a Parquet and an Avro dataset in ``dataset/by_country``, then rewrites only the partition for the
    ``reload`` country. Returns each dataset's row counts and means by country and month.
    """
    folder = f"{resolve_output_folder(spark, output)}/dataset/by_country"
    readings = read_table(spark, data_dir, "readings")

    def write_and_reload(file_format: str) -> DataFrame:
        path = dataset_path(folder, "all", file_format)
        write_readings(readings, path, by_country=True)
        overwrite_country_partition(readings, path, reload)
        return read_readings(spark, path)

    datasets = dict(
        zip(
            TYPED_FORMATS,
            run_concurrently(
                spark, [partial(write_and_reload, name) for name in TYPED_FORMATS]
            ),
        )
    )
    monthly_groups = union_with_source(datasets, "file_format").groupBy(
        "file_format", "country", month_start(TIME).alias("date")
    )
    return monthly_groups.agg(row_count(), *report_means()).withColumn(
        "date", month_label("date")
    )

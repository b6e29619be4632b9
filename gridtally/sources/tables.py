"""Read input tables from a data folder. Each is a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.joins import union_all
from gridtally.schema import INPUT_TABLES, TIMING_MEASUREMENTS, conform_to_schema
from gridtally.sources import files
from gridtally.sources.point_store import PointStore
from gridtally.sources.versioned import read_versioned


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference.

    ``data_dir`` can also be an output root written by the commands: ``readings`` then falls back to the
    loaded exports, and ``run_points`` to the timings in the point store.
    """
    schema = INPUT_TABLES[name]
    path = table_path(data_dir, name)
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    if name == "readings" and files.exists(spark, f"{data_dir}/readings"):
        return conform_to_schema(read_versioned(spark, f"{data_dir}/readings"), schema)
    if (
        name == "run_points"
        and (store := PointStore.under(spark, data_dir)).table.partitions()
    ):
        return conform_to_schema(
            union_all(map(store.read, TIMING_MEASUREMENTS.values())), schema
        )
    raise FileNotFoundError(f"No table {name} in {data_dir}")

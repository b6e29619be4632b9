"""Read and write readings datasets as headerless CSV, Parquet or Avro, based on the path's extension."""

import hashlib
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridtally.functions.text import empty_as_null
from gridtally.schema import (
    READING_COLUMNS,
    READINGS,
    conform_to_schema,
    empty_dataframe,
)
from gridtally.sources import files

# Avro is referenced by class name, which Spark resolves without the separate connector package.
_SPARK_FORMATS = {
    "csv": "csv",
    "parquet": "parquet",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}
FORMATS = tuple(_SPARK_FORMATS)

# CSV dialect for exports and results: embedded quotes are doubled and whitespace is preserved.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Set the timestamp format only on write. On read, Spark uses a faster parser when no format is given.
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

# Partition by a hash of the country name, since file systems handle case, spaces and accents differently.
_COUNTRY_KEY = "country_key"


def combined_folder(root: str) -> str:
    """Return the folder for combined datasets under ``root``."""
    return f"{root}/dataset/combined"


def dataset_path(folder: str, name: str, file_format: str) -> str:
    """Return the standard path of dataset ``name`` (e.g. ``italy``) in the given format."""
    return f"{folder}/combined_dataset-{name}_hourly.{file_format}"


def list_datasets(spark: SparkSession, folder: str, file_format: str) -> list[str]:
    """List dataset paths of the given format in ``folder``. Raise ``FileNotFoundError`` if there are none."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.endswith(f".{file_format}")
    ]
    if not names:
        raise FileNotFoundError(f"No {file_format} datasets in {folder}")
    return [f"{folder}/{name}" for name in names]


def infer_format(*paths: str) -> str:
    """Infer the format from the extensions of ``paths``. Raise ``ValueError`` if they are unknown or mixed."""
    suffixes = {PurePosixPath(path).suffix.removeprefix(".") for path in paths}
    if len(suffixes) != 1 or not suffixes <= set(FORMATS):
        raise ValueError(
            f"Expected paths that all end in the same one of {FORMATS}, got {list(paths)}"
        )
    return suffixes.pop()


def read_readings(spark: SparkSession, *paths: str) -> DataFrame:
    """Read datasets of the same format into one DataFrame with the ``READINGS`` schema, keeping duplicates.

    Parquet and Avro use their embedded schema; eleven columns with different names are mapped by
    position. A malformed CSV value fails the read, so convert or validate raw exports first.
    """
    return _read(spark, infer_format(*paths), paths)


def _read(spark: SparkSession, file_format: str, paths: Sequence[str]) -> DataFrame:
    reader = spark.read.format(_SPARK_FORMATS[file_format])
    if len(paths) > 1 and any(is_partitioned_by_country(spark, path) for path in paths):
        reader = reader.option("recursiveFileLookup", True)
    if file_format == "csv":
        reader = reader.schema(READINGS).options(mode="FAILFAST", **_CSV_DIALECT)
    df = reader.load([str(path) for path in paths])
    if not set(READING_COLUMNS) <= set(df.columns):
        if len(df.columns) != len(READING_COLUMNS):
            raise ValueError(f"Expected the eleven readings columns, got {df.columns}")
        df = df.toDF(*READING_COLUMNS)
    return conform_to_schema(df, READINGS)


def write_readings(readings: DataFrame, path: str, by_country: bool = False) -> None:
    """Overwrite the dataset at ``path``. Empty strings become null, since CSV can't distinguish the two.

    ``by_country`` partitions the output by country; multiple tasks can write to the same partition.
    """
    _write(readings, str(path), infer_format(path), by_country)
    if by_country and not is_partitioned_by_country(readings.sparkSession, path):
        # Empty input produces no partitions, so write an empty one to preserve the schema for readers.
        overwrite_country_partition(readings.limit(0), path, None)


def is_partitioned_by_country(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset at ``path`` is partitioned by country."""
    return files.glob_exists(spark, f"{files.escape_glob(str(path))}/{_COUNTRY_KEY}=*")


def read_country(spark: SparkSession, country: str | None, *paths: str) -> DataFrame:
    """Read the rows for ``country``, pruning partitions in datasets that are partitioned by country."""
    partitioned_paths = [
        path for path in paths if is_partitioned_by_country(spark, path)
    ]
    country_paths = [
        folder
        for path in partitioned_paths
        if files.exists(spark, folder := _country_folder(path, country))
    ]
    scan_paths = [
        *country_paths,
        *(path for path in paths if path not in partitioned_paths),
    ]
    df = (
        _read(spark, infer_format(*paths), scan_paths)
        if scan_paths
        else empty_dataframe(spark, READINGS)
    )
    return df.filter(F.col("country") == country if country else F.isnull("country"))


def overwrite_country_partition(
    readings: DataFrame, path: str, country: str | None
) -> None:
    """Overwrite one partition of a country-partitioned dataset with that country's rows from ``readings``."""
    spark = readings.sparkSession
    if not is_partitioned_by_country(spark, path) and files.list_names(spark, path):
        raise ValueError(f"{path} is not laid out by country")
    country_readings = readings.filter(
        empty_as_null("country").eqNullSafe(country or None)
    )
    _write(
        country_readings,
        _country_folder(path, country),
        infer_format(path),
        by_country=False,
    )


def _country_folder(path: str, country: str | None) -> str:
    return (
        f"{path}/{_COUNTRY_KEY}=c{hashlib.sha256((country or '').encode()).hexdigest()}"
    )


def _write(readings: DataFrame, path: str, file_format: str, by_country: bool) -> None:
    string_columns = [
        field.name for field in READINGS if field.dataType == StringType()
    ]
    df = readings.select(*READING_COLUMNS).withColumns(
        {name: empty_as_null(name) for name in string_columns}
    )
    writer = df.write
    if by_country:
        key = F.concat(F.lit("c"), F.sha2(F.coalesce("country", F.lit("")), 256))
        writer = (
            df.withColumn(_COUNTRY_KEY, key)
            .hint("rebalance", _COUNTRY_KEY)
            .write.partitionBy(_COUNTRY_KEY)
        )
    options = CSV_WRITE_OPTIONS if file_format == "csv" else {}
    writer.format(_SPARK_FORMATS[file_format]).options(**options).save(
        path, mode="overwrite"
    )

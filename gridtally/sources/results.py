"""Writers for final results. Each overwrites any existing output at its path."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.sources.datasets import CSV_WRITE_OPTIONS

_BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 2**33


def save_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write CSV files with headers. Sort order is preserved when the files are read in name order.

    ``headers`` maps column names to output header names.
    """
    writer = rows.withColumnsRenamed(dict(headers or {})).write.options(
        **CSV_WRITE_OPTIONS
    )
    writer.csv(path, mode="overwrite", header=True)


def to_sorted_single_partition(
    rows: DataFrame, sort_columns: Sequence[Column | str]
) -> DataFrame:
    """Sort ``rows`` into one partition for single-file output. Runs in one task, so use it for report-sized data."""
    return rows.repartition(1).sortWithinPartitions(*sort_columns)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write ``line_text`` as text files and return a DataFrame that reads them back.

    Readers strip a file's leading byte-order mark (BOM), so a first line that starts with one gets an extra BOM.
    """
    line = F.col("line_text")
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_escaped = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), line),
    )
    writer = lines.select(bom_escaped.otherwise(line).alias("line_text")).write
    writer.option("maxRecordsPerFile", 0).mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).toDF("line_text")

"""Read text files as numbered lines: ``file_path``, ``file_name``, ``line_no`` (1-based) and ``line_text``.

Spark's CSV reader drops blank lines and its text reader provides no line numbers. Line numbers are
needed to identify headers by position and to trace quarantined lines back to their source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.file_names import source_file_name
from gridtally.operators.joins import LookupTable

# Files up to this size are read whole; a year of hourly readings is about 1 MB.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

_SPLIT_KEYS = ["file_path", "split_start"]


def _file_columns() -> list[Column]:
    return [F.col("_metadata.file_path"), source_file_name().alias("file_name")]


def read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str = "*",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all lines, including blank ones, from files in ``paths`` whose name matches the glob ``pattern``.

    Small files are read whole and numbered in one pass without a shuffle. Larger files are read in
    parallel as input splits, so there is no file size limit.
    """
    file_size = F.col("_metadata.file_size")
    whole_files = spark.read.text(list(paths), wholetext=True, pathGlobFilter=pattern)
    small_file_lines = _number_whole_files(
        whole_files.filter(file_size <= whole_file_bytes)
    )
    if whole_files.filter(file_size > whole_file_bytes).rdd.getNumPartitions() == 0:
        return small_file_lines
    large_file_lines = spark.read.text(list(paths), pathGlobFilter=pattern).filter(
        file_size > whole_file_bytes
    )
    return small_file_lines.unionByName(
        number_split_lines(with_split_columns(large_file_lines))
    )


def _number_whole_files(whole_files: DataFrame) -> DataFrame:
    text = F.replace(
        F.replace("value", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    line_arrays = whole_files.select(
        *_file_columns(), F.split(text, "\n").alias("pieces")
    )
    has_trailing_newline = (F.element_at("pieces", -1) == "").cast("int")
    lines = F.posexplode(F.slice("pieces", 1, F.size("pieces") - has_trailing_newline))
    return line_arrays.select(
        "file_path", "file_name", lines.alias("index", "line_text")
    ).select(
        "file_path",
        "file_name",
        (F.col("index").cast("long") + 1).alias("line_no"),
        "line_text",
    )


def with_split_columns(lines: DataFrame) -> DataFrame:
    """Add the source file and input split offset to each line of a batch or streaming text source."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return lines.select(
        *_file_columns(), split_start, F.col("value").alias("line_text")
    )


def number_split_lines(split_lines: DataFrame) -> DataFrame:
    """Assign line numbers to the output of ``with_split_columns``, which must still be in scan order.

    A first pass counts the lines in each split to compute each split's line number offset.
    """
    lines = split_lines.withColumn("row_id", F.monotonically_increasing_id())
    counts = lines.groupBy(*_SPLIT_KEYS).agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = counts.select(
        *_SPLIT_KEYS, (last_line_no - F.col("last_id")).alias("shift")
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return (
        LookupTable(offsets, _SPLIT_KEYS)
        .attach(lines)
        .select("file_path", "file_name", line_no, "line_text")
    )

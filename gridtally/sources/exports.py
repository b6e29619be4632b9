"""Read and restore downloaded CSV exports: one file per zone and year, each with a header line."""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.file_names import encode_file_name
from gridtally.operators.joins import union_all
from gridtally.sources import files
from gridtally.sources.tables import read_table
from gridtally.sources.text import read_numbered_lines
from gridtally.workspace import resolve_shared_folder

# A full-year export has fewer lines than this.
_TYPICAL_FILE_LINES = 10_000
_LINES_PER_BLOCK = 2048


def read_exports(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read exports matching ``pattern`` as numbered lines. Raise ``FileNotFoundError`` if ``folder`` is missing."""
    files.require_folder(spark, folder)
    return read_numbered_lines(spark, [folder], pattern)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's header line without parsing it."""
    return lines.filter(F.col("line_no") > 1)


def hourly_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of files whose name contains ``hourly``, including duplicate downloads."""
    return drop_headers(lines).filter(F.col("file_name").contains("hourly"))


def restore_downloads(
    spark: SparkSession, data_dir: str, root: str, patterns: Iterable[str] = ("*",)
) -> str:
    """Restore the downloads archived in the ``export_lines`` table under ``root`` and return their folder.

    Files that can't match any glob in ``patterns`` are skipped.
    """
    folder = downloads_folder(root)
    name_filter = reduce(
        or_,
        (
            F.col("file_name").like(_glob_to_like_pattern(pattern))
            for pattern in patterns
        ),
    )
    restore_exports(
        read_table(spark, data_dir, "export_lines").filter(name_filter), folder
    )
    return folder


def downloads_folder(root: str) -> str:
    """Return the folder for raw exports under ``root``."""
    return f"{root}/dataset/raw"


def restore_exports(lines: DataFrame, folder: str) -> int:
    """Write archived lines to ``folder``, one text file per ``file_name``, and return the file count.

    Spark's writers can't set file names, so tasks write the files directly. Lines past ``_TYPICAL_FILE_LINES``
    are first concatenated into blocks in parallel, so the writing task only has to copy them. Each file is
    renamed from a temporary path once complete, which is safe for task retries and streaming readers.
    """
    line_no = F.col("line_no")
    is_overflow = F.col("line_no") > _TYPICAL_FILE_LINES
    sorted_lines = F.sort_array(F.collect_list(F.struct(line_no, "line_text")))[
        "line_text"
    ]
    blocks = (
        lines.filter(is_overflow)
        .groupBy("file_name", F.floor(line_no / _LINES_PER_BLOCK))
        .agg(
            F.min(line_no).alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    file_contents = (
        union_all([lines.filter(~is_overflow), blocks])
        .repartition("file_name")
        .sortWithinPartitions("file_name", line_no)
        .select("file_name", F.col("line_text").cast("binary"))
    )
    folder_uri = files.make_folder(
        lines.sparkSession, resolve_shared_folder(lines.sparkSession, folder)
    )
    return file_contents.mapInArrow(
        partial(_write_files, folder_uri), "file_name string"
    ).count()


def _glob_to_like_pattern(glob: str) -> str:
    """Convert a glob to a ``LIKE`` pattern that matches a superset of the glob's matches."""
    return re.sub(r"[\[{\\].*|[*?]", "%", glob)


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(folder)
    for file_name, chunks in itertools.groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            for _, lines in chunks:
                stream.write(b"\n".join([*lines, b""]))
        filesystem.move(temp_path, f"{directory}/{encode_file_name(file_name)}")
        yield pa.record_batch({"file_name": [file_name]})


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        name_runs = pc.run_end_encode(batch["file_name"])
        lines = batch["line_text"].to_numpy(zero_copy_only=False)
        yield from zip(
            name_runs.values.to_pylist(), np.split(lines, name_runs.run_ends.to_numpy())
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

"""Replay an input table as a stream, to backfill a streaming job and pick up new data as the table grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import files
from gridtally.sources.tables import read_table, table_path
from gridtally.sources.versioned import list_partition_folders, read_versioned

MAX_FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3

# Copied files may keep their modification time, and by default Spark skips files a week older than the newest.
UNLIMITED_FILE_AGE = "36500d"


def files_per_batch(file_count: int, target_batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size that yields about ``target_batches`` batches, capped at ``MAX_FILES_PER_BATCH``."""
    return min(max(round(file_count / target_batches), 1), MAX_FILES_PER_BATCH)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read an input table as a file stream for the job in ``folder``, delivering each row once across restarts.

    A folder of Parquet files is streamed in place, and files may be added at any time. A single-file table, or
    each export load, is first staged in ``folder`` as several files. Raises ``ValueError`` if the source of a staged
    copy has changed or the job was started on another table, because new rows can no longer be identified.
    """
    path = table_path(data_dir, table_name)
    table_df = read_table(spark, data_dir, table_name).select(*columns)
    fingerprint = files.path_fingerprint(
        spark, path if files.exists(spark, path) else f"{data_dir}/{table_name}"
    )
    if not _is_recorded(spark, f"{folder}/source", fingerprint):
        files.publish_text(spark, f"{folder}/source", fingerprint)

    if files.is_folder(spark, path):
        source_glob = files.escape_glob(path)
    else:
        if files.exists(spark, path):
            _copy_once(table_df, folder, "file", fingerprint)
        else:
            for load_id, load_folders in list_partition_folders(
                spark, f"{data_dir}/{table_name}"
            ).items():
                load_df = read_versioned(
                    spark, f"{data_dir}/{table_name}", [load_id]
                ).select(*table_df.columns)
                _copy_once(load_df, folder, load_id, " ".join(load_folders))
        path = files.make_folder(spark, f"{folder}/arrivals")
        source_glob = f"{files.escape_glob(path)}/*"
    options = {
        "maxFilesPerTrigger": files_per_batch(files.total_size(spark, path).files),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    return (
        spark.readStream.schema(table_df.schema).options(**options).parquet(source_glob)
    )


def _is_recorded(spark: SparkSession, marker_path: str, fingerprint: str) -> bool:
    if not files.exists(spark, marker_path):
        return False
    if (recorded := files.read_text(spark, marker_path)) != fingerprint:
        raise ValueError(
            f"The stream has read {recorded} and can't go on with {fingerprint}; give it a new output"
        )
    return True


def _copy_once(df: DataFrame, folder: str, part_name: str, fingerprint: str) -> None:
    spark = df.sparkSession
    marker_path = f"{folder}/copied/{part_name}"
    if not _is_recorded(spark, marker_path, fingerprint):
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / REPLAY_BATCHES)
        )
        writer.parquet(f"{folder}/arrivals/{part_name}", mode="overwrite")
        files.publish_text(spark, marker_path, fingerprint)

"""Monitor the download folder and ingest each new hourly export exactly once."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.ingest.incremental import HOURLY_EXPORTS, ExportTables
from gridtally.sources.exports import downloads_folder, restore_exports
from gridtally.sources.tables import read_table
from gridtally.sources.text import number_split_lines, with_split_columns
from gridtally.streaming.base import StreamJob
from gridtally.streaming.replay import (
    UNLIMITED_FILE_AGE,
    MAX_FILES_PER_BATCH,
    files_per_batch,
)
from gridtally.workspace import resolve_output_folder


def read_downloads_stream(
    spark: SparkSession,
    downloads_path: str,
    files_per_trigger: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of the hourly exports in a folder. Files must appear atomically, e.g. through a rename."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
    )
    return with_split_columns(
        reader.text(downloads_path, pathGlobFilter=HOURLY_EXPORTS)
    )


class ExportIngest(StreamJob):
    """Appends valid lines from ``read_downloads_stream`` to a readings table and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = ExportTables(spark, self.folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.store(number_split_lines(batch_df), load_id=batch_id)

    def result(self) -> DataFrame:
        return self.tables.readings.read().drop("load_id")


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse exports into typed readings as they arrive in the download folder.

    Stores its tables and checkpoint in ``streams/exports``. Returns the loaded readings with their ``file_name``.
    """
    output_root = resolve_output_folder(spark, output)
    downloads_path = downloads_folder(output_root)
    file_count = restore_exports(
        read_table(spark, data_dir, "export_lines"), downloads_path
    )
    stream_df = read_downloads_stream(
        spark, downloads_path, files_per_batch(file_count)
    )
    return ExportIngest(spark, f"{output_root}/streams/exports").catch_up(stream_df)

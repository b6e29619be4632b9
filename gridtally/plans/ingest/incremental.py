"""Incrementally load each downloaded export into the readings table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.file_names import source_file_name
from gridtally.functions.periods import TimestampLike, in_range
from gridtally.operators.joins import union_with_source
from gridtally.operators.ordering import with_positions
from gridtally.plans.ingest.validate import parse_valid_readings, get_rejected_lines
from gridtally.schema import READINGS
from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.exports import drop_headers, downloads_folder, restore_exports
from gridtally.sources.tables import read_table
from gridtally.sources.text import read_numbered_lines
from gridtally.sources.versioned import VersionedTable
from gridtally.workspace import resolve_output_folder

# Excludes duplicate downloads (.csv.1), daily exports and notes.
HOURLY_EXPORTS = "*_hourly.csv"

FILES_PER_LOAD = 10_000


class ExportTables:
    """Target tables for loaded exports, stored under ``root`` and partitioned by load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        lineage_schema = StructType.fromDDL("load_id bigint, file_name string")
        rejection_schema = StructType.fromDDL(
            "line_no bigint, reason string, line_text string"
        )
        readings_schema = StructType([*lineage_schema, *READINGS])
        partition_key = F.col("load_id")
        self.readings = VersionedTable(
            spark, f"{root}/readings", readings_schema, partition_key, rebalance=False
        )
        self.quarantine = VersionedTable(
            spark,
            f"{root}/quarantine",
            StructType([*lineage_schema, *rejection_schema]),
            partition_key,
        )

    def store(self, lines: DataFrame, load_id: int) -> None:
        """Write the numbered lines of complete files as one load. Reusing a ``load_id`` overwrites that load."""
        data_lines = drop_headers(lines).withColumn("load_id", F.lit(load_id))
        lineage_columns = ["load_id", "file_name"]
        partitions = [str(load_id)]
        run_concurrently(
            self.spark,
            [
                lambda: self.readings.replace(
                    parse_valid_readings(data_lines, lineage_columns), partitions
                ),
                lambda: self.quarantine.replace(
                    get_rejected_lines(data_lines, [*lineage_columns, "line_no"]),
                    partitions,
                ),
            ],
        )


class ExportLoader:
    """Incremental loader for exports not yet recorded in the ledger.

    A load is committed only once it is in the ledger. If a run stops before that, the next run reuses the
    load id and overwrites the uncommitted output, so no file ends up duplicated or partially loaded.
    """

    def __init__(
        self, spark: SparkSession, root: str, files_per_load: int = FILES_PER_LOAD
    ):
        self.spark = spark
        self.files_per_load = files_per_load
        self.tables = ExportTables(spark, root)
        ledger_schema = StructType.fromDDL(
            "load_id bigint, file_name string, load_run int, loaded bigint, rejected bigint"
        )
        self.ledger = VersionedTable(
            spark, f"{root}/loaded_files", ledger_schema, F.col("load_id")
        )

    def run(self, downloads_dir: str) -> None:
        """Load the new hourly exports in ``downloads_dir``. Files that are already loaded aren't opened."""
        files.require_folder(self.spark, downloads_dir)
        listing = self.spark.read.format("binaryFile").load(
            downloads_dir, pathGlobFilter=HOURLY_EXPORTS
        )
        source_files = listing.select("path", source_file_name().alias("file_name"))
        loaded_files = self.ledger.read()
        pending_files = with_positions(
            source_files.join(loaded_files, "file_name", "left_anti"), ["file_name"]
        )
        last_run, last_load = loaded_files.agg(
            F.zeroifnull(F.max("load_run")), F.zeroifnull(F.max("load_id"))
        ).first()

        for load_id, offset in enumerate(
            range(0, pending_files.count(), self.files_per_load), last_load + 1
        ):
            exports = pending_files.filter(
                F.col("position").between(offset, offset + self.files_per_load - 1)
            )
            paths = [files.escape_glob(export.path) for export in exports.collect()]
            self.tables.store(read_numbered_lines(self.spark, paths), load_id)
            self._record(exports, load_id, last_run + 1)

    def _record(self, exports: DataFrame, load_id: int, load_run: int) -> None:
        tables_by_kind = {
            "loaded": self.tables.readings,
            "rejected": self.tables.quarantine,
        }
        rows = union_with_source(
            {"listed": exports}
            | {
                kind: table.read([str(load_id)])
                for kind, table in tables_by_kind.items()
            },
            "kind",
        )
        entries = rows.groupBy("file_name").agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in tables_by_kind)
        )
        self.ledger.append(
            entries.withColumns(
                {"load_id": F.lit(load_id), "load_run": F.lit(load_run)}
            )
        )


def ingest_new_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_at: TimestampLike = "2025-03-01",
) -> DataFrame:
    """Load a growing download folder in two incremental runs, ingesting each export exactly once.

    The first run sees the files fetched before ``first_run_at`` and the second sees all files. Appends to the
    ``readings`` and ``quarantine`` tables. Returns the ledger: each file's ``load_run`` and its ``loaded`` and
    ``rejected`` line counts.
    """
    root = resolve_output_folder(spark, output)
    downloads_dir = downloads_folder(root)
    export_lines = read_table(spark, data_dir, "export_lines")
    loader = ExportLoader(spark, root)
    for start, stop in [(None, first_run_at), (first_run_at, None)]:
        restore_exports(
            export_lines.filter(in_range("fetched_at", start, stop)), downloads_dir
        )
        loader.run(downloads_dir)
    return loader.ledger.read().drop("load_id")

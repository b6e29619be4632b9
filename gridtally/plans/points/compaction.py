"""Compact a point store fragmented by many small writes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import month_label, month_start
from gridtally.operators.joins import union_with_source
from gridtally.plans.points.runs import merge_records, run_record_points
from gridtally.sources import files
from gridtally.sources.point_store import PointStore
from gridtally.sources.tables import read_table
from gridtally.sources.versioned import list_unreferenced_folders
from gridtally.workspace import resolve_output_folder

FILE_MEGABYTES = 128

_log = logging.getLogger(__name__)


def compact_and_report(
    store: PointStore, file_megabytes: float = FILE_MEGABYTES
) -> tuple[files.StorageSize, files.StorageSize]:
    """Compact the store, then log and return its data size before and after compaction.

    Superseded files are deleted if this run wrote them. Those from earlier runs are logged for a retention job.
    """
    spark, path = store.table.spark, store.table.path
    size_before = files.total_size(spark, f"{path}/data")
    store.compact(int(file_megabytes * 1024 * 1024))
    size_after = files.total_size(spark, f"{path}/data")
    _log.info(
        "%s had %d files of %d bytes and now has %d files of %d bytes",
        path,
        *size_before,
        *size_after,
    )
    for folder in list_unreferenced_folders(spark, path):
        _log.info("No longer used: %s", folder)
    return size_before, size_after


def compact_point_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 3,
    file_megabytes: float = FILE_MEGABYTES,
) -> DataFrame:
    """Merge pending run records in batches, then compact the point store.

    The store is initialised from ``run_points``. Returns, per measurement, field and month, the number of values
    from both source tables (``written``), the number retained in the store (``kept``) and the sum of those retained.
    """
    store = PointStore.under(spark, resolve_output_folder(spark, output))
    points = read_table(spark, data_dir, "run_points")
    records = read_table(spark, data_dir, "run_log")
    for batch in range(batches):
        merge_records(
            store,
            records.filter(F.pmod(F.xxhash64("run_id"), batches) == batch),
            initial=points,
        )
    compact_and_report(store, file_megabytes)

    points_by_origin = {
        "stored": points,
        "recorded": run_record_points(records.distinct()),
        "kept": store.read_timings(),
    }
    is_retained = F.col("origin") == "kept"
    return (
        union_with_source(points_by_origin, "origin")
        .groupBy("measurement", "field_name", month_start("point_time").alias("date"))
        .agg(
            F.count_if(~is_retained).alias("written"),
            F.count_if(is_retained).alias("kept"),
            F.sum(F.when(is_retained, F.col("field_value"))).alias("value_sum"),
        )
        .withColumn("date", month_label("date"))
    )

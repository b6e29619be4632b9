"""End-to-end pipeline from a download folder to saved reports."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.joins import union_with_source
from gridtally.plans.ingest.combine import DATASET_PATTERNS, combine_exports
from gridtally.plans.ingest.convert import convert_datasets
from gridtally.plans.reports.runner import ReportOptions, ReportResult, run_reports
from gridtally.sources.datasets import combined_folder, dataset_path
from gridtally.sources.exports import restore_downloads
from gridtally.workspace import resolve_output_folder


def build_reports(
    spark: SparkSession, downloads_dir: str, root: str
) -> dict[str, ReportResult]:
    """Combine the exports in ``downloads_dir``, convert them to Parquet, and save both reports under ``root``.

    The yearly report reads all datasets, and the monthly report reads the unfiltered Italian dataset. Every
    step overwrites its own output, so the pipeline is safe to rerun after an interruption.
    """
    folder = combined_folder(root)
    datasets = combine_exports(spark, downloads_dir, folder)
    convert_datasets(spark, folder, "parquet")
    options = ReportOptions(
        root=root,
        api="df",
        file_format="parquet",
        datasets=[dataset_path(folder, name, "parquet") for name in datasets],
        monthly_datasets=[dataset_path(folder, "italy", "parquet")],
        country=None,
        save=True,
    )
    return run_reports(spark, options)


def raw_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline in one job: combine the downloads, convert to Parquet and save the reports.

    Writes under ``dataset`` and ``results``. Returns the union of the yearly table and Italy's monthly means,
    labelled by the ``report`` column.
    """
    root = resolve_output_folder(spark, output)
    results = build_reports(
        spark, restore_downloads(spark, data_dir, root, DATASET_PATTERNS.values()), root
    )
    monthly_means = results["monthly"].series.withColumnsRenamed(
        {"carbon_intensity": "carbon_mean", "cfe": "cfe_mean"}
    )
    return union_with_source(
        {"yearly": results["yearly"].series, "monthly": monthly_means}, "report"
    )

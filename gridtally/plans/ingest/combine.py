"""Merge per-zone, per-year exports into one headerless CSV dataset per country."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.joins import union_with_source
from gridtally.session import run_concurrently
from gridtally.sources.datasets import combined_folder, dataset_path
from gridtally.sources.exports import drop_headers, read_exports, restore_downloads
from gridtally.sources.results import save_lines
from gridtally.workspace import resolve_output_folder

# Glob pattern for each dataset's export files. A file is included in every dataset whose pattern it matches.
DATASET_PATTERNS = {"italy": "*IT*hourly*", "sweden": "*SE*hourly*"}


def combine_exports(
    spark: SparkSession,
    downloads_dir: str,
    folder: str,
    patterns: Mapping[str, str] = DATASET_PATTERNS,
) -> dict[str, DataFrame]:
    """Overwrite each dataset in ``folder`` with its exports' data lines; return the written lines by dataset name.

    Lines are copied verbatim, including malformed lines and duplicates. Files that match no pattern are
    never opened, and no shuffle is needed.
    """

    def combine_dataset(name: str) -> DataFrame:
        lines = drop_headers(read_exports(spark, downloads_dir, patterns[name]))
        return save_lines(lines, dataset_path(folder, name, "csv"))

    return dict(
        zip(
            patterns,
            run_concurrently(
                spark, [partial(combine_dataset, name) for name in patterns]
            ),
        )
    )


def combine_raw_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the small downloaded files into headerless CSV datasets for Italy and Sweden.

    Overwrites the datasets in ``dataset/combined``. Returns each dataset's distinct lines, with their occurrence
    count in ``copies``.
    """
    root = resolve_output_folder(spark, output)
    downloads_dir = restore_downloads(spark, data_dir, root, DATASET_PATTERNS.values())
    datasets = combine_exports(spark, downloads_dir, combined_folder(root))
    return (
        union_with_source(datasets, "dataset")
        .groupBy("dataset", "line_text")
        .agg(F.count("*").alias("copies"))
    )

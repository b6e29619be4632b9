"""Read corpus tables and materialise intermediate results to storage that survives executor loss."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import with_settings
from gridtally.sources import files
from gridtally.sources.tables import table_path
from gridtally.workspace import resolve_output_folder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def materialise_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back. The files last for the application's lifetime.

    Unlike a checkpoint, the output is compressed and supports column pruning downstream. Upstream shuffle files
    are cleaned up immediately, since nothing will be recomputed from them.
    """
    path = f"{resolve_output_folder(df.sparkSession, None)}/rows"
    with with_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

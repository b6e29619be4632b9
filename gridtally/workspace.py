"""Helpers for storing intermediate data in the cluster's shared folder so that it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridtally.sources import files


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if _is_cluster_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        _create_temporary_folder(spark, f"file:{tempfile.gettempdir()}")
    )
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Return the checkpointed DataFrame and the named aggregate metrics, computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Resolve ``output``, defaulting to a new shared folder that exists for the lifetime of the application."""
    if output is not None:
        return resolve_shared_folder(spark, output)
    return _create_temporary_folder(spark, shared_folder(spark))


def resolve_shared_folder(spark: SparkSession, folder: str) -> str:
    """Fully qualify ``folder``. On a cluster, a local path requires the shared folder to be on a common mount too."""
    qualified_path = files.qualify_path(spark, folder)
    if _is_cluster_mode(spark) and qualified_path.startswith("file:"):
        if not files.qualify_path(spark, shared_folder(spark)).startswith("file:"):
            raise ValueError(
                f"Each executor would write to a {qualified_path} of its own; use a shared file system"
            )
    return qualified_path


def _is_cluster_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"


def _create_temporary_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, f"{parent}/gridtally-{uuid.uuid4().hex}")

"""Evaluation of predictions against held-out values."""

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.session import run_concurrently
from gridtally.sources.results import save_table

logger = logging.getLogger(__name__)


class Model(Protocol):
    """A fitted model that can be saved to a directory."""

    def save(self, output_dir: str) -> None: ...


def compute_error_metrics(df: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Compute row count, ``mae`` and ``rmse`` per prediction column, over rows where it and ``actual`` are non-null."""
    error = F.col("predicted_value") - F.col("actual")
    return (
        df.unpivot("actual", list(prediction_cols), "predictor", "predicted_value")
        .groupBy("predictor")
        .agg(
            F.count(error).alias("rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def report_scores(scores: DataFrame, path: str) -> None:
    """Save a small table of model scores to ``path`` and log it."""
    logger.info(
        "%s: %s", path, [score.asDict() for score in save_table(scores, path).collect()]
    )


def save_with_errors(model: Model, error_metrics: DataFrame, output_dir: str) -> None:
    """Save a model to ``output_dir``, and log and save its error metrics to ``output_dir/test_errors``."""
    write_tasks = [
        lambda: model.save(output_dir),
        lambda: report_scores(error_metrics, f"{output_dir}/test_errors"),
    ]
    run_concurrently(error_metrics.sparkSession, write_tasks)

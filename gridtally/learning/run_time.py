"""Prediction of a report's run time from its configuration.

Settings have a multiplicative effect on run time, so the model is log-linear. A ridge regression fits the
main effects and pairwise interactions of the settings. Free-form labels have too high a cardinality for that,
so each label gets its own correction: its mean residual, shrunk towards zero.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.numbers import round_for_ranking
from gridtally.functions.periods import TimestampLike, in_range
from gridtally.learning.evaluation import compute_error_metrics, save_with_errors
from gridtally.operators.joins import LookupTable
from gridtally.plans.timings.comparisons import read_run_times
from gridtally.schema import RUN_POINT, RUN_TAGS
from gridtally.sources.results import save_table
from gridtally.workspace import checkpoint, resolve_output_folder

# Labels that identify a dataset size.
DATASET_SIZES = ("country", "region")

_CONFIGURATION = ["measurement", *RUN_TAGS]
_MIN_DURATION_SECONDS = 0.001
_RIDGE_PENALTY = 0.01

# Feature hashing allows any number of terms. Each setting appears in seven terms, which are unlikely to all collide.
_TERM_BUCKETS = 1024

# Number of runs at which a label's correction gets half weight.
_LABEL_PRIOR_RUNS = 20


def _feature_terms() -> Column:
    label = F.lower(F.trim("tag_custom"))
    values = {name: F.col(name) for name in _CONFIGURATION} | {
        "tag_custom": F.when(label.isin(*DATASET_SIZES), label)
    }
    settings = [F.concat_ws("=", F.lit(name), value) for name, value in values.items()]
    return F.array(
        *settings,
        *(F.concat_ws("&", *pair) for pair in itertools.combinations(settings, 2)),
    )


@dataclass(frozen=True)
class RunTimeModel:
    """``regression`` predicts log seconds from a configuration; ``labels`` holds each label's ``correction``."""

    regression: PipelineModel
    labels: LookupTable

    @classmethod
    def fit(cls, runs: DataFrame) -> "RunTimeModel | None":
        """Fit on timing points aggregated to one row per configuration. Returns ``None`` if ``runs`` is empty."""
        log_seconds = F.log(F.greatest("field_value", F.lit(_MIN_DURATION_SECONDS)))
        configurations = checkpoint(
            runs.groupBy(*_CONFIGURATION).agg(
                F.count("*").alias("runs"), F.avg(log_seconds).alias("label")
            )
        ).withColumn("terms", _feature_terms())
        if configurations.isEmpty():
            return None
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS
            ),
            LinearRegression(
                weightCol="runs", solver="normal", regParam=_RIDGE_PENALTY
            ),
        ]
        regression = Pipeline(stages=stages).fit(configurations)
        residual_sum = F.sum(F.col("runs") * (F.col("label") - F.col("prediction")))
        correction = (residual_sum / (F.sum("runs") + _LABEL_PRIOR_RUNS)).alias(
            "correction"
        )
        label_corrections = (
            regression.transform(configurations).groupBy("tag_custom").agg(correction)
        )
        return cls(regression, LookupTable(label_corrections, ["tag_custom"]))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted`` seconds, computed once per configuration. Unseen settings and labels have no effect."""
        configurations = (
            runs.select(*_CONFIGURATION)
            .distinct()
            .withColumn("terms", _feature_terms())
        )
        scored = self.labels.attach(self.regression.transform(configurations), "left")
        log_seconds = F.greatest(
            F.col("prediction") + F.zeroifnull("correction"),
            F.lit(math.log(_MIN_DURATION_SECONDS)),
        )
        predictions = scored.select(
            *_CONFIGURATION, round_for_ranking(F.exp(log_seconds)).alias("predicted")
        )
        return LookupTable(predictions, _CONFIGURATION).attach(runs)

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        self.regression.write().overwrite().save(f"{folder}/regression")
        save_table(self.labels.table, f"{folder}/labels")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RunTimeModel":
        """Load a model written by ``save``."""
        label_corrections = LookupTable(
            spark.read.parquet(f"{folder}/labels"), ["tag_custom"]
        )
        return cls(PipelineModel.load(f"{folder}/regression"), label_corrections)


def backtest(runs: DataFrame, folder: str, test_from: TimestampLike) -> DataFrame:
    """Fit on the runs before ``test_from`` and predict those from then on. Saves the model and error metrics."""
    test_runs = runs.filter(in_range("point_time", test_from, None)).select(
        *RUN_POINT, F.col("field_value").alias("actual")
    )
    model = RunTimeModel.fit(runs.filter(in_range("point_time", None, test_from)))
    if model is None:
        return test_runs.withColumn("predicted", F.lit(None).cast("double"))
    predictions = model.predict(test_runs)
    save_with_errors(model, compute_error_metrics(predictions, ["predicted"]), folder)
    return predictions


def predict_run_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: TimestampLike = "2025-01-01",
) -> DataFrame:
    """Predict a report's run time for a given configuration.

    Saves the model and its error metrics to ``models/run_time``. Returns the ``actual`` and ``predicted``
    seconds for each run from ``test_from`` onwards.
    """
    return backtest(
        read_run_times(spark, data_dir),
        f"{resolve_output_folder(spark, output)}/models/run_time",
        test_from,
    )

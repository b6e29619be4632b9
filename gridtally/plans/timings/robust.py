"""Run-time statistics that are robust to outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import round_for_ranking
from gridtally.functions.periods import month_start
from gridtally.operators.clipping import sigma_clipped_stats
from gridtally.operators.quantiles import exact_quantiles
from gridtally.plans.timings.comparisons import read_run_times
from gridtally.schema import RUN_CONFIGURATION

SLOWDOWN_RATIO = 1.25


def monthly_slowdowns(
    run_times: DataFrame, slowdown_ratio: float = SLOWDOWN_RATIO
) -> DataFrame:
    """Compare each configuration's exact monthly median to that of its previous month with runs."""
    runs_with_month = run_times.withColumn("month_start", month_start("point_time"))
    medians = exact_quantiles(
        runs_with_month,
        [*RUN_CONFIGURATION, "month_start"],
        "field_value",
        {"median": 0.5},
    )
    previous_median = F.lag("median").over(
        Window.partitionBy(*RUN_CONFIGURATION).orderBy("month_start")
    )
    return (
        medians.withColumnRenamed("value_count", "runs")
        .withColumn("previous_median", previous_median)
        .withColumn("ratio", F.try_divide("median", "previous_median"))
        .withColumn(
            "slower",
            F.coalesce(round_for_ranking("ratio") > slowdown_ratio, F.lit(False)),
        )
    )


def run_slowdowns(
    spark: SparkSession, data_dir: str, slowdown_ratio: float = SLOWDOWN_RATIO
) -> DataFrame:
    """Detect performance regressions by tracking each configuration's median run time month over month.

    Returns one row per configuration and month with runs. ``slower`` is true if the ratio of the median to the
    previous one exceeds ``slowdown_ratio``.
    """
    return monthly_slowdowns(read_run_times(spark, data_dir), slowdown_ratio)


def clipped_run_stats(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each configuration's run-time statistics after removing outliers by sigma clipping.

    Returns one row per configuration, with counts of the ``kept`` and ``dropped`` runs.
    """
    return sigma_clipped_stats(
        read_run_times(spark, data_dir), RUN_CONFIGURATION, "field_value", deviations
    )

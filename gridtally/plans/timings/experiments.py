"""Evaluate timing experiments: speedups, significance tests, phase breakdowns and plan coverage."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import TOLERANCE, round_for_ranking
from gridtally.functions.tags import tag_is, tag_is_not
from gridtally.operators.aggregates import spread_stats
from gridtally.plans.timings.comparisons import read_run_times
from gridtally.schema import (
    DURATION_FIELDS,
    RUN_CONFIGURATION,
    RUN_POINT,
    TIMING_MEASUREMENTS,
)
from gridtally.sources.tables import read_table

# The experiment plan: the (API, format, cache) configurations for each report, and the runs required for each.
PLANNED_CONFIGURATIONS = (
    ("baseline", None, None),
    ("rdd", "csv", "True"),
    ("rdd", "csv", "False"),
    ("df", "csv", "True"),
    ("df", "csv", "False"),
    ("df", "parquet", "True"),
    ("df", "avro", "True"),
    ("sql", "csv", "True"),
    ("sql", "parquet", "True"),
    ("sql", "avro", "True"),
)
PLANNED_RUNS = 10

# Family-wise error rate: approximate upper bound on the probability that any configuration in an experiment
# is flagged as slower when they differ only by noise.
SIGNIFICANCE_LEVEL = 0.05

_PLAN_COLUMNS = ["measurement", "tag_api", "tag_format", "tag_cache"]

# An experiment has one configuration per API, format and cache setting, so these window partitions are small.
_EXPERIMENT_KEYS = ["measurement", "tag_mode", "tag_custom"]


def compute_speedups(run_times: DataFrame) -> DataFrame:
    """Compare each configuration's mean run time to the baseline for the same report, mode and label."""
    config_stats = run_times.groupBy(*RUN_CONFIGURATION).agg(
        F.count("*").alias("runs"), F.avg("field_value").alias("mean")
    )
    window = Window.partitionBy(*_EXPERIMENT_KEYS)
    mean = F.col("mean")
    is_candidate = tag_is_not("api", "baseline")
    baseline_runs = F.when(~is_candidate, F.col("runs"))
    baseline_mean = F.sum(baseline_runs * mean).over(window) / F.sum(
        baseline_runs
    ).over(window)
    best_mean = F.min(F.when(is_candidate, mean)).over(window)
    return config_stats.withColumns(
        {
            "baseline_mean": baseline_mean,
            "speedup": F.try_divide(baseline_mean, mean),
            "fastest": mean - best_mean <= TOLERANCE,
        }
    ).filter(is_candidate)


def compare_to_fastest(
    run_times: DataFrame, false_alarm_rate: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute each configuration's ``gap`` to the fastest in its experiment and apply Welch's t-test.

    Any configuration could be fastest by chance, so a Bonferroni correction is applied over all ordered pairs.
    Configurations with a single run are excluded because their variance can't be estimated.
    """
    config_stats = (
        run_times.groupBy(*RUN_CONFIGURATION)
        .agg(*spread_stats("field_value"))
        .filter(F.col("count") > 1)
    )
    window = Window.partitionBy(*_EXPERIMENT_KEYS)
    ranking_window = window.orderBy(round_for_ranking("mean"), *_PLAN_COLUMNS)

    def add_fastest_value(value: Column) -> Column:
        return value + F.first(value).over(ranking_window)

    variance_of_mean = F.col("stddev") ** 2 / F.col("count")
    dof_denominator = add_fastest_value(variance_of_mean**2 / (F.col("count") - 1))
    gap_stats = config_stats.withColumns(
        {
            "gap": F.col("mean") - F.first("mean").over(ranking_window),
            "gap_error": F.sqrt(add_fastest_value(variance_of_mean)),
            "freedom": F.try_divide(
                add_fastest_value(variance_of_mean) ** 2, dof_denominator
            ),
            "rivals": F.count("*").over(window),
        }
    )
    gap = F.col("gap")
    num_pairs = F.col("rivals") * (F.col("rivals") - 1)
    p_value = F.zeroifnull(
        _t_tail_bound(F.try_divide(gap, "gap_error"), F.col("freedom"))
    )
    is_significant = (gap > TOLERANCE) & (num_pairs * p_value < false_alarm_rate)
    return gap_stats.withColumn("clearly_slower", is_significant).drop(
        "freedom", "rivals"
    )


def _t_tail_bound(t: Column, dof: Column) -> Column:
    """Return a close upper bound on P(T > t) for Student's t, using Wallace's normal deviate and Mills' ratio."""
    z = F.sqrt((dof - 0.5) * F.log1p(t**2 / dof))
    return F.when(z < 1, 1.0).otherwise(
        F.exp(-(z**2) / 2) / (z * math.sqrt(2 * math.pi))
    )


def phase_shares(points: DataFrame) -> DataFrame:
    """Return the mean compute, save and publish durations over runs that recorded all three phases."""
    runs = points.groupBy(*RUN_POINT).agg(
        *(
            F.max(F.when(F.col("field_name") == name, F.col("field_value"))).alias(name)
            for name in DURATION_FIELDS
        )
    )
    query_time, save_time, publish_time = map(F.col, DURATION_FIELDS)
    output_mean = F.avg(save_time) + F.avg(publish_time)
    return (
        runs.dropna(subset=DURATION_FIELDS)
        .groupBy("measurement", "tag_api", "tag_format", "tag_coalesce")
        .agg(
            F.count("*").alias("runs"),
            F.avg(query_time).alias("query_mean"),
            F.avg(save_time).alias("fs_mean"),
            F.avg(publish_time).alias("influx_mean"),
            F.max(query_time + save_time + publish_time).alias("total_max"),
            F.try_divide(output_mean, F.avg(query_time) + output_mean).alias(
                "output_share"
            ),
        )
    )


def plan_coverage(points: DataFrame) -> DataFrame:
    """Count the recorded and missing cluster runs for each label and planned configuration.

    Run counts are aggregated into one map per label, so configurations without runs are included without a join.
    """

    def to_struct(*config: str | None) -> Column:
        return F.struct(
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in zip(_PLAN_COLUMNS, config)
            )
        )

    plan = F.array(
        *(
            to_struct(name, *config)
            for name in TIMING_MEASUREMENTS.values()
            for config in PLANNED_CONFIGURATIONS
        )
    )
    is_cluster_run = (F.col("field_name") == "query_duration") & tag_is(
        "mode", "composed"
    )
    plan_index = F.array_position(plan, F.struct(*_PLAN_COLUMNS))
    counts_by_label = (
        points.filter(F.col("tag_custom").isNotNull())
        .groupBy("tag_custom", *_PLAN_COLUMNS)
        .agg(F.count_if(is_cluster_run).alias("runs"))
        .groupBy("tag_custom")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(plan_index > 0, F.struct(plan_index, "runs")))
            ).alias("recorded")
        )
    )
    runs = F.zeroifnull(F.try_element_at("recorded", F.col("index") + 1))
    return counts_by_label.select(
        "*", F.posexplode(plan).alias("index", "planned")
    ).select(
        "tag_custom",
        "planned.*",
        runs.alias("runs"),
        F.greatest(PLANNED_RUNS - runs, F.lit(0)).alias("missing_runs"),
    )


def run_speedup_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Spark configuration's speedup over the single-process baseline of the same experiment.

    Returns one row per configuration. A ``speedup`` above 1 is faster than the baseline, and ``fastest`` flags
    each experiment's fastest configurations, including ties.
    """
    return compute_speedups(read_run_times(spark, data_dir))


def run_gaps_to_fastest(
    spark: SparkSession, data_dir: str, false_alarm_rate: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test whether each configuration is significantly slower than the fastest in its experiment.

    Returns one row per configuration with at least two runs. If an experiment's configurations differ only by
    noise, the probability that any is flagged ``clearly_slower`` is at most about ``false_alarm_rate``.
    """
    return compare_to_fastest(read_run_times(spark, data_dir), false_alarm_rate)


def run_phase_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down run time into the compute, save and publish phases.

    Returns one row per report, API, format and file layout. ``output_share`` is the fraction of time spent
    saving and publishing.
    """
    return phase_shares(read_table(spark, data_dir, "run_points"))


def experiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that each experiment still needs for its comparisons to be reliable.

    Returns one row per label and planned configuration, including those that were never run.
    """
    return plan_coverage(read_table(spark, data_dir, "run_points"))

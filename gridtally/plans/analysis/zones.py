"""Zone-level versions of the standard reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import TOLERANCE, round_for_ranking
from gridtally.functions.periods import month_label, month_start
from gridtally.operators.aggregates import (
    STAT_COLUMNS,
    unpivot_metrics,
    metric_stats,
    row_count,
)
from gridtally.operators.ordering import position_over
from gridtally.plans.reports.monthly import DEFAULT_MONTHS
from gridtally.schema import CARBON, CFE, METRICS, TIME
from gridtally.sources.tables import read_table


def _monthly_zone_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy("zone_id", month_start(TIME).alias("month")).agg(
        *metric_stats(["mean"])
    )


def yearly_rollup(readings: DataFrame) -> DataFrame:
    """Compute yearly statistics per zone, per country and overall; ``level`` identifies the aggregation level.

    Readings are pre-aggregated by zone so the grouping sets don't replicate every reading once per level.
    """
    zone_aggs = [row_count()]
    rollup_aggs = [F.sum("row_count").alias("row_count")]
    for metric, column in METRICS.items():
        zone_aggs += [
            F.sum(column).alias(f"{metric}_sum"),
            F.count(column).alias(f"{metric}_values"),
        ]
        rollup_aggs += [
            F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_values")).alias(
                f"{metric}_mean"
            ),
            F.min(f"{metric}_min").alias(f"{metric}_min"),
            F.max(f"{metric}_max").alias(f"{metric}_max"),
        ]
    keys = ["year", "country", "zone_id"]
    zone_stats = (
        readings.withColumn("year", F.year(TIME))
        .groupBy(*keys)
        .agg(*zone_aggs, *metric_stats(["min", "max"]))
    )
    level = (
        F.when(F.grouping("zone_id") == 0, "zone")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
    )
    rollup = zone_stats.groupingSets([keys, ["year", "country"], ["year"]], *keys).agg(
        level.alias("level"), *rollup_aggs
    )
    return rollup.select("level", *keys, "row_count", *STAT_COLUMNS)


def zone_extremes(readings: DataFrame, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Return each zone's highest and lowest months per metric. Ties rank the earlier month first."""
    means = (
        _monthly_zone_means(readings)
        .select(
            "zone_id",
            "month",
            unpivot_metrics("mean", {metric: f"{metric}_mean" for metric in METRICS}),
        )
        .filter(F.col("mean").isNotNull())
        .withColumn("side", F.explode(F.lit(["top", "bottom"])))
    )
    sort_key = F.when(F.col("side") == "top", -round_for_ranking("mean")).otherwise(
        round_for_ranking("mean")
    )
    position = position_over(
        Window.partitionBy("zone_id", "metric", "side").orderBy(sort_key, "month")
    )
    return means.select(
        "zone_id",
        "metric",
        "side",
        position.alias("position"),
        month_label("month").alias("date"),
        "mean",
    ).filter(F.col("position") < months)


def compare_year_over_year(readings: DataFrame) -> DataFrame:
    """Compare each zone's monthly means with those of the same month exactly one year earlier."""
    prior_year_window = (
        Window.partitionBy("zone_id", F.month("month"))
        .orderBy(F.year("month"))
        .rangeBetween(-1, -1)
    )
    prior_carbon = F.col("carbon_year_before")
    return (
        _monthly_zone_means(readings)
        .select(
            "zone_id",
            month_label("month").alias("date"),
            "carbon_mean",
            "cfe_mean",
            F.max("carbon_mean").over(prior_year_window).alias("carbon_year_before"),
            F.max("cfe_mean").over(prior_year_window).alias("cfe_year_before"),
        )
        .withColumn(
            "carbon_ratio",
            F.when(prior_carbon >= TOLERANCE, F.col("carbon_mean") / prior_carbon),
        )
    )


def balanced_means(readings: DataFrame) -> DataFrame:
    """Compute each country's yearly carbon mean, both over all rows and reweighted for uneven coverage.

    ``balanced_mean`` weights zones equally within a month, and weights each month by its number of days.
    """
    zone_totals = (
        readings.filter(F.col(CARBON).isNotNull())
        .groupBy("country", "zone_id", month_start(TIME).alias("month"))
        .agg(F.sum(CARBON).alias("total"), row_count())
    )
    monthly_stats = zone_totals.groupBy("country", "month").agg(
        F.sum("total").alias("total"),
        F.sum("row_count").alias("row_count"),
        F.avg(F.col("total") / F.col("row_count")).alias("mean"),
    )
    days = F.dayofmonth(F.last_day("month"))
    reported_mean = F.sum("total") / F.sum("row_count")
    balanced_mean = F.sum(F.col("mean") * days) / F.sum(days)
    return monthly_stats.groupBy("country", F.year("month").alias("year")).agg(
        F.count("*").alias("months"),
        reported_mean.alias("reported_mean"),
        balanced_mean.alias("balanced_mean"),
        (reported_mean - balanced_mean).alias("bias"),
    )


def fit_yearly_regressions(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of carbon intensity on carbon-free share, per zone and year.

    Constant metrics are detected by comparing min and max, since floating-point error can make their variance nonzero.
    """
    cfe_varies, carbon_varies = (
        F.max(column) > F.min(column) for column in (CFE, CARBON)
    )
    both_vary = cfe_varies & carbon_varies
    return (
        readings.dropna(subset=[CARBON, CFE])
        .groupBy("zone_id", F.year(TIME).alias("year"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(both_vary, F.regr_slope(CARBON, CFE))
            .when(cfe_varies, 0.0)
            .alias("slope"),
            F.when(both_vary, F.regr_intercept(CARBON, CFE))
            .when(cfe_varies, F.max(CARBON))
            .alias("intercept"),
            F.when(both_vary, F.regr_r2(CARBON, CFE)).alias("r_squared"),
        )
    )


def zone_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the yearly statistics by zone, by country and overall.

    Returns one row per year and group at each ``level``: all, country and zone.
    """
    return yearly_rollup(read_table(spark, data_dir, "readings"))


def monthly_extremes_by_zone(
    spark: SparkSession, data_dir: str, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Find each zone's highest and lowest months for both metrics.

    Returns up to ``months`` rows per zone, ``metric`` and ``side``, ranked by ``position``, most extreme first.
    """
    return zone_extremes(read_table(spark, data_dir, "readings"), months)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly means year over year to control for seasonality.

    Returns one row per zone and month. A ``carbon_ratio`` below 1 is an improvement.
    """
    return compare_year_over_year(read_table(spark, data_dir, "readings"))


def yearly_mean_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how missing and duplicate readings in some zones or months bias the yearly report's carbon means.

    Returns one row per country and year. ``bias`` is the reported mean minus the balanced mean.
    """
    return balanced_means(read_table(spark, data_dir, "readings"))


def carbon_cfe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's reduction in carbon intensity per additional percentage point of carbon-free energy.

    Returns one row per zone and year. A steeper ``slope`` means the displaced generation is more carbon-intensive.
    """
    return fit_yearly_regressions(read_table(spark, data_dir, "readings"))

"""Anomaly detection for ranking the days on which a zone's feed is likely faulty.

Fault indicators are computed per zone-day and scored against that zone's own baseline. A zone that
always reports zero is therefore not flagged as frozen, and a volatile zone is not flagged for spikes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import TOLERANCE, round_for_ranking
from gridtally.functions.periods import day_of, hours_interval
from gridtally.learning.imputation import MixModel
from gridtally.operators.joins import LookupTable
from gridtally.operators.ordering import with_positions
from gridtally.operators.series import hourly_means
from gridtally.plans.quality.cleaning import invalid_value_rules
from gridtally.schema import METRICS, TIME
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint, resolve_output_folder

# A day is anomalous if an indicator is at least this many spreads (p90 - median) above the zone's median.
ANOMALY_THRESHOLD = 5.0

# Fault type -> (indicator column, minimum spread). The minimum lets zones that never show the fault be scored.
_FAULTS = {
    "frozen": ("frozen_hours", 0.5),
    "spike": ("largest_jump", 2.0),
    "metrics_disagree": ("mix_gap", 1.0),
    "impossible_values": ("impossible_hours", 0.2),
}


def compute_daily_indicators(readings: DataFrame) -> DataFrame:
    """Compute the number of ``hours`` with readings and four fault indicators per zone and day.

    ``frozen_hours`` counts hours where both metrics are unchanged from the previous hour. ``largest_jump``
    is the maximum hour-over-hour change in carbon intensity. ``mix_gap`` is the mean absolute difference
    between carbon intensity and the value imputed from the carbon-free share, excluding the worst hour so
    that a spike isn't mistaken for a sustained mismatch. ``impossible_hours`` counts hours with
    out-of-range or inconsistent values.
    """
    is_invalid = F.greatest(*invalid_value_rules().values())
    hourly = checkpoint(
        hourly_means(readings, F.bool_or(is_invalid).alias("impossible"))
    )

    # Each zone has at most one row per calendar hour at this point.
    zone_window = Window.partitionBy("zone_id").orderBy(TIME)
    is_consecutive = F.lag(TIME).over(zone_window) + hours_interval(1) == F.col(TIME)
    deltas = {
        f"{name}_step": F.when(
            is_consecutive, F.abs(F.col(name) - F.lag(name).over(zone_window))
        )
        for name in METRICS
    }
    predictions = MixModel.fit(hourly).predict(hourly.withColumns(deltas))
    abs_residual = F.when(
        F.col("cfe").isNotNull(), F.abs(F.col("carbon") - F.col("imputed"))
    )
    return predictions.groupBy("zone_id", day_of(TIME).alias("day")).agg(
        F.count("*").alias("hours"),
        F.count_if(F.greatest(*deltas) < TOLERANCE).alias("frozen_hours"),
        F.max("carbon_step").alias("largest_jump"),
        F.try_divide(
            F.sum(abs_residual) - F.max(abs_residual), F.count(abs_residual) - 1
        ).alias("mix_gap"),
        F.count_if("impossible").alias("impossible_hours"),
    )


def compute_zone_baselines(indicators: DataFrame) -> DataFrame:
    """Compute the median and spread (90th percentile minus median) of each indicator per zone."""
    agg_exprs = []
    for indicator, min_spread in _FAULTS.values():
        # Each zone has only one row per calendar day, so exact percentiles are cheap.
        percentiles = F.percentile(indicator, [0.5, 0.9])
        spread = F.greatest(percentiles[1] - percentiles[0], F.lit(min_spread))
        agg_exprs += [
            percentiles[0].alias(f"{indicator}_median"),
            spread.alias(f"{indicator}_spread"),
        ]
    return indicators.groupBy("zone_id").agg(*agg_exprs)


def rank_anomalous_days(
    indicators: DataFrame,
    baselines: DataFrame,
    suspect_score: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Rank all zone-days by their highest indicator ``score``, in descending order.

    ``fault`` is that indicator's fault type if the score reaches ``suspect_score``, and null otherwise.
    """

    def score_indicator(fault: str, indicator: str) -> Column:
        score = F.zeroifnull(
            (F.col(indicator) - F.col(f"{indicator}_median"))
            / F.col(f"{indicator}_spread")
        )
        if fault == "spike":
            # Even a large spike affects only one hour, so dampen its score to avoid outranking all-day faults.
            damped = suspect_score * (1 + F.log(score / suspect_score))
            score = F.when(score > suspect_score, damped).otherwise(score)
        return F.struct(score.alias("score"), F.lit(fault).alias("fault"))

    top_fault = F.greatest(
        *(
            score_indicator(fault, indicator)
            for fault, (indicator, _) in _FAULTS.items()
        )
    )
    fault = F.when(
        round_for_ranking(top_fault["score"]) >= suspect_score, top_fault["fault"]
    )
    with_baselines = LookupTable(baselines, ["zone_id"]).attach(indicators, "left")
    scored = with_baselines.select(
        *indicators.columns, top_fault["score"].alias("score"), fault.alias("fault")
    )
    return with_positions(
        scored, [round_for_ranking("score").desc(), "zone_id", "day"]
    ).select("position", *scored.columns)


def detect_faulty_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    suspect_score: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Build a review queue of the days on which a zone's feed was likely faulty.

    Saves the per-zone baselines to ``models/normal_behaviour``. Returns all zone-days, most anomalous
    first, with their indicators, ``score`` and likely ``fault``.
    """
    indicators = checkpoint(
        compute_daily_indicators(read_table(spark, data_dir, "readings"))
    )
    baselines = save_table(
        compute_zone_baselines(indicators),
        f"{resolve_output_folder(spark, output)}/models/normal_behaviour",
    )
    return rank_anomalous_days(indicators, baselines, suspect_score)

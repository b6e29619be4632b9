"""Correlation of daily carbon intensity between zones in the same country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.numbers import TOLERANCE, round_for_ranking
from gridtally.functions.periods import day_of
from gridtally.functions.places import is_national, zone_country_code
from gridtally.operators.components import connected_components
from gridtally.operators.correlation import (
    build_correlation_edges,
    pairwise_correlations,
)
from gridtally.operators.joins import LookupTable
from gridtally.schema import CARBON, TIME
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint

MIN_SHARED_DAYS = 10
MIN_PROXY_DAYS = 30
MIN_EDGE_CORRELATION = 0.7


def daily_series(readings: DataFrame) -> DataFrame:
    """Collect daily carbon means into one row per zone, in the schema the correlation operators expect."""
    daily_means = readings.groupBy(
        "zone_id", F.unix_date(day_of(TIME)).alias("step")
    ).agg(F.avg(CARBON).alias("value"))
    observations = F.collect_list(
        F.when(F.col("value").isNotNull(), F.struct("step", "value"))
    )
    series = daily_means.groupBy("zone_id").agg(observations.alias("known"))
    return checkpoint(
        series.select(
            zone_country_code().alias("family"),
            F.col("zone_id").alias("member"),
            F.col("known.step").alias("steps"),
            F.col("known.value").alias("values"),
        )
    )


def cluster_correlated_zones(
    readings: DataFrame, least_correlation: float = MIN_EDGE_CORRELATION
) -> DataFrame:
    """Assign each zone to a connected component of the correlation graph, identified by its minimum zone ID."""
    series = daily_series(readings)
    components = connected_components(
        build_correlation_edges(series, MIN_SHARED_DAYS, least_correlation)
    )
    nodes = series.select(F.col("member").alias("node")).join(
        components, "node", "left"
    )
    zones = nodes.select(
        F.col("node").alias("zone_id"),
        F.coalesce("component", "node").alias("group_id"),
    )
    group_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        F.count("*").alias("group_size")
    )
    return (
        LookupTable(group_sizes, ["group_id"])
        .attach(zones, "left")
        .fillna({"group_size": 1})
    )


def find_zone_proxies(
    readings: DataFrame, least_days: int = MIN_PROXY_DAYS
) -> DataFrame:
    """Select each zone's best-correlated proxy: its national zone (``IT``) or the other subnational zones (``IT-*``).

    Both candidates come from one aggregate per country and day, so cost is linear in zones rather than quadratic.
    """
    means = readings.groupBy("zone_id", day_of(TIME).alias("day")).agg(
        F.avg(CARBON).alias("carbon")
    )
    daily_means = checkpoint(means.dropna(subset="carbon")).withColumn(
        "code", zone_country_code()
    )
    area_carbon = F.when(~is_national(), F.col("carbon"))
    country_totals = daily_means.groupBy("code", "day").agg(
        F.max(F.when(is_national(), F.col("carbon"))).alias("national"),
        F.sum(area_carbon).alias("area_sum"),
        F.count(area_carbon).alias("areas"),
    )
    peer_mean = F.try_divide(
        F.col("area_sum") - F.zeroifnull(area_carbon),
        F.col("areas") - area_carbon.isNotNull().cast("int"),
    )
    national_mean = F.when(~is_national(), F.col("national"))
    candidates = F.stack(
        F.lit(2), "code", national_mean, F.concat("code", F.lit("-*")), peer_mean
    ).alias("stand_in", "offer")
    has_variance = (
        F.least(*(F.max(name) - F.min(name) for name in ("carbon", "offer")))
        >= TOLERANCE
    )
    pearson = F.try_divide(
        F.covar_pop("carbon", "offer"), F.stddev_pop("carbon") * F.stddev_pop("offer")
    )
    best_proxy = F.min_by(
        F.struct("stand_in", "days", "correlation"),
        F.struct(-round_for_ranking("correlation"), "stand_in"),
    )
    return (
        LookupTable(country_totals, ["code", "day"])
        .attach(daily_means)
        .select("zone_id", "carbon", candidates)
        .dropna(subset="offer")
        .groupBy("zone_id", "stand_in")
        .agg(
            F.count("*").alias("days"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter((F.col("days") >= least_days) & F.col("correlation").isNotNull())
        .groupBy("zone_id")
        .agg(best_proxy.alias("best"))
        .select(
            "zone_id",
            "best.*",
            (round_for_ranking("best.correlation") >= MIN_EDGE_CORRELATION).alias(
                "reliable"
            ),
        )
    )


def zone_correlations(
    spark: SparkSession, data_dir: str, least_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute pairwise correlations of daily carbon intensity between the zones of each country.

    Returns one row per zone pair with at least ``least_days`` overlapping days. For countries with many zones,
    prefer ``stand_in_zones`` or ``coupled_zone_groups``, which return one row per zone.
    """
    series = daily_series(read_table(spark, data_dir, "readings"))
    return pairwise_correlations(series, least_days).toDF(
        "zone_a", "zone_b", "days", "correlation"
    )


def coupled_zone_groups(
    spark: SparkSession, data_dir: str, least_correlation: float = MIN_EDGE_CORRELATION
) -> DataFrame:
    """Cluster each country's zones by the correlation of their daily carbon intensity.

    Returns one row per zone with its ``group_id`` and ``group_size``. Zones are linked when their correlation
    is at least ``least_correlation``, and group membership is transitive.
    """
    return cluster_correlated_zones(
        read_table(spark, data_dir, "readings"), least_correlation
    )


def stand_in_zones(
    spark: SparkSession, data_dir: str, least_days: int = MIN_PROXY_DAYS
) -> DataFrame:
    """Find a proxy to use for each zone during an outage: its national zone or the mean of other subnational zones.

    Returns one row per zone with at least ``least_days`` days overlapping either candidate. A proxy is
    ``reliable`` if its correlation reaches ``MIN_EDGE_CORRELATION``, the default threshold for coupled zones.
    """
    return find_zone_proxies(read_table(spark, data_dir, "readings"), least_days)

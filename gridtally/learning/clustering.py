"""K-means clustering of zones and daily profiles."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.arrays import (
    transform_with_scalar,
    array_sum,
    array_sum_of_squares,
)
from gridtally.functions.numbers import TOLERANCE, round_for_ranking
from gridtally.learning.evaluation import report_scores
from gridtally.operators.aggregates import metric_stats
from gridtally.operators.ordering import with_positions
from gridtally.operators.series import HOURS_PER_DAY, daily_profiles
from gridtally.session import run_concurrently
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint, resolve_output_folder

MAX_ZONE_CLUSTERS = 8
DEFAULT_SHAPE_CLUSTERS = 6

_POINTS_PER_PARTITION = 100_000
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.005

_ZONE_FEATURES = ["carbon_mean", "cfe_mean"]

# Silhouette scores are computed on a grid with this many cells per standard deviation. Beyond roughly the
# threshold (in standard deviations), cell width grows in proportion to distance, so outliers add few cells.
_CELLS_PER_STDDEV = 8
_CELL_WIDENING_THRESHOLD = 4


def assign_clusters(
    points: DataFrame, keys: Sequence[str], k_values: Sequence[int], seed: int
) -> DataFrame:
    """Fit k-means to the array column ``point`` once per ``k``, and add each assignment as ``cluster_of_k``.

    K-means initialisation depends on row order, so the points are first partitioned and sorted by their unique
    ``keys``. This makes the result independent of input order and Spark cluster size.
    """
    point_count = points.count()
    if point_count == 0:
        return points.withColumns({f"cluster_of_{k}": F.lit(0) for k in k_values})
    features = array_to_vector(F.col("point")).alias("features")
    partitioned = points.repartition(
        math.ceil(point_count / _POINTS_PER_PARTITION), *keys
    ).sortWithinPartitions(*keys)
    train_df = checkpoint(partitioned.select(features))

    def fit_kmeans(k: int):
        params = {
            "maxIter": _MAX_ITERATIONS,
            "tol": _CONVERGENCE_TOLERANCE,
            "predictionCol": f"cluster_of_{k}",
        }
        return KMeans(k=k, seed=seed, **params).fit(train_df)

    assignments = points.select("*", features)
    for model in run_concurrently(
        points.sparkSession, [partial(fit_kmeans, k) for k in k_values]
    ):
        assignments = model.transform(assignments)
    return assignments.drop("features")


def compute_silhouette_scores(
    assignments: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute the mean Euclidean ``silhouette`` score for each clustering of standardised 2D points.

    Computing all pairwise distances is too expensive, so points in the same cluster and grid cell are merged
    into one weighted point. The grid bounds the cost, and the score is exact when no points are merged.
    """
    x, y = F.col("point")[0], F.col("point")[1]

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor(
            F.asinh(coordinate / _CELL_WIDENING_THRESHOLD)
            * _CELL_WIDENING_THRESHOLD
            * _CELLS_PER_STDDEV
        )

    def build_assignment_struct(k: int) -> Column:
        return F.struct(
            F.lit(k).alias("clusters"), F.col(f"cluster_of_{k}").alias("cluster")
        )

    cells = (
        assignments.select(
            "point", F.inline(F.array(*map(build_assignment_struct, k_values)))
        )
        .groupBy(
            "clusters",
            "cluster",
            to_cell_index(x).alias("column"),
            to_cell_index(y).alias("row"),
        )
        .agg(
            F.count("*").alias("size"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            (F.var_pop(x) + F.var_pop(y)).alias("spread"),
        )
    )
    return cells.groupBy("clusters").applyInPandas(
        _mean_silhouette, "clusters int, silhouette double"
    )


def _mean_silhouette(cells: pd.DataFrame) -> pd.DataFrame:
    x, y, counts, variance = (
        cells[name].to_numpy(float) for name in ("x", "y", "size", "spread")
    )
    is_member = pd.get_dummies(cells["cluster"]).to_numpy()
    weights = is_member * counts[:, None]
    cluster_sizes = weights.sum(axis=0)
    distance_sums = np.array(
        [
            np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2 + variance + variance[i])
            @ weights
            for i in range(len(cells))
        ]
    )
    other_member_counts = is_member @ cluster_sizes - 1
    intra_dist = distance_sums[is_member] / np.maximum(other_member_counts, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / cluster_sizes).min(axis=1)
    valid = (other_member_counts > 0) & np.isfinite(inter_dist)
    scores = (inter_dist[valid] - intra_dist[valid]) / np.maximum(
        inter_dist, intra_dist
    )[valid]
    return pd.DataFrame(
        {
            "clusters": cells["clusters"].iloc[:1],
            "silhouette": scores @ counts[valid] / counts.sum(),
        }
    )


def _renumber_clusters(
    members: DataFrame,
    aggregations: Mapping[str, Column],
    order_by: Sequence[Column | str],
    path: str,
) -> DataFrame:
    """Aggregate the ``found`` clusters, number them by ``order_by``, save the result and join it to ``members``."""
    summaries = members.groupBy("found").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    numbered = with_positions(summaries, order_by).withColumn(
        "cluster", F.col("position").cast("int")
    )
    save_table(numbered.select("cluster", *aggregations), path)
    # Safe to broadcast: one row per cluster, so at most k rows.
    return members.join(F.broadcast(numbered), "found")


def zone_clusters(readings: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Cluster zones by their standardised carbon and CFE means, choosing the k with the best silhouette score.

    Saves each candidate's score to ``output_dir/scores`` and the chosen centroids to ``output_dir/centroids``.
    Clusters are numbered by ascending carbon intensity. Fewer than three distinct points yield a single cluster.
    """
    zones = checkpoint(
        readings.groupBy("zone_id")
        .agg(*metric_stats(["mean"]))
        .dropna(subset=_ZONE_FEATURES)
    )
    features = [round_for_ranking(name) for name in _ZONE_FEATURES]
    distinct_count, *feature_stats = zones.agg(
        F.count_distinct(*features),
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in features),
    ).first()
    standardised = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(features, feature_stats)
    ]

    k_values = range(2, min(MAX_ZONE_CLUSTERS, distinct_count - 1) + 1)
    if k_values:
        assignments = assign_clusters(
            zones.withColumn("point", F.array(*standardised)),
            ["zone_id"],
            k_values,
            seed,
        )
        scores = checkpoint(compute_silhouette_scores(assignments, k_values))
        report_scores(scores, f"{output_dir}/scores")
        best_k = (
            scores.orderBy(round_for_ranking("silhouette").desc(), "clusters")
            .first()
            .clusters
        )
        members = assignments.withColumn("found", F.col(f"cluster_of_{best_k}"))
    else:
        members = zones.withColumn("found", F.lit(0))
    aggregations = {
        "carbon_centre": F.avg("carbon_mean"),
        "cfe_centre": F.avg("cfe_mean"),
        "zones": F.count("*"),
    }
    numbered = _renumber_clusters(
        members,
        aggregations,
        ["carbon_centre", "cfe_centre"],
        f"{output_dir}/centroids",
    )
    return numbered.select("zone_id", *_ZONE_FEATURES, "cluster")


def build_daily_shapes(readings: DataFrame) -> DataFrame:
    """Return each complete, non-constant zone-day with its 24 values as ``point``, standardised to z-scores."""
    mean = array_sum("profile") / HOURS_PER_DAY
    stddev = F.sqrt(array_sum_of_squares("centred") / HOURS_PER_DAY)
    return (
        daily_profiles(readings)
        .where(
            mean.isNotNull()
            & (F.array_max("profile") - F.array_min("profile") > TOLERANCE)
        )
        .withColumn(
            "centred",
            transform_with_scalar(
                "profile", mean, lambda value, centre: value - centre
            ),
        )
        .select(
            "zone_id",
            "day",
            transform_with_scalar(
                "centred", stddev, lambda value, scale: value / scale
            ).alias("point"),
        )
    )


def shape_clusters(
    readings: DataFrame, output_dir: str, seed: int = 0, k: int = DEFAULT_SHAPE_CLUSTERS
) -> DataFrame:
    """Cluster zone-days by shape and return each one's cluster and distance to its centroid.

    Saves the centroids to ``output_dir/mean_shapes``. Clusters are numbered by the hour of their centroid's minimum.
    """
    assignments = assign_clusters(
        checkpoint(build_daily_shapes(readings)), ["zone_id", "day"], [k], seed
    )
    members = assignments.withColumnRenamed(f"cluster_of_{k}", "found")
    aggregations = {
        "shape": F.array(
            *(F.avg(F.col("point")[hour]) for hour in range(HOURS_PER_DAY))
        ),
        "days": F.count("*"),
    }
    trough_hour = F.array_position("shape", F.array_min("shape"))
    numbered = _renumber_clusters(
        members, aggregations, [trough_hour, "shape"], f"{output_dir}/mean_shapes"
    )
    distance = F.sqrt(
        array_sum_of_squares(
            F.zip_with("point", "shape", lambda value, centre: value - centre)
        )
    )
    return numbered.select("zone_id", "day", "cluster", distance.alias("distance"))


def cluster_zones(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster zones with k-means, numbering the clusters by ascending carbon intensity.

    Saves scores and centroids in ``models/zone_clusters``. Returns each zone's carbon and CFE means and ``cluster``.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/models/zone_clusters"
    return zone_clusters(read_table(spark, data_dir, "readings"), output_dir, seed)


def cluster_daily_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Group zone-days into six clusters by the shape of their hourly carbon intensity profile.

    Saves the centroids in ``models/daily_shapes``. Returns each complete zone-day's ``cluster`` and its
    ``distance`` to the centroid.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/models/daily_shapes"
    return shape_clusters(read_table(spark, data_dir, "readings"), output_dir, seed)

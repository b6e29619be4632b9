"""Evaluate models against simple baselines on held-out data and against synthetic series with known ground truth."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.learning import forecast, run_time
from gridtally.learning.clustering import (
    cluster_daily_shapes,
    cluster_zones,
    shape_clusters,
    compute_silhouette_scores,
    zone_clusters,
)
from gridtally.learning.decomposition import decompose, seasonal_decomposition
from gridtally.learning.faults import detect_faulty_series
from gridtally.learning.imputation import (
    MixModel,
    impute_and_test,
    impute_missing_carbon,
)
from gridtally.operators.series import daily_profiles
from gridtally.schema import CARBON, RUN_TAGS
from gridtally.sources.tables import read_table
from tests.building import (
    parse_time,
    make_data_folder,
    make_dataframe,
    make_reading,
    make_run_point,
    table,
)
from tests.comparing import assert_rows_equal, connect_duckdb

HOURLY_SUBQUERY = """
    (SELECT zone_id, datetime_utc AS t, avg(co2_intensity_direct) AS carbon, avg(carbon_free_energy_percent) AS cfe
     FROM readings GROUP BY ALL)
"""


def compute_pairwise_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(compute_pairwise_distances(points, points), labels):
        num_other_members = (labels == label).sum() - 1
        intra_distance = distances[labels == label].sum() / max(num_other_members, 1)
        inter_distance = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(inter_distance, intra_distance)
            if num_other_members
            else 0
        )
    return float(np.mean(scores))


def test_zone_clustering_is_competitive_with_mean_split_baseline(
    spark, medium_data, tmp_path
):
    zones_pdf = cluster_zones(spark, medium_data, str(tmp_path)).toPandas()
    means = zones_pdf[["carbon_mean", "cfe_mean"]].to_numpy()
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    labels = zones_pdf.cluster.to_numpy()
    assert (
        compute_pairwise_distances(points, compute_centroids(points, labels)).argmin(
            axis=1
        )
        == labels
    ).mean() >= 0.95
    assert silhouette(points, labels) >= silhouette(points, points[:, 0] > 0) - 0.05

    scores_pdf = pd.read_parquet(tmp_path / "models/zone_clusters/scores")
    centroids_pdf = pd.read_parquet(
        tmp_path / "models/zone_clusters/centroids"
    ).sort_values("cluster")
    assert sorted(scores_pdf.clusters) == list(range(2, 9))
    assert scores_pdf.silhouette.max() == pytest.approx(
        silhouette(points, labels), abs=0.01
    )
    assert centroids_pdf[["carbon_centre", "cfe_centre"]].to_numpy() == pytest.approx(
        compute_centroids(means, labels)
    )
    assert centroids_pdf.carbon_centre.is_monotonic_increasing


def test_zone_cluster_count_is_inferred_from_data(spark, tmp_path):
    rows = [
        make_reading("2024-01-01", 200.0 * level + n, 50.0, f"{level}-{n}")
        for level in range(4)
        for n in range(6)
    ]
    null_cfe_row = make_reading("2024-01-01", 5.0, None, "no cfe")
    clusters_df = zone_clusters(
        table(spark, "readings", [*rows, null_cfe_row]), str(tmp_path)
    )
    assert_rows_equal(
        clusters_df.select("zone_id", "cluster"),
        [(row["zone_id"], int(row["zone_id"][0])) for row in rows],
    )


def test_fewer_than_three_distinct_points_form_one_cluster(spark, tmp_path):
    rows = [
        make_reading("2024-01-01", carbon, zone=zone)
        for zone, carbon in {"A": 1.0, "B": 1.0, "C": 900.0}.items()
    ]
    assert [
        row.cluster
        for row in zone_clusters(
            table(spark, "readings", rows), str(tmp_path)
        ).collect()
    ] == [0, 0, 0]


def test_daily_shape_clustering_beats_lowest_carbon_hour_baseline(
    spark, medium_data, tmp_path
):
    clusters_pdf = (
        cluster_daily_shapes(spark, medium_data, str(tmp_path))
        .orderBy("zone_id", "day")
        .toPandas()
    )
    complete_days_sql = f"""
        SELECT zone_id, t::DATE, list(carbon ORDER BY t) FROM {HOURLY_SUBQUERY}
        GROUP BY ALL HAVING count(carbon) = 24 AND max(carbon) - min(carbon) > 1e-6 ORDER BY ALL
    """
    expected = connect_duckdb(medium_data).execute(complete_days_sql).fetchall()
    assert list(zip(clusters_pdf.zone_id, clusters_pdf.day)) == [
        row[:2] for row in expected
    ]

    values = np.array([row[2] for row in expected])
    labels = clusters_pdf.cluster.to_numpy()
    shapes = (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )
    centroid_distances = compute_pairwise_distances(
        shapes, compute_centroids(shapes, labels)
    )
    baseline_labels = values.argmin(axis=1) // 4
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        centroid_distances[np.arange(len(clusters_pdf)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (clusters_pdf.distance**2).sum() <= (
        (shapes - compute_centroids(shapes, baseline_labels)[baseline_labels]) ** 2
    ).sum()
    centroids_pdf = pd.read_parquet(
        tmp_path / "models/daily_shapes/mean_shapes"
    ).sort_values("cluster")
    assert (
        np.stack(centroids_pdf["shape"])
        == pytest.approx(compute_centroids(shapes, labels))
        and len(centroids_pdf) == 6
    )


def test_shape_clusters_are_independent_of_input_partitioning(
    spark, odd_data, tmp_path
):
    readings_df = read_table(spark, odd_data, "readings")
    expected = shape_clusters(readings_df, str(tmp_path / "a")).collect()
    assert_rows_equal(
        shape_clusters(readings_df.repartition(5, CARBON), str(tmp_path / "b")),
        expected,
    )


def test_forecast_beats_previous_day_baseline(spark, medium_data, tmp_path):
    forecast_df = forecast.forecast_day_ahead_carbon(spark, medium_data, str(tmp_path))
    expected_sql = f"""
        SELECT a.zone_id, a.t, a.carbon, b.carbon FROM {HOURLY_SUBQUERY} a JOIN {HOURLY_SUBQUERY} b
        ON a.zone_id = b.zone_id AND a.t = b.t + INTERVAL 24 HOURS
        WHERE a.t >= '2024-01-01' AND a.carbon + b.carbon NOTNULL
    """
    assert_rows_equal(
        forecast_df.drop("forecast"),
        connect_duckdb(medium_data).execute(expected_sql).fetchall(),
    )
    forecast_pdf = forecast_df.toPandas()
    rmse = {
        name: np.mean((forecast_pdf[name] - forecast_pdf.actual).to_numpy() ** 2) ** 0.5
        for name in ("forecast", "day_before")
    }
    assert rmse["forecast"] < 0.9 * rmse["day_before"]
    metrics_pdf = pd.read_parquet(tmp_path / "models/day_ahead/test_errors").set_index(
        "predictor"
    )
    assert metrics_pdf.rmse.to_dict() == pytest.approx(rmse)

    loaded_model = forecast.DayAheadModel.load(
        spark, str(tmp_path / "models/day_ahead")
    )
    predictions_df = loaded_model.predict(
        daily_profiles(read_table(spark, medium_data, "readings"))
    )
    assert_rows_equal(
        predictions_df.where(F.year("datetime_utc") >= 2024), forecast_df.collect()
    )


def test_forecast_has_no_data_leakage_within_24_hour_horizon(spark, odd_data, tmp_path):
    readings_df = read_table(spark, odd_data, "readings")
    is_perturbed = F.expr("datetime_utc >= TIMESTAMP_NTZ '2024-01-02 00:00:00'")
    perturbed_df = readings_df.withColumn(
        CARBON, F.col(CARBON) + F.when(is_perturbed, 35).otherwise(0)
    )
    original_forecast_df, perturbed_forecast_df = (
        forecast.backtest(df, str(tmp_path), "2024-01-01").where(
            "datetime_utc < TIMESTAMP_NTZ '2024-01-03 00:00:00'"
        )
        for df in (readings_df, perturbed_df)
    )
    assert original_forecast_df.where(is_perturbed).count() > 100
    assert_rows_equal(
        original_forecast_df.drop("actual"),
        perturbed_forecast_df.drop("actual").collect(),
    )


def test_forecast_falls_back_to_previous_day_without_training_data(spark, tmp_path):
    readings_df = table(
        spark,
        "readings",
        [make_reading("2024-05-01", 7.0), make_reading("2024-05-02", 9.0)],
    )
    assert_rows_equal(
        forecast.backtest(readings_df, str(tmp_path), "2024-01-01"),
        [("IT", parse_time("2024-05-02"), 9.0, 7.0, 7.0)],
    )


def test_imputation_halves_mae_of_zone_mean_baseline(spark, medium_data, tmp_path):
    imputed_df = impute_missing_carbon(spark, medium_data, str(tmp_path))
    connection = connect_duckdb(medium_data)
    expected_sql = f"SELECT zone_id, t, cfe, carbon FROM {HOURLY_SUBQUERY} WHERE cfe NOTNULL AND (day(t) % 10 = 0 OR carbon ISNULL)"
    baseline_sql = f"SELECT zone_id, avg(carbon) FROM {HOURLY_SUBQUERY} WHERE cfe NOTNULL AND day(t) % 10 <> 0 GROUP BY ALL"
    assert_rows_equal(
        imputed_df.drop("imputed"), connection.execute(expected_sql).fetchall()
    )
    imputed_pdf = imputed_df.toPandas()
    mae = (imputed_pdf.imputed - imputed_pdf.actual).abs().mean()
    assert (
        mae
        <= 0.5
        * (
            imputed_pdf.zone_id.map(dict(connection.execute(baseline_sql).fetchall()))
            - imputed_pdf.actual
        )
        .abs()
        .mean()
    )
    metrics_pdf = pd.read_parquet(tmp_path / "models/energy_mix/test_errors").set_index(
        "predictor"
    )
    assert metrics_pdf.mae["imputed"] == pytest.approx(mae)


def test_imputation_ignores_outliers_and_held_out_values(spark, tmp_path):
    rows = [
        make_reading(
            parse_time("2024-01-01", hour), 5.0 * (80 - hour % 40), 20.0 + hour % 40
        )
        for hour in range(200)
    ]
    rows[7][CARBON] = 9000.0
    rows += [
        make_reading("2024-01-10", 7777.0, 30.0),
        make_reading("2024-01-11", None, 50.0),
    ]
    rows.append(make_reading("2024-01-11", None, 90.0, "NEW"))
    imputed_df = impute_and_test(table(spark, "readings", rows), str(tmp_path))
    assert_rows_equal(
        imputed_df.select("cfe", "imputed"),
        [(30.0, 350.0), (50.0, 250.0), (90.0, 50.0)],
    )
    features_df = make_dataframe(spark, "zone_id string, cfe double", [("IT", 10.0)])
    assert MixModel.load(spark, str(tmp_path)).predict(
        features_df
    ).first().imputed == pytest.approx(450)


def test_run_time_model_beats_median_baseline(spark, medium_data, tmp_path):
    predictions_pdf = run_time.predict_run_duration(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    train_median, num_test_runs = (
        connect_duckdb(medium_data)
        .execute(
            """SELECT median(field_value) FILTER (year(point_time) < 2025), count(*) FILTER (year(point_time) >= 2025)
           FROM run_points WHERE field_name = 'query_duration'"""
        )
        .fetchone()
    )
    assert (
        len(predictions_pdf) == num_test_runs and (predictions_pdf.predicted > 0).all()
    )
    assert (predictions_pdf.predicted - predictions_pdf.actual).abs().mean() <= 0.85 * (
        train_median - predictions_pdf.actual
    ).abs().mean()
    assert (
        predictions_pdf.groupby(
            ["measurement", *RUN_TAGS], dropna=False
        ).predicted.nunique()
        == 1
    ).all()

    unseen_run = make_run_point(
        "2025-01-01", 1.0, measurement="new", api=None, custom="unheard of"
    )
    loaded_model = run_time.RunTimeModel.load(spark, str(tmp_path / "models/run_time"))
    assert (
        0
        < loaded_model.predict(table(spark, "run_points", [unseen_run]))
        .first()
        .predicted
        < 100
    )


@pytest.mark.parametrize(
    ("earlier", "predicted"), [([], None), ([4.0], 4.0), ([0.0, 0.0], 0.001)]
)
def test_run_time_model_handles_minimal_training_data(
    spark, tmp_path, earlier, predicted
):
    runs = [make_run_point("2024-01-01", seconds) for seconds in earlier] + [
        make_run_point("2025-01-01", 9.0, api="sql")
    ]
    predictions_df = run_time.backtest(
        table(spark, "run_points", runs), str(tmp_path), "2025-01-01"
    )
    assert_rows_equal(predictions_df.select("predicted"), [(predicted,)])


def test_decomposition_recovers_known_components_despite_spikes_and_gaps(spark):
    rng, ground_truth = random.Random(10), {}
    for hour in range(3 * 8766):
        if rng.random() < 0.7 and not 9000 < hour < 10_500:
            yearly_season = 50 * math.sin(2 * math.pi * hour / 8766)
            daily_cycle = 30 * math.cos(2 * math.pi * hour / 24)
            ground_truth[parse_time("2021-01-01", hour)] = (
                400 - hour / 300,
                yearly_season,
                daily_cycle,
                3000.0 * (rng.random() < 0.02),
            )
    rows = [
        make_reading(timestamp, sum(components) + rng.gauss(0, 3))
        for timestamp, components in ground_truth.items()
    ]
    components_pdf = (
        decompose(table(spark, "readings", rows)).orderBy("datetime_utc").toPandas()
    )
    errors = components_pdf[
        ["trend", "yearly_season", "daily_cycle", "remainder"]
    ].to_numpy() - np.array(list(ground_truth.values()))
    assert np.abs(errors[:, :3]).max() < 5
    assert np.abs(errors[:, 3]).max() < 20


def test_decomposition_components_sum_to_observed_values(spark, odd_data):
    component_sum = F.expr("trend + yearly_season + daily_cycle + remainder")
    components_df = seasonal_decomposition(spark, odd_data)
    expected = (
        connect_duckdb(odd_data)
        .execute(
            f"SELECT zone_id, t, carbon FROM {HOURLY_SUBQUERY} WHERE carbon NOTNULL"
        )
        .fetchall()
    )
    assert_rows_equal(
        components_df.select("zone_id", "datetime_utc", component_sum), expected
    )
    assert_rows_equal(
        components_df.where("zone_id = 'SE-FLAT'").agg(F.min("trend"), F.max("trend")),
        [(12.5, 12.5)],
    )


def test_injected_faults_rank_first_and_constant_zone_is_not_flagged(spark, tmp_path):
    rng, rows = random.Random(11), []
    for hour in range(24 * 60):
        timestamp = parse_time("2024-01-01", hour)
        cfe = (
            50 + 15 * math.sin(hour / 3.82) + 10 * math.sin(hour / 90) + rng.gauss(0, 1)
        )
        carbon = 5 * (100 - cfe) + rng.gauss(0, 2)
        faults_by_day = {
            4: {"carbon": 250.0, "cfe": 50.0},
            14: {"carbon": carbon + 2000 * (timestamp.hour == 9)},
            24: {"carbon": carbon + 40},
            34: {"renewable_energy_percent": 130.0 if timestamp.hour < 3 else 1.0},
        }
        rows.append(
            make_reading(
                timestamp,
                **{"carbon": carbon, "cfe": cfe} | faults_by_day.get(hour // 24, {}),
            )
        )
        rows.append(make_reading(timestamp, 0.0, 100.0, "HYDRO"))
    ranked_days = (
        detect_faulty_series(spark, make_data_folder(tmp_path, readings=rows))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in ranked_days] == list(range(120))
    assert {(row.zone_id, str(row.day), row.fault) for row in ranked_days[:4]} == {
        ("IT", "2024-01-05", "frozen"),
        ("IT", "2024-01-15", "spike"),
        ("IT", "2024-01-25", "metrics_disagree"),
        ("IT", "2024-02-04", "impossible_values"),
    }
    assert not any(row.fault for row in ranked_days[4:])


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (cluster_zones, "cluster"),
        (cluster_daily_shapes, "distance"),
        (forecast.forecast_day_ahead_carbon, "forecast"),
        (impute_missing_carbon, "imputed"),
        (run_time.predict_run_duration, "predicted"),
        (seasonal_decomposition, "remainder"),
        (detect_faulty_series, "score"),
    ],
)
def test_model_output_is_finite_on_edge_cases_and_empty_on_empty_input(
    spark, odd_data, empty_data, as_if_large, job, estimate
):
    edge_case_df = job(spark, odd_data)
    empty_df = job(spark, empty_data)
    values = [row[estimate] for row in edge_case_df.collect()]
    assert values and all(map(math.isfinite, values))
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.isEmpty()


def test_silhouette_is_accurate_with_outliers_beyond_four_stddevs(spark):
    inliers = np.random.default_rng(0).normal(0, 0.5, (30, 2))
    points = np.vstack(
        [inliers, [[x, 5.0] for x in (4.5, 5, 6, 7, 9, 12, 16, 25, 40, 90)]]
    )
    labels = np.array([0] * 30 + [1] * 10)
    assignments_df = make_dataframe(
        spark,
        "point array<double>, cluster_of_2 int",
        zip(points.tolist(), labels.tolist()),
    )
    assert compute_silhouette_scores(
        assignments_df, [2]
    ).first().silhouette == pytest.approx(silhouette(points, labels), abs=0.002)


def test_run_time_model_learns_rare_category_among_thousands_of_features(spark):
    configs = [(f"format{index}", api) for index in range(300) for api in ("df", "sql")]
    baseline_runs = [
        make_run_point("2024-01-01", 10.0, format=file_format, api=api)
        for file_format, api in configs
    ]
    runs_df = table(
        spark,
        "run_points",
        [*baseline_runs, make_run_point("2024-01-01", 80.0, format="rare")],
    )
    predictions = {
        row.tag_format: row.predicted
        for row in run_time.RunTimeModel.fit(runs_df).predict(runs_df).collect()
    }
    assert predictions.pop("rare") > 60 and max(predictions.values()) < 13

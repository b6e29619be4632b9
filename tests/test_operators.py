"""Compare the operators against plain Python reference implementations on skewed data."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.operators import clipping, sampling
from gridtally.operators.aggregates import latest
from gridtally.operators.clipping import sigma_clipped_stats
from gridtally.operators.components import connected_components
from gridtally.operators.correlation import (
    build_correlation_edges,
    pairwise_correlations,
)
from gridtally.operators.intervals import merge_across_months, merge_within_months
from gridtally.operators.joins import LookupTable, skew_join, join_with_suffixes
from gridtally.operators.ordering import (
    with_group_positions,
    with_scan_positions,
    with_scan_ranks,
)
from gridtally.operators.quantiles import exact_quantiles
from gridtally.operators.series import daily_profiles, trailing_sum, with_lookback
from tests.building import parse_time, make_dataframe
from tests.comparing import assert_rows_equal


def generate_skewed_rows(count: int = 3000) -> list[tuple]:
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "", None]), round(rng.lognormvariate(1, 1), 1))
        for _ in range(count)
    ]
    return rows + [
        ("one", -2.0),
        ("two", 1.0),
        ("two", 2.0),
        *[("flat", 0.1)] * 50,
        ("hot", None),
        ("void", None),
    ]


def group_values_by_key(rows: list[tuple]) -> dict[str, list[float]]:
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return groups


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_is_null_safe(spark, any_size):
    df = make_dataframe(
        spark, "key string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4)]
    )
    lookup = LookupTable(
        make_dataframe(
            spark, "key string, name string", [("a", "A"), (None, "none"), ("c", "C")]
        ),
        ["key"],
    )
    assert_rows_equal(
        lookup.attach(df, "left"),
        [("a", 1, "A"), ("a", 2, "A"), (None, 3, "none"), ("b", 4, None)],
    )
    matched_df, unmatched_df = lookup.split(df)
    assert_rows_equal(matched_df, [("a", 1), ("a", 2), (None, 3)])
    assert_rows_equal(unmatched_df, [("b", 4)])


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(skewed_key.alias("key"))
    joined_df = LookupTable(
        spark.range(50_000).select(F.col("id").alias("key"), "id"), ["key"]
    ).attach(df, "left")
    assert joined_df.agg(
        F.count("*"), F.count_if(F.col("key") == F.col("id"))
    ).first() == (60_000, 55_000)
    assert get_max_partition_fraction(joined_df) < 0.2


def test_skew_join_returns_each_match_once_and_balances_partitions(spark, as_if_large):
    def make_join_input(value_col: str, counts_by_key: dict):
        rows = [
            (key, index)
            for key, count in counts_by_key.items()
            for index in range(count)
        ]
        return rows, make_dataframe(spark, f"key string, {value_col} int", rows)

    left_rows, left_df = make_join_input(
        "a", {"both": 150, "left": 200, "right": 1, "few": 2, "alone": 99, None: 50}
    )
    right_rows, right_df = make_join_input(
        "b", {"both": 90, "left": 2, "right": 300, "few": 3, None: 50}
    )
    joined_df = skew_join(left_df, right_df, ["key"])
    assert_rows_equal(
        joined_df,
        [
            (key, a, b)
            for key, a in left_rows
            for right_key, b in right_rows
            if key == right_key is not None
        ],
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_join_with_suffixes_renames_only_conflicting_columns(spark):
    left_df = make_dataframe(
        spark,
        "key string, mean double, low double",
        [("a", 1.0, 0.0), (None, 5.0, 5.0), ("b", 1.0, 1.0)],
    )
    right_df = make_dataframe(
        spark, "key string, mean double", [("a", None), (None, 6.0)]
    )
    joined_df = join_with_suffixes({"t1": left_df, "t2": right_df}, ["key"])
    assert [row.asDict() for row in joined_df.collect()] == [
        {"key": "a", "mean_t1": 1.0, "low": 0.0, "mean_t2": None}
    ]


def test_latest_returns_entire_row_including_nulls(spark):
    df = make_dataframe(
        spark,
        "key string, version int, text string",
        [("a", None, "x"), ("a", 2, None), ("a", 1, "y")],
    )
    assert_rows_equal(
        latest(df, ["key"], ["version"], F.count("*").alias("n")), [("a", 2, None, 3)]
    )


def test_positions_follow_sort_order_and_ties_span_partitions(spark, as_if_large):
    skewed_value = F.when(F.col("id") % 2 == 0, 500).when(
        F.col("id") > 5, F.col("id") * 7919 % 1000
    )
    df = spark.range(8000, numPartitions=5).select(skewed_value.alias("value"))
    numbered_df = with_scan_positions(df, [F.desc("value")])
    expected = sorted(
        (row.value for row in df.collect()),
        key=lambda value: 1 if value is None else -value,
    )
    assert numbered_df.select("position", "value").collect() == list(
        enumerate(expected)
    )
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_positions_restart_in_each_group(spark, any_size):
    groups = {
        key: sorted(set(values))
        for key, values in group_values_by_key(generate_skewed_rows()).items()
    }
    df = make_dataframe(
        spark,
        "key string, value double",
        [(key, v) for key, values in groups.items() for v in values],
    )
    expected = [
        (key, value, position)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    assert_rows_equal(with_group_positions(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize("ranges", [1, 13])
def test_ties_share_rank_across_arrow_batches_and_range_partitions(spark, ranges):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", ranges)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rows = generate_skewed_rows(1500) + [("hot", 3.0)] * 1500
    rows += [("ends", 9.0), ("ends too", 9.0), ("zero", -0.0), ("zero", 0.0)]
    groups = {key: sorted(values) for key, values in group_values_by_key(rows).items()}
    expected = [
        (key, value, position, values.index(value), len(values))
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    non_null_df = make_dataframe(session, "key string, x double", rows).dropna(
        subset=["x"]
    )
    assert_rows_equal(with_scan_ranks(non_null_df, ["key"], "x", []), expected)


def test_exact_quantiles_match_numpy(spark, any_size):
    rng = random.Random(6)
    rows = generate_skewed_rows() + [
        ("wide", rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30)) for _ in range(500)
    ]
    rows += [("narrow", 100 + rng.random() * 1e-7) for _ in range(500)]
    rows += [("zeros", value) for value in (-0.0, 0.0, -1.0, 1.0)]
    probabilities = {"least": 0, "lower": 0.25, "median": 0.5, "tail": 0.999, "most": 1}
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in group_values_by_key(rows).items()
    ]
    assert_rows_equal(
        exact_quantiles(
            make_dataframe(spark, "key string, x double", rows),
            ["key"],
            "x",
            probabilities,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("large_group", "task_values"),
    [(10**6, 10**6), (40, 10**6), (40, 40)],
    ids=["as given", "counted", "across tasks"],
)
def test_sigma_clipping_matches_reference_implementation(
    spark, monkeypatch, large_group, task_values
):
    monkeypatch.setattr(clipping, "LARGE_GROUP", large_group)
    monkeypatch.setattr(clipping, "TASK_VALUES", task_values)
    rows = generate_skewed_rows(300) + [("flat", 90.0)]
    expected = []
    for key, values in group_values_by_key(rows).items():
        history = [values]
        while len(inliers := history[-1]) > 1:
            mean, threshold = (
                statistics.fmean(inliers),
                3 * statistics.stdev(inliers) + 1e-6,
            )
            if (
                next_inliers := [
                    value for value in inliers if abs(value - mean) <= threshold
                ]
            ) == inliers:
                break
            history.append(next_inliers)
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (
                key,
                len(history) - 1,
                len(inliers),
                len(values) - len(inliers),
                statistics.fmean(inliers),
                stddev,
            )
        )
    assert max(row[1] for row in expected) >= 3
    assert_rows_equal(
        sigma_clipped_stats(
            make_dataframe(spark, "key string, x double", rows), ["key"], "x"
        ),
        expected,
    )


def test_trailing_sum_spans_block_boundaries(spark):
    rng = random.Random(7)
    values = {
        hour: float(rng.randrange(100)) for hour in range(10_000) if rng.random() < 0.3
    }
    rows = [
        ("IT", parse_time("2021-01-01", hour), value) for hour, value in values.items()
    ]
    profiles_df = daily_profiles(
        make_dataframe(
            spark,
            "zone_id string, datetime_utc timestamp_ntz, co2_intensity_direct double",
            rows,
        )
    )
    expected = [
        (*row, sum(values.get(hour - lag, 0.0) for lag in range(24, 192)))
        for hour, row in zip(values, rows)
    ]
    assert_rows_equal(
        with_lookback(profiles_df, 191, {"total": trailing_sum("carbon", 168, 24)}),
        expected,
    )


def find_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(8).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path_nodes),
        *((300, leaf) for leaf in range(200, 400)),
        (70, 71),
        (71, 72),
        (72, 70),
    ]
    edges += [(71, 70), (99, 99)]
    assert_rows_equal(
        connected_components(make_dataframe(spark, "node int, neighbour int", edges)),
        find_connected_components(edges).items(),
    )


@pytest.fixture(scope="module")
def family_series() -> dict[tuple, dict[int, float]]:
    rng = random.Random(9)
    base_signals = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    series = {
        (family, f"{family}{index}"): {
            day: 1e4 + level + rng.gauss(0, 0.6)
            for day, level in enumerate(base_signals[index % 4])
            if rng.random() < 0.6
        }
        for family, size in [("big", 40), ("small", 3), ("lone", 1)]
        for index in range(size)
    }
    series["big", "constant"] = dict.fromkeys(range(40), 0.1)
    series["big", "constant at first"] = {
        day: 0.1 if day < 25 else 900.0 for day in range(40)
    }
    series["big", "barely moves at first"] = {
        day: day * 1e-5 if day < 25 else 900.0 for day in range(40)
    }
    series["big", "ends early"] = {day: float(day % 7) for day in range(20)}
    series["big", "empty"] = {}
    return series


def create_series_df(spark, series):
    rows = [
        (*key, list(values_by_day), list(values_by_day.values()))
        for key, values_by_day in series.items()
    ]
    return make_dataframe(
        spark,
        "family string, member string, steps array<int>, values array<double>",
        rows,
    )


def compute_reference_correlations(series) -> list[tuple]:
    pairs = []
    for left_key, right_key in itertools.combinations(sorted(series), 2):
        common_days = sorted(series[left_key].keys() & series[right_key].keys())
        if left_key[0] == right_key[0] and len(common_days) >= 10:
            aligned_values = [
                [series[key][day] for day in common_days]
                for key in (left_key, right_key)
            ]
            has_variance = all(
                max(values) - min(values) >= 1e-6 for values in aligned_values
            )
            pairs.append(
                (
                    left_key[1],
                    right_key[1],
                    len(common_days),
                    statistics.correlation(*aligned_values) if has_variance else None,
                )
            )
    return pairs


@pytest.mark.parametrize("block_members", [256, 4])
def test_blockwise_correlations_match_brute_force(spark, family_series, block_members):
    correlations_df = pairwise_correlations(
        create_series_df(spark, family_series), 10, block_members
    )
    assert_rows_equal(correlations_df, compute_reference_correlations(family_series))


@pytest.mark.parametrize("block_members", [256, 16])
def test_pruned_correlation_edges_preserve_connected_components(
    spark, family_series, block_members
):
    correlated_pairs = [
        pair[:2]
        for pair in compute_reference_correlations(family_series)
        if (pair[3] or 0) >= 0.7
    ]
    edges = build_correlation_edges(
        create_series_df(spark, family_series), 10, 0.7, block_members
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        correlated_pairs
    )
    assert len(edges) < len(correlated_pairs)


def test_intervals_merge_across_months_but_not_across_gaps(spark):
    hours = [*range(1500), *range(1501, 1503), 20, 21]
    rows = [
        (
            "IT",
            parse_time("2023-12-31", hour),
            parse_time("2023-12-31", hour),
            float(hour % 900),
        )
        for hour in hours
    ]
    rows.append(("SE", parse_time("2024-01-01"), parse_time("2024-01-02"), 1.0))
    intervals_df = make_dataframe(
        spark,
        "zone_id string, first_hour timestamp_ntz, last_hour timestamp_ntz, peak double",
        rows,
    )
    expected = [
        ("IT", parse_time("2023-12-31"), parse_time("2023-12-31", 1499), 899.0),
        ("IT", parse_time("2023-12-31", 1501), parse_time("2023-12-31", 1502), 602.0),
        rows[-1],
    ]
    assert_rows_equal(merge_across_months(merge_within_months(intervals_df)), expected)


def draw_sample(spark, rows, sample_sizes, seed=0, step=1, **options):
    counts_by_key = Counter(key for key, _ in rows)
    quota_rows = [(key, counts_by_key[key], size) for key, size in sample_sizes.items()]
    quotas_df = make_dataframe(
        spark, "key string, value_count long, sample_size long", quota_rows
    )
    df = make_dataframe(
        spark,
        "key string, value int, place int",
        [(*row, index) for index, row in enumerate(rows)][::step],
    )
    sample_df = sampling.stratified_sample(
        df, LookupTable(quotas_df, ["key"]), seed, **options
    )
    return Counter(row[:2] for row in sample_df.collect())


def test_sample_depends_on_seed_but_not_row_order_or_margin(spark):
    rows = [(key, value) for key in ("a", "b", "c", None) for value in range(500)] + [
        ("all", None)
    ] * 3
    sample_sizes = {"a": 40, "b": 40, "c": 40, None: 7, "all": 3}
    sample = draw_sample(spark, rows, sample_sizes)
    assert Counter(key for key, _ in sample.elements()) == sample_sizes
    assert sample <= Counter(rows)
    assert draw_sample(spark, rows, sample_sizes, step=-1, margin=0) == sample
    assert draw_sample(spark, rows, sample_sizes, seed=1) != sample


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [("a", value) for value in range(1, 4001)] + [("a", 0)] * 2000
    sample = draw_sample(spark, rows, {"a": 600})
    assert 160 < sample["a", 0] < 240
    assert draw_sample(spark, rows, {"a": 600}, step=-1) == sample

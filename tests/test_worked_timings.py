"""Test the timing reports on small sets of benchmark runs against hand-computed results."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridtally.cli import main
from gridtally.functions.tags import tag_is, tag_is_not
from tests.building import make_data_folder, make_run_point
from tests.comparing import assert_rows_equal

YEAR_START = date(2024, 1, 1)
BASELINE_TAGS = {"api": "baseline", "format": None, "cache": None}

# Tag overrides for each configuration, keyed by run duration in seconds.
RUN_CONFIGS = {
    1: {},
    2: BASELINE_TAGS,
    3: {"format": "parquet"},
    4: {"cache": "True", "custom": "region"},
    5: {"custom": "region"},
    6: {"api": "rdd", "cache": "True"},
    7: {"api": "rdd", "cache": "True", "custom": "region"},
    8: {"api": "sql", "custom": None},
    9: {"api": "sql"},
    10: {"custom": "Country"},
}

# Expected rows for each report, as (*tags, duration in seconds, position).
EXPECTED_RANKINGS = {
    "runs_by_api": [("df", 1, 0), ("baseline", 2, 1), ("sql", 9, 2)],
    "runs_by_cache": [
        ("df", "True", 4, 0),
        ("df", "False", 5, 1),
        ("rdd", "True", 7, 0),
    ],
    "runs_by_format": [
        ("df", "csv", 1, 0),
        ("df", "parquet", 3, 1),
        ("sql", "csv", 9, 0),
    ],
    "runs_by_size_api": [
        ("baseline", "country", 2, 0),
        ("df", "region", 4, 0),
        ("rdd", "country", 6, 0),
        ("rdd", "region", 7, 1),
        ("sql", None, 8, 0),
        ("sql", "country", 9, 1),
    ],
    "runs_by_size_cache": [("True", "country", 6, 0), ("True", "region", 7, 1)],
    "runs_by_size_format": [("csv", None, 8, 0), ("csv", "country", 9, 1)],
}


@pytest.mark.parametrize("name", EXPECTED_RANKINGS)
def test_report_filters_runs_by_tags_and_half_open_time_range(run_job, name):
    factor_by_time = {
        "2024-02-29 23:59:59.999": 100,
        "2024-03-01": 1,
        "2024-04-01": 100,
    }
    points = [
        make_run_point(timestamp, seconds * factor, **tags)
        for seconds, tags in RUN_CONFIGS.items()
        for timestamp, factor in factor_by_time.items()
    ]
    points += [
        make_run_point("2024-03-01", seconds * 3, "fs_duration", **tags)
        for seconds, tags in RUN_CONFIGS.items()
    ]
    for options, factor, count in [
        ({}, 1, 1),
        ({"field": "fs_duration"}, 3, 1),
        ({"field": None}, 2, 2),
    ]:
        result_df = run_job(
            name,
            {"run_points": points},
            start="2024-03-01",
            stop="2024-04-01",
            **options,
        )
        expected = [
            ("t_q1", *tags, YEAR_START, seconds * factor, count, position)
            for *tags, seconds, position in EXPECTED_RANKINGS[name]
        ]
        assert_rows_equal(result_df.drop("stddev"), expected)


def test_means_tied_at_six_decimals_are_ordered_by_tag_then_year(run_job):
    runs = [
        ("2024", 1.0000004, "df"),
        ("2023", 1.0000003, "rdd"),
        ("2024", 1.0, "rdd"),
        ("2024", 1.000001, None),
    ]
    points = [
        make_run_point(f"{year}-05-01", seconds, api=api) for year, seconds, api in runs
    ]
    result_df = run_job("runs_by_api", {"run_points": points}).select(
        "position", "mean"
    )
    assert_rows_equal(result_df, enumerate(seconds for _, seconds, _ in runs))


def test_cli_options_select_reports_and_fields(spark, tmp_path):
    points = [
        make_run_point("2024-01-01", 1.0),
        make_run_point("2024-01-01", 3.0, "fs_duration"),
    ]
    data_dir = make_data_folder(tmp_path, run_points=points)
    command = "run experiment_report --show 0 --reports api format"
    for option, field, mean in [
        ("--field=fs_duration", "fs_duration", 3),
        ("--all-fields", None, 2),
    ]:
        main(
            [
                *command.split(),
                option,
                "--data",
                data_dir,
                "--save-to",
                f"{tmp_path}/{mean}",
            ]
        )
        saved_df = spark.read.parquet(f"{tmp_path}/{mean}").select(
            "report", "field_name", "tag_format", "mean"
        )
        assert_rows_equal(
            saved_df, [("api", field, None, mean), ("format", field, "csv", mean)]
        )


def test_range_scan_applies_time_range_and_tag_filters(run_job):
    points = [
        make_run_point("2023-06-01", seconds, **tags)
        for seconds, tags in RUN_CONFIGS.items()
    ] + [make_run_point("2023-07-01", 99)]
    filters = [tag_is("custom", "country"), tag_is_not("cache", "True")]
    result_df = run_job(
        "scan_points_range",
        {"run_points": points},
        start="2023-06-01",
        stop="2023-07-01",
        filters=filters,
    )
    assert_rows_equal(result_df.select("field_value"), [(1,), (2,), (3,), (9,)])


def test_computes_speedup_relative_to_baseline(run_job):
    runs = [
        (10, BASELINE_TAGS),
        (14, BASELINE_TAGS),
        (3, {}),
        (3.0000005, {"api": "sql"}),
        (6, {"api": None}),
    ]
    runs += [(0, {"custom": "no baseline"})]
    result_df = run_job(
        "run_speedup_vs_baseline",
        {
            "run_points": [
                make_run_point("2024-01-01", seconds, **tags) for seconds, tags in runs
            ]
        },
    )
    expected = [
        ("df", 12.0, 4.0, True),
        ("sql", 12.0, 12 / 3.0000005, True),
        (None, 12.0, 2.0, False),
    ]
    assert_rows_equal(
        result_df.select("tag_api", "baseline_mean", "speedup", "fastest"),
        [*expected, ("df", None, None, True)],
    )


@pytest.mark.parametrize("runs", [2, 10])
def test_detects_slowdown_with_low_false_positive_rate(run_job, runs):
    rng = random.Random(runs)
    configs = [
        (str(experiment), str(api)) for experiment in range(300) for api in range(10)
    ] * runs
    points = [
        make_run_point("2024-01-01", rng.gauss(10, 1), custom=label, api=api)
        for label, api in configs
    ]
    points += [
        make_run_point(
            "2024-01-01", rng.gauss(10 + 4 * (i % 10 == 9), 1), api=str(i % 10)
        )
        for i in range(100)
    ]
    flagged_rows = (
        run_job("run_gaps_to_fastest", {"run_points": points})
        .filter("clearly_slower")
        .collect()
    )
    assert [row.tag_api for row in flagged_rows if row.tag_custom == "country"] == ["9"]
    assert len({row.tag_custom for row in flagged_rows} - {"country"}) <= 0.05 * 300


def test_gaps_to_fastest_with_zero_and_nonzero_variance(run_job):
    durations_by_api = {"df": (1, 1), "sql": (2, 2), "rdd": (2, 6), "default": (9,)}
    points = [
        make_run_point("2024-01-01", seconds, api=api)
        for api, durations in durations_by_api.items()
        for seconds in durations
    ]
    result_df = run_job("run_gaps_to_fastest", {"run_points": points}).select(
        "gap", "gap_error", "clearly_slower"
    )
    assert_rows_equal(
        result_df, [(0.0, 0.0, False), (1.0, 0.0, True), (3.0, math.sqrt(8 / 2), False)]
    )


def test_phase_shares_count_only_complete_runs(run_job):
    runs = {"2024-01-01": (4, 1, 1), "2024-01-02": (8, 1, 1), "2024-01-03": (50, 50)}
    fields = ["query_duration", "fs_duration", "influx_duration"]
    points = [
        make_run_point(timestamp, *phase)
        for timestamp, durations in runs.items()
        for phase in zip(durations, fields)
    ]
    result_df = run_job("run_phase_shares", {"run_points": points})
    assert_rows_equal(
        result_df, [("t_q1", "df", "csv", "False", 2, 6.0, 1.0, 1.0, 10.0, 0.25)]
    )


def test_coverage_counts_only_planned_cluster_runs(run_job):
    configs = (
        [{}] * 12
        + [BASELINE_TAGS] * 3
        + [{"mode": "local"}, {"api": "sql"}, {"custom": None}]
    )
    result_df = run_job(
        "experiment_coverage",
        {"run_points": [make_run_point("2024-01-01", 1, **tags) for tags in configs]},
    )
    assert_rows_equal(
        result_df.groupBy("runs", "missing_runs").count(),
        [(12, 0, 1), (3, 7, 1), (0, 10, 18)],
    )
    assert result_df.filter(F.col("runs") == 3).first()[:5] == (
        "country",
        "t_q1",
        "baseline",
        None,
        None,
    )

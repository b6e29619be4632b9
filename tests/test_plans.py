"""Check the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from gridtally.jobs import JOBS
from gridtally.operators.joins import LookupTable
from gridtally.plans.reports.monthly import monthly_tables, filter_by_country
from gridtally.plans.reports.yearly import yearly_stats, yearly_stats_in_sql
from gridtally.schema import CARBON, CFE, TIME
from gridtally.sources.exports import drop_headers, read_exports
from gridtally.sources.tables import read_table
from tests.building import make_export_line, write_exports


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_pushed_filters(plan: str) -> str:
    return re.search(r"PushedFilters: (.*)", plan)[1]


@pytest.mark.parametrize("report", [yearly_stats, yearly_stats_in_sql])
def test_yearly_report_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, small_data, plan_of, report
):
    plan = plan_of(report(read_table(spark, small_data, "readings")))
    assert re.findall(r"[<,](\w+):", re.search(r"ReadSchema: .*", plan)[0]) == [
        TIME,
        "country",
        CARBON,
        CFE,
    ]
    assert extract_operators(plan)[:5] == [
        "Scan",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert extract_operators(plan).count("Exchange") == 1


def test_monthly_top_n_pushes_down_filter_and_avoids_full_sort(
    spark, small_data, plan_of
):
    tables = monthly_tables(
        filter_by_country(read_table(spark, small_data, "readings"), "Italy"),
        cache=False,
    )
    plan = plan_of(tables["by_cfe_top"])
    assert "EqualTo(country,Italy)" in extract_pushed_filters(plan)
    assert "TakeOrderedAndProject" in extract_operators(
        plan
    ) and "Sort" not in extract_operators(plan)


def test_time_range_and_tag_filters_are_pushed_down(spark, small_data, plan_of):
    pushed_filters = extract_pushed_filters(
        plan_of(JOBS["scan_points_range"](spark, small_data))
    )
    for expected in [
        "GreaterThanOrEqual(point_time",
        "LessThan(point_time",
        "tag_format,csv",
        "tag_cache,True",
    ]:
        assert expected in pushed_filters


def test_drop_headers_does_not_shuffle(spark, tmp_path, plan_of):
    raw_dir = write_exports(tmp_path, {"IT_2021_hourly.csv": [make_export_line()]})
    assert "Exchange" not in extract_operators(
        plan_of(drop_headers(read_exports(spark, raw_dir)))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("project_readings", 0),
        ("infer_export_types", 1),
        ("cleanest_daily_window", 1),
        ("carbon_cfe_fit", 1),
        ("zone_country_rollup", 2),
        ("compare_two_countries", 2),
        ("national_vs_zonal", 2),
        ("year_over_year", 2),
        ("rolling_carbon_mean", 2),
        ("missing_hour_gaps", 2),
        ("carbon_outliers", 2),
        ("experiment_coverage", 2),
        ("run_speedup_vs_baseline", 2),
        ("revision_impact", 2),
    ],
)
def test_analysis_jobs_scan_once_without_joins_or_python_udfs(
    spark, small_data, plan_of, name, shuffles
):
    operators = extract_operators(plan_of(JOBS[name](spark, small_data)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [
        operator
        for operator in operators
        if re.search("Join|Cartesian|Python|Pandas|Arrow", operator)
    ]


def test_lookup_is_broadcast_only_when_small(spark, plan_of, request):
    assert "BroadcastHashJoin" in extract_operators(
        plan_of(LookupTable(spark.range(9), ["id"]).attach(spark.range(99)))
    )
    request.getfixturevalue("as_if_large")
    assert "BroadcastExchange" not in extract_operators(
        plan_of(LookupTable(spark.range(9), ["id"]).attach(spark.range(99)))
    )

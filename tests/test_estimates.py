"""Test that estimates match the exact results within their documented error bounds."""

import bisect
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtally.functions.periods import from_epoch_hour
from gridtally.plans.estimates.distinct_hours import (
    approx_distinct_zone_hours,
    build_monthly_sketches,
    estimate_yearly_zone_hours,
)
from gridtally.plans.estimates.percentiles import (
    approx_carbon_percentiles,
    approx_run_percentiles,
)
from gridtally.plans.estimates.preview import sampled_yearly_means
from gridtally.sources.datasets import read_readings
from gridtally.sources.tables import read_table
from tests.comparing import assert_rows_equal, connect_duckdb

CARBON_VALUES_SQL = """
    SELECT country, year(datetime_utc), list(co2_intensity_direct)
    FROM readings WHERE co2_intensity_direct IS NOT NULL GROUP BY ALL
"""
RUN_VALUES_SQL = "SELECT measurement, tag_api, tag_format, field_name, list(field_value) FROM run_points GROUP BY ALL"
ZONE_HOURS_SQL = """
    SELECT if(grouping(country) = 0, 'country', 'year'), year(datetime_utc) AS y, country,
           count(*), count(DISTINCT (zone_id, datetime_utc))
    FROM (FROM readings UNION ALL BY NAME FROM reading_updates)
    GROUP BY y, ROLLUP (country)
"""


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def query_values_by_group(data_dir: str, query: str) -> dict[tuple, list[float]]:
    return {
        row[:-1]: sorted(row[-1])
        for row in connect_duckdb(data_dir).execute(query).fetchall()
    }


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (approx_carbon_percentiles, CARBON_VALUES_SQL),
        (approx_run_percentiles, RUN_VALUES_SQL),
    ],
    ids=["carbon", "runs"],
)
def test_percentiles_are_observed_values_within_rank_tolerance(spark, data, job, query):
    groups = query_values_by_group(data, query)
    result = job(spark, data)
    num_keys = result.columns.index("value_count")
    for row in result.collect():
        values = groups.pop(row[:num_keys])
        assert row.value_count == len(values)
        assert list(row[num_keys + 1 :]) == sorted(row[num_keys + 1 :])
        for name in result.columns[num_keys + 1 :]:
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = len(values) / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= int(name[1:]) / 100 * len(values)
                <= max_rank + tolerance
            )
    assert not groups


def test_distinct_zone_hours_are_within_five_percent(spark, data):
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(data).execute(ZONE_HOURS_SQL).fetchall()
    }
    for row in approx_distinct_zone_hours(spark, data).collect():
        row_count, zone_hours = exact.pop(row[:3])
        assert row.row_count == row_count
        assert abs(row.zone_hours - zone_hours) <= max(0.05 * zone_hours, 2)
    assert not exact


def test_sketch_size_is_bounded_and_duplicates_do_not_change_large_estimates(spark):
    january_hour = from_epoch_hour(F.col("id") % 700).alias("datetime_utc")
    zone = F.floor(F.col("id") / 700).alias("zone_id")
    df = spark.range(350_000).select(
        F.lit("Italy").alias("country"), zone, january_hour
    )
    baseline = build_monthly_sketches({"a": df})
    with_duplicates = build_monthly_sketches(
        {"a": df.repartition(3), "b": df.filter("zone_id < 200").coalesce(1)}
    )
    assert baseline.agg(F.max(F.length("sketch"))).first()[0] <= 256 * 1024
    [estimate] = {
        row.zone_hours
        for sketches in (baseline, with_duplicates)
        for row in estimate_yearly_zone_hours(sketches).collect()
    }
    assert estimate == pytest.approx(350_000, rel=0.05)


def test_sampled_means_are_within_tolerance_of_exact_means(spark, data, tmp_path):
    groups = query_values_by_group(data, CARBON_VALUES_SQL)
    result = sampled_yearly_means(spark, data, str(tmp_path))
    for row in result.collect():
        values = groups.pop(row[:2])
        sample_size = min(max(math.ceil(len(values) / 100), 100), len(values))
        tolerance = (
            0
            if sample_size == len(values)
            else 4 * statistics.pstdev(values) / math.sqrt(sample_size)
        )
        assert (row.value_count, row.sample_size) == (len(values), sample_size)
        assert abs(row.carbon_mean - statistics.fmean(values)) <= tolerance + 1e-6
    assert not groups

    sample = read_readings(spark, str(tmp_path / "sampled_readings.parquet"))
    assert Counter(sample.collect()) <= Counter(
        read_table(spark, data, "readings").collect()
    )
    sample_stats = sample.groupBy("country", F.year("datetime_utc")).agg(
        F.count("*"), F.avg("co2_intensity_direct")
    )
    assert_rows_equal(result.drop("value_count"), sample_stats.collect())

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridtally.functions import periods
from gridtally.functions.arrays import array_median
from gridtally.functions.numbers import is_finite, format_plain_decimal
from gridtally.functions.places import is_national, to_country_code, zone_country_code
from gridtally.functions.tags import boolean_to_tag, tag_is, tag_is_not
from tests.building import parse_time, make_dataframe


def evaluate_column(spark, ddl, values, column):
    return [
        row[0]
        for row in make_dataframe(spark, ddl, [(value,) for value in values])
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("zone", ["Europe/Rome", "America/Santiago", "Asia/Kathmandu"])
def test_periods_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    dst_gap_times = [parse_time("2021-03-28 02:00"), parse_time("2022-09-11 00:00")]
    times = [
        *dst_gap_times,
        parse_time("2023-12-31 23:00"),
        parse_time("1969-12-31 23:00"),
    ]
    df = make_dataframe(session, "t timestamp_ntz", [(time,) for time in times]).select(
        periods.month_label("t"),
        periods.year_start("t"),
        periods.period_start(periods.month_label("t")),
        periods.epoch_hour("t"),
        periods.from_epoch_hour(periods.epoch_hour("t")),
        periods.epoch_micros("t"),
        periods.from_epoch_micros(periods.epoch_micros("t")),
    )
    for time, row in zip(times, df.collect(), strict=True):
        hour = (time - datetime(1970, 1, 1)) // timedelta(hours=1)
        month = datetime(time.year, time.month, 1)
        assert row == (
            f"{time:%Y_%m}",
            date(time.year, 1, 1),
            month,
            hour,
            time,
            hour * 3_600_000_000,
            time,
        )


def test_period_start_of_year_label_is_january_first(spark):
    assert evaluate_column(
        spark, "label string", ["2024", None], periods.period_start("label")
    ) == [parse_time("2024-01-01"), None]


def test_timestamps_are_floored_to_millis_before_and_after_epoch(spark):
    times = [
        parse_time("2023-12-31 23:59:59.999999"),
        parse_time("1969-12-31 23:59:59.000900"),
    ]
    expected = [
        parse_time("2023-12-31 23:59:59.999"),
        parse_time("1969-12-31 23:59:59"),
    ]
    assert (
        evaluate_column(spark, "t timestamp_ntz", times, periods.floor_to_millis("t"))
        == expected
    )


def test_in_range_includes_start_and_excludes_stop(spark):
    stop = datetime(2024, 1, 1, 3, tzinfo=timezone(timedelta(hours=1)))
    times = [parse_time("2024-01-01", hour) for hour in (-1, 0, 1, 2)]
    is_in_range = periods.in_range("t", date(2024, 1, 1), stop)
    assert evaluate_column(spark, "t timestamp_ntz", times, is_in_range) == [
        False,
        True,
        True,
        False,
    ]


def test_only_exact_country_names_are_mapped_to_codes(spark):
    names = ["Italy", "Sweden", "ITALY", "Italy ", "", None]
    assert evaluate_column(spark, "country string", names, to_country_code()) == [
        "IT",
        "SE",
        *names[2:],
    ]


def test_zone_ids_split_at_first_hyphen(spark):
    parts = evaluate_column(
        spark,
        "zone_id string",
        ["IT", "IT-S-2", "-X"],
        F.struct(zone_country_code(), is_national()),
    )
    assert parts == [("IT", True), ("IT", False), ("", False)]


def test_null_tag_is_excluded_by_tag_is_and_included_by_tag_is_not(spark):
    points = make_dataframe(spark, "tag_cache string", [("True",), ("true",), (None,)])
    assert [
        row[0] for row in points.filter(tag_is("cache", "True", "False")).collect()
    ] == ["True"]
    assert [row[0] for row in points.filter(tag_is_not("cache", "True")).collect()] == [
        "true",
        None,
    ]


def test_booleans_are_converted_to_capitalised_tags(spark):
    assert evaluate_column(
        spark, "flag boolean", [True, False, None], boolean_to_tag("flag")
    ) == ["True", "False", None]


def test_plain_decimals_preserve_precision_without_scientific_notation(spark):
    values = [12.0, 100.0, -0.5, 1e7, 1.25e-7, 1 / 3, 5e-324, 1.7e308]
    formatted = evaluate_column(
        spark, "x double", values, format_plain_decimal(F.col("x"))
    )
    assert formatted[:5] == ["12", "100", "-0.5", "10000000", "0.000000125"]
    assert [float(text) for text in formatted] == values
    assert not any("E" in text for text in formatted)


def test_nan_and_infinity_are_not_finite(spark):
    assert evaluate_column(
        spark, "x double", [1.0, math.nan, -math.inf], is_finite("x")
    ) == [True, False, False]


def test_median_of_even_length_array_averages_middle_values(spark):
    arrays = [[3.0], [1.0, 2.0, 9.0], [1.0, 2.0, 4.0, 9.0]]
    assert evaluate_column(spark, "xs array<double>", arrays, array_median("xs")) == [
        3.0,
        2.0,
        3.0,
    ]

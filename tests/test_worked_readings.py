"""Test the data quality and analysis jobs on small sets of readings against hand-computed results."""

from datetime import date

import pytest

from gridtally.schema import CARBON
from tests.building import (
    HEADER,
    make_archive_rows,
    parse_time,
    make_export_line,
    make_message,
    make_reading,
)
from tests.comparing import assert_rows_equal


def series(start: str, values, **columns) -> list[dict]:
    """Build hourly readings from ``start``, skipping hours whose value is ``...``."""
    return [
        make_reading(parse_time(start, hour), value, **columns)
        for hour, value in enumerate(values)
        if value is not ...
    ]


@pytest.fixture
def on_readings(run_job):
    return lambda job_name, rows: run_job(job_name, {"readings": rows})


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(on_readings):
    start = "2023-12-31 21:00"
    rows = series(start, [None, 0.0, *[...] * 5, None, 7.0, *[...] * 7, 1.0, None])
    expected_gaps = [
        ("IT", parse_time(start, 2), parse_time(start, 7), 6),
        ("IT", parse_time(start, 9), parse_time(start, 15), 7),
    ]
    assert_rows_equal(on_readings("missing_hour_gaps", rows), expected_gaps)
    expected_filled = [
        ("IT", parse_time(start, 1 + step), float(step), 0 < step < 7)
        for step in range(8)
    ]
    assert_rows_equal(
        on_readings("fill_short_gaps", rows),
        [*expected_filled, ("IT", parse_time(start, 16), 1.0, False)],
    )


def test_outliers_require_24_values_and_deviation_above_six_mads(on_readings):
    values = [9.0, 11.0] * 10 + [4.0, 16.0, 3.9, 16.1]
    result_df = on_readings(
        "carbon_outliers",
        series("2024-01-01", values) + series("2024-02-01", [1.0] * 22 + [99.0]),
    )
    assert_rows_equal(
        result_df.select("carbon", "median", "mad"),
        [(3.9, 10.0, 1.0), (16.1, 10.0, 1.0)],
    )


def test_extreme_value_affects_only_rolling_windows_containing_it(on_readings):
    means = sorted(
        on_readings(
            "rolling_carbon_mean", series("2024-01-01", [1e20] + [300.37] * 400)
        ).collect()
    )
    assert means[23].mean_24h > 1e18 and means[167].mean_168h > 1e17
    unaffected_means = [row.mean_24h for row in means[24:]] + [
        row.mean_168h for row in means[168:]
    ]
    assert unaffected_means == pytest.approx([300.37] * len(unaffected_means), abs=1e-9)


def test_coverage_includes_empty_months(on_readings):
    rows = [
        make_reading("2024-01-31", None),
        make_reading("2024-01-31", 1.0, None),
        make_reading("2024-03-01"),
    ]
    expected = [
        ("2024_01", 2, 1, 743, 1, 1),
        ("2024_02", 0, 0, 696, 0, 0),
        ("2024_03", 1, 1, 743, 0, 0),
    ]
    assert_rows_equal(on_readings("monthly_coverage", rows).drop("zone_id"), expected)


def test_rollup_averages_rows_not_zone_means(on_readings):
    rows = series("2024-01-01", [1.0, 2.0]) + [
        make_reading("2024-01-01", 6.0, zone="IT-N")
    ]
    result_df = on_readings(
        "zone_country_rollup",
        [*rows, make_reading("2024-01-01", 11.0, zone="X", country=None)],
    )
    expected_zones = [
        ("zone", "Italy", "IT", 1.5),
        ("zone", "Italy", "IT-N", 6.0),
        ("zone", None, "X", 11.0),
    ]
    expected_totals = [
        ("country", "Italy", None, 3.0),
        ("country", None, None, 11.0),
        ("all", None, None, 5.0),
    ]
    assert_rows_equal(
        result_df.select("level", "country", "zone_id", "carbon_mean"),
        expected_zones + expected_totals,
    )


def test_monthly_extremes_tied_at_six_decimals_are_ordered_by_date(on_readings):
    means = [5.0000001, 5.0000004, 5.0, 9.0, 1.0, 5.000002]
    rows = [
        make_reading(f"2024-0{month}-01", mean, None)
        for month, mean in enumerate(means, 1)
    ]
    ranked = [
        (row.side, int(row.date[-1]))
        for row in sorted(on_readings("monthly_extremes_by_zone", rows).collect())
    ]
    assert ranked == [
        *(("bottom", month) for month in (5, 1, 2, 3, 6)),
        *(("top", month) for month in (4, 6, 1, 2, 3)),
    ]


def test_all_hours_tied_for_minimum_are_flagged_cleanest(on_readings):
    result_df = on_readings(
        "hour_of_day_profile", series("2024-01-01", [2.0, 2.0000005, 2.00001, None])
    )
    assert_rows_equal(
        result_df.select("hour_of_day", "cleanest"),
        enumerate([True, True, False, False]),
    )


def test_year_over_year_compares_only_same_month_of_previous_year(on_readings):
    carbon_by_month = {
        "2021-05": 0.0,
        "2022-05": 4.0,
        "2023-05": 2.0,
        "2022-06": 8.0,
        "2024-06": 8.0,
    }
    result_df = on_readings(
        "year_over_year",
        [
            make_reading(f"{month}-01", carbon)
            for month, carbon in carbon_by_month.items()
        ],
    )
    matched_df = result_df.dropna(subset="carbon_year_before").select(
        "date", "carbon_year_before", "carbon_ratio"
    )
    assert_rows_equal(matched_df, [("2022_05", 0.0, None), ("2023_05", 4.0, 0.5)])


def test_balanced_mean_weights_zones_equally_and_months_by_day_count(on_readings):
    rows = series("2023-01-01", [0.0] * 3) + [
        make_reading("2023-01-01", 118.0, zone="IT-N"),
        make_reading("2023-02-01", 0.0),
    ]
    assert_rows_equal(
        on_readings("yearly_mean_bias", rows), [("Italy", 2023, 2, 23.6, 31.0, -7.4)]
    )


def test_series_are_compared_on_overlapping_hours(on_readings):
    italy_rows = series("2024-01-01", [10.0, 20.0, 30.0])
    other_values = [4.0, 22.0, None, 7.0, 7.0]
    sweden_rows = series("2024-01-01", other_values, country="Sweden", zone="SE")
    assert_rows_equal(
        on_readings("compare_two_countries", italy_rows + sweden_rows),
        [("2024_01", 2, 1, 2, 15.0, 13.0, 6.0)],
    )
    subzone_rows = series("2024-01-01", other_values, zone="IT-SE94")
    assert_rows_equal(
        on_readings("national_vs_zonal", italy_rows + subzone_rows + sweden_rows),
        [("IT", "2024_01", 2, 15.0, 13.0, 4.0, 6.0)],
    )


def test_cleanest_window_is_contiguous_and_load_shift_uses_previous_day(on_readings):
    rows = series("2024-01-01", [0.0, 0.0, ..., 3.0, 3.0, 3.0, 3.0]) + series(
        "2024-01-02", [1.0] * 3 + [7.0] * 3
    )
    expected_windows = [
        (date(2024, 1, 1), parse_time("2024-01-01 03:00"), 3.0, 2.0),
        (date(2024, 1, 2), parse_time("2024-01-02"), 1.0, 4.0),
    ]
    assert_rows_equal(
        on_readings("cleanest_daily_window", rows).drop("zone_id"), expected_windows
    )
    assert_rows_equal(
        on_readings("load_shift_savings", rows), [("IT", 2024, 1, 4.0, 7.0, 1.0)]
    )


def test_deduplication_prefers_measured_and_complete_rows(on_readings):
    timestamp = "2024-01-01"
    rows = [
        make_reading(timestamp, 1.0, data_estimated=True),
        make_reading(timestamp, 2.0, None),
        make_reading(timestamp, 4.0),
        make_reading(timestamp, 3.0),
    ]
    assert_rows_equal(
        on_readings("dedupe_readings", rows * 2).select(CARBON, "copies"), [(3.0, 8)]
    )


def test_label_repair_uses_most_frequent_country_and_latest_zone_name(on_readings):
    labels = [
        ("Italy", "Old"),
        ("Italy", "Old"),
        ("ITALY", "New"),
        ("", ""),
        ("", None),
        ("", None),
    ]
    rows = [
        make_reading(parse_time("2024-01-01", i), i, country=country, zone_name=name)
        for i, (country, name) in enumerate(labels)
    ]
    rows += [
        make_reading("2024-01-01", 9, zone="X", country=label, zone_name=label)
        for label in ("a", "B")
    ]
    rows += [make_reading("2024-01-01", 9, zone="Y", country=None, zone_name=None)]
    result_df = on_readings("repair_zone_labels", rows).select(
        "country", "zone_name", "repaired"
    )
    assert_rows_equal(
        result_df,
        [
            *[("Italy", "New", True)] * 6,
            ("B", "B", True),
            ("B", "B", False),
            (None, None, False),
        ],
    )


def test_estimation_method_is_reported_only_for_estimated_rows(on_readings):
    flags = [True, True, False, None]
    rows = [
        make_reading("2024-01-01", data_estimated=flag, data_estimation_method="model")
        for flag in flags
    ]
    result_df = on_readings("estimated_share", rows).select("status", "method", "share")
    assert_rows_equal(
        result_df,
        [
            ("estimated", "model", 0.5),
            ("measured", None, 0.25),
            ("unknown", None, 0.25),
        ],
    )


def test_sources_are_trimmed_lowercased_and_counted_once_per_row(on_readings):
    rows = [
        make_reading("2024-01-01", data_source=sources)
        for sources in (" A;a ;", "a;É", " ; ", None)
    ]
    result_df = on_readings("source_usage", rows).drop("year", "zones")
    assert_rows_equal(result_df, [("a", 2, 1), ("É", 1, 0), (None, 2, 2)])


def test_linear_regression_handles_sloped_horizontal_and_vertical_data(on_readings):
    points_by_zone = {
        "sloped": [(0, 0), (2, 1), (1, 2)],
        "level": [(5, 0), (5, 1)],
        "upright": [(1, 3), (2, 3), (9, None)],
    }
    rows = [
        make_reading("2024-01-01", *point, zone=zone)
        for zone, points in points_by_zone.items()
        for point in points
    ]
    expected = [
        ("sloped", 3, 0.5, 0.5, 0.25),
        ("level", 2, 0.0, 5.0, None),
        ("upright", 2, None, None, None),
    ]
    assert_rows_equal(on_readings("carbon_cfe_fit", rows).drop("year"), expected)


def test_proxy_is_national_zone_or_other_subzones(on_readings):
    patterns = {
        "IT": [1, 1, 3, 3],
        "IT-A": [1, 1, 3, 3],
        "IT-B": [0, 8, 0, 8],
        "IT-C": [1, 3, 1, 3],
        "SE": [1, 2] * 2,
    }
    daily_values = [
        (zone, parse_time("2024-01-01", 24 * day), pattern[day % 4])
        for zone, pattern in patterns.items()
        for day in range(32)
    ]
    result_df = on_readings(
        "stand_in_zones",
        [make_reading(day, carbon, zone=zone) for zone, day, carbon in daily_values],
    ).drop("days")
    expected_subzones = [
        ("IT-A", "IT", 1.0, True),
        ("IT-B", "IT-*", 2**-0.5, True),
        ("IT-C", "IT-*", 4 / 17**0.5, True),
    ]
    assert_rows_equal(result_df, [("IT", "IT-*", 26**-0.5, False), *expected_subzones])


def test_revision_impact_is_relative_to_first_published_version(run_job):
    versions = [
        (3, "2024-02-01", 10.0),
        (2, "2024-02-02", 99.0),
        (1, "2024-02-03", 16.0),
    ]
    updates = [
        make_message(message_id, published_at, "2024-01-01", carbon)
        for message_id, published_at, carbon in versions * 2
    ]
    result_df = run_job(
        "revision_impact",
        {
            "reading_updates": [
                *updates,
                make_message(4, "2024-02-01", "2024-01-02", 20.0),
            ]
        },
    )
    assert_rows_equal(result_df, [("Italy", "2024_01", 2, 1, 15.0, 18.0, 6.0)])


def test_export_completeness_accounts_for_leap_years(run_job):
    line_counts = {
        "IT_2021_hourly.csv.1": 5,
        "IT_2022_hourly.csv": 0,
        "IT_2023_hourly.csv": 8760,
        "IT_2024_hourly.csv": 8760,
    }
    lines = make_archive_rows(
        {
            name: [HEADER] + [""] * count
            for name, count in (line_counts | {"notes": 1}).items()
        }
    )
    expected = [
        (2021, None, "missing"),
        (2022, 0, "empty"),
        (2023, 8760, "full"),
        (2024, 8760, "short"),
    ]
    assert_rows_equal(
        run_job("missing_exports", {"export_lines": lines}).drop("zone_id"), expected
    )


def test_type_inference_falls_back_to_string_on_single_mismatch(run_job):
    lines = [
        HEADER,
        make_export_line(name="7", flag="TRUE"),
        make_export_line(carbon=""),
        "cut,short",
    ]
    result_rows = sorted(
        run_job(
            "infer_export_types",
            {"export_lines": make_archive_rows({"IT_hourly": lines})},
        ).collect()
    )
    expected_types = "timestamp string string string integer double integer integer string boolean empty"
    assert [row.inferred_type for row in result_rows] == expected_types.split()
    assert [row.empty_values for row in result_rows] == [
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        2,
    ]


def test_exports_are_reconciled_with_readings_by_hour(run_job):
    lines = [
        make_export_line(f"2021-01-01 0{hour}:00:00", carbon=raw_value)
        for hour, raw_value in enumerate(["1", "5", "x", "1"])
    ]
    tables = {
        "export_lines": make_archive_rows({"IT_hourly": [HEADER, *lines]}),
        "readings": series("2021-01-01", [1.0] * 3),
    }
    assert_rows_equal(
        run_job("reconcile_exports", tables), [("IT", 2021, 1, 1, 1, 1, 4.0)]
    )

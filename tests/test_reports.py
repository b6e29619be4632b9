"""Tests for the yearly and monthly reports and their CLI, using a small dataset with hand-computed results."""

from datetime import datetime, timezone

import pytest

from gridtally.cli import main
from gridtally.jobs import JOBS
from gridtally.plans.reports.extracts import sort_readings
from gridtally.plans.reports.monthly import (
    monthly_rankings,
    monthly_report,
    monthly_report_sql,
)
from gridtally.plans.reports.runner import ReportOptions, timed_report_run
from gridtally.plans.reports.yearly import yearly_country_stats, yearly_stats
from gridtally.sources.datasets import (
    FORMATS,
    combined_folder,
    dataset_path,
    write_readings,
)
from gridtally.sources.point_store import PointStore
from tests.building import read_csv_lines, make_data_folder, make_reading, table
from tests.comparing import assert_rows_equal

ITALY = [
    make_reading("2021-01-01 00:00", 300.0, 40.0),
    make_reading("2021-01-31 23:00", 200.0, 60.0),
    make_reading("2021-03-28 02:00", 250.0, 50.0, "IT-NO"),
    make_reading("2021-12-31 23:00", 450.0, 10.0),
    make_reading("2022-01-01 00:00", None, 70.0),
]
OTHER_READINGS = [
    make_reading("2024-02-29 12:00", 4.0, 99.0, "SE", "Sweden"),
    make_reading("2024-02-29 12:00", 4.0, 99.0, "SE", "Sweden"),
    make_reading("2024-03-01 00:00", 1.0, 96.0, "SE", "Sweden"),
    make_reading("2021-06-01 00:00", -2.0, 80.0, "ES", 'Spain, "Outer" '),
]
YEARLY_CSV = [
    "date,country,carbon-mean,carbon-min,carbon-max,cfe-mean,cfe-min,cfe-max",
    "2021,IT,300.0,200.0,450.0,40.0,10.0,60.0",
    "2022,IT,,,,70.0,70.0,70.0",
    "2024,SE,3.0,1.0,4.0,98.0,96.0,99.0",
    '2021,"Spain, ""Outer"" ",-2.0,-2.0,-2.0,80.0,80.0,80.0',
]
MONTH_HEADER = "date,carbon-intensity,cfe"
JANUARY = "2021_01,250.0,50.0"
MARCH = "2021_03,250.0,50.0"
DECEMBER = "2021_12,450.0,10.0"
NO_CARBON = "2022_01,,70.0"
MONTHLY_CSV = {
    "by_date": [MONTH_HEADER, JANUARY, MARCH, DECEMBER, NO_CARBON],
    "by_carbon_intensity_top": [MONTH_HEADER, DECEMBER, JANUARY],
    "by_carbon_intensity_bottom": [MONTH_HEADER, JANUARY, MARCH],
    "by_cfe_top": [MONTH_HEADER, NO_CARBON, JANUARY],
    "by_cfe_bottom": [MONTH_HEADER, DECEMBER, JANUARY],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return make_data_folder(
        tmp_path_factory.mktemp("tables"), readings=OTHER_READINGS + ITALY
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("root")
    for file_format in FORMATS:
        for name, rows in {"italy": ITALY, "others": OTHER_READINGS}.items():
            write_readings(
                table(spark, "readings", rows),
                dataset_path(combined_folder(folder), name, file_format),
            )
    return folder


def saved_lines(folder) -> list[str]:
    lines_per_file = read_csv_lines(folder)
    return [
        lines_per_file[0][0],
        *(line for lines in lines_per_file for line in lines[1:]),
    ]


def read_csv_tables(folder) -> dict[str, list[str]]:
    return {subfolder.name: saved_lines(subfolder) for subfolder in folder.iterdir()}


def test_yearly_report_writes_sorted_csv(spark, data, tmp_path, any_size):
    yearly_country_stats(spark, data, str(tmp_path))
    assert saved_lines(tmp_path / "query_1") == YEARLY_CSV
    yearly_country_stats(spark, data, str(tmp_path), single_file=True)
    assert read_csv_lines(tmp_path / "query_1") == [YEARLY_CSV]


def test_yearly_report_unions_datasets_without_deduplicating(spark):
    first_df = table(spark, "readings", ITALY[:1])
    second_df = table(spark, "readings", ITALY[:2])
    assert_rows_equal(
        yearly_stats(first_df, second_df).select("date", "country", "carbon_mean"),
        [("2021", "IT", 800 / 3)],
    )


def test_monthly_report_writes_five_sorted_tables(spark, data, tmp_path, any_size):
    monthly_report(spark, data, str(tmp_path), country="Sweden", single_file=True)
    assert read_csv_lines(tmp_path / "query_2/by_cfe_bottom") == [
        [MONTH_HEADER, "2024_03,1.0,96.0", "2024_02,4.0,99.0"]
    ]
    monthly_report(spark, data, str(tmp_path), months=2)
    assert read_csv_tables(tmp_path / "query_2") == MONTHLY_CSV


def test_monthly_rankings_sort_null_means_last(spark, data, tmp_path):
    monthly_rankings(spark, data, str(tmp_path))
    assert read_csv_tables(tmp_path / "query_2") == {
        "by_carbon_intensity": [MONTH_HEADER, DECEMBER, JANUARY, MARCH, NO_CARBON],
        "by_cfe": [MONTH_HEADER, NO_CARBON, JANUARY, MARCH, DECEMBER],
    }


def test_sql_report_views_remain_queryable(spark, data):
    monthly_report_sql(spark, data)
    assert spark.sql("SELECT count(*) FROM carbon_data").first()[0] == len(ITALY)
    assert spark.sql("SELECT cfe FROM base WHERE date = '2021_12'").first()[0] == 10.0


def test_sort_readings_preserves_global_order_across_files(
    spark, small_data, tmp_path, as_if_large
):
    row_count = sort_readings(spark, small_data, str(tmp_path)).count()
    assert len(read_csv_lines(tmp_path / "sorted_readings")) > 1
    header, *lines = saved_lines(tmp_path / "sorted_readings")
    assert header == "position,country,datetime_utc,zone_id,carbon,cfe"
    assert [int(line.partition(",")[0]) for line in lines] == list(range(row_count))


@pytest.mark.parametrize(
    ("variant", "options"),
    [
        ("rdd-csv-n", ""),
        ("df-parquet-1", "--api df --format parquet --single-file"),
        ("sql-avro-n", "--api sql --format avro"),
        ("sql-csv-1", "--api sql --no-cache --single-file"),
        ("default-avro-n", "--api default --format avro --no-cache"),
    ],
)
def test_reports_match_across_apis_and_formats(root, variant, options):
    other_variant_folder = root / "results/query_1/another-variant"
    other_variant_folder.mkdir(parents=True, exist_ok=True)
    main(f"report --root {root} --yearly --monthly --save --months 2 {options}".split())
    assert saved_lines(root / "results/query_1" / variant) == YEARLY_CSV
    assert read_csv_tables(root / "results/query_2" / variant) == MONTHLY_CSV
    assert other_variant_folder.exists()


def test_cli_shows_and_publishes_report_without_saving(spark, root, tmp_path, capsys):
    dataset = dataset_path(combined_folder(root), "others", "csv")
    main(
        f"report --root file://{tmp_path} --datasets {dataset} --yearly --show --publish --timed --label big".split()
    )
    assert "|2024|SE" in capsys.readouterr().out
    assert not (tmp_path / "results").exists()
    timings_df = (
        PointStore.under(spark, str(tmp_path))
        .read("t_q1")
        .select("tag_api", "tag_custom", "field_name")
    )
    assert_rows_equal(
        timings_df,
        [("rdd", "big", "query_duration"), ("rdd", "big", "influx_duration")],
    )


@pytest.mark.parametrize(
    "options", ["", "--yearly --api baseline", "--yearly --format json"]
)
def test_cli_rejects_invalid_options(options):
    with pytest.raises(SystemExit) as exc_info:
        main(f"report --root unused {options}".split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "options",
    [{"reports": []}, {"api": "x"}, {"file_format": "json"}, {"datasets": ["a.avro"]}],
)
def test_report_options_reject_invalid_values(options):
    with pytest.raises(ValueError):
        ReportOptions("unused", **options)


def test_cli_lists_jobs_and_runs_job_with_parameters(spark, data, tmp_path, capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(name in listing for name in JOBS)
    main(
        f"run monthly_report_sql --data {data} --country Sweden --months 1 --save-to {tmp_path}/rows".split()
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2 + 4


def test_cli_save_to_does_not_overwrite_existing_folder(spark, data, tmp_path):
    (tmp_path / "notes.txt").write_text("made-up notes")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(f"run project_readings --data {data} --save-to {tmp_path}".split())
    assert (tmp_path / "notes.txt").exists()


def test_timed_runs_append_one_point_per_report(spark, data, tmp_path):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = timed_report_run(spark, data, str(tmp_path)).collect()
    end_time = datetime.now(timezone.utc).replace(tzinfo=None)

    phases = ["query_duration", "fs_duration", "influx_duration"]
    tags = ("local", "df", "parquet", "True", "False", None)
    assert_rows_equal(
        [row[1:-1] for row in rows],
        [(name, *tags, phase) for name in ("t_q1", "t_q2") for phase in phases],
    )
    assert len({(row.measurement, row.point_time) for row in rows}) == 2
    assert all(
        start_time <= row.point_time <= end_time
        and row.point_time.microsecond % 1000 == 0
        for row in rows
    )
    assert all(0 < row.field_value == round(row.field_value, 3) for row in rows)
    assert (
        sum(row.field_value for row in rows) <= (end_time - start_time).total_seconds()
    )

    assert set(rows) < set(timed_report_run(spark, data, str(tmp_path)).collect())
    counts_df = (
        PointStore.under(spark, str(tmp_path)).read().groupBy("measurement").count()
    )
    assert_rows_equal(
        counts_df, [("query_1", 21), ("query_2", 7), ("t_q1", 6), ("t_q2", 6)]
    )
    assert saved_lines(tmp_path / "results/query_1/df-parquet-n") == YEARLY_CSV

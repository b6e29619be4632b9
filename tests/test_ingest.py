import pytest

from gridtally.cli import main
from gridtally.plans.ingest.chain import build_reports
from gridtally.plans.ingest.combine import combine_exports
from gridtally.plans.ingest.convert import convert_datasets
from gridtally.plans.ingest.incremental import ExportLoader
from gridtally.plans.ingest.validate import validate_exports
from gridtally.plans.timings.comparisons import runs_by_size_format
from gridtally.sources.datasets import read_readings
from gridtally.streaming.statistics import stream_yearly_stats
from tests.building import (
    HEADER,
    make_archive_rows,
    read_csv_lines,
    make_data_folder,
    make_export_line,
    write_exports,
)
from tests.comparing import assert_rows_equal

VALID_LINE = make_export_line()
LOW_CARBON_LINE = make_export_line(carbon="100")


def test_combine_raises_on_missing_input_dir_and_preserves_existing_output(
    spark, tmp_path
):
    combine_exports(
        spark,
        write_exports(tmp_path / "raw", {"IT_2021_hourly.csv": [VALID_LINE]}),
        str(tmp_path),
    )
    with pytest.raises(FileNotFoundError):
        combine_exports(spark, str(tmp_path / "absent"), str(tmp_path))
    assert read_csv_lines(tmp_path / "combined_dataset-italy_hourly.csv") == [
        [VALID_LINE]
    ]


def test_combine_is_idempotent(spark, tmp_path):
    exports = {
        "IT_2021_hourly.csv": ["a", "", "a"],
        "IT-SE_2021_hourly.csv": ["b"],
        "IT_2021_daily.csv": ["c"],
    }
    raw_dir = write_exports(tmp_path / "raw", exports | {"SE_2024_hourly.csv": []})
    for _ in range(2):
        datasets = combine_exports(spark, raw_dir, str(tmp_path / "combined"))
    assert_rows_equal(datasets["italy"], [("a",), ("",), ("a",), ("b",)])
    assert_rows_equal(datasets["sweden"], [("b",)])


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_convert_overwrites_output_and_quarantines_invalid_lines(
    spark, tmp_path, file_format
):
    for lines in ([VALID_LINE] * 5, [VALID_LINE, "cut,short"]):
        (tmp_path / "spain.2024.csv").write_text("\n".join(lines))
        convert_datasets(spark, str(tmp_path), file_format)
    assert (
        read_readings(spark, str(tmp_path / f"spain.2024.{file_format}")).count() == 1
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine/spain.2024")),
        [("field_count", "cut,short")],
    )


def test_validation_splits_lines_into_accepted_and_quarantined(spark, tmp_path):
    data_dir = make_data_folder(
        tmp_path,
        export_lines=make_archive_rows(
            {"IT_2021_hourly.csv": [HEADER, VALID_LINE, "", VALID_LINE]}
        ),
    )
    assert_rows_equal(
        validate_exports(spark, data_dir, str(tmp_path / "out")),
        [("IT_2021_hourly.csv", 3, "blank", "")],
    )
    assert (
        read_readings(spark, str(tmp_path / "out/accepted_readings.parquet")).count()
        == 2
    )


def ledger(loader: ExportLoader):
    return loader.ledger.read().drop("load_id")


def test_loader_ingests_only_new_files(spark, tmp_path):
    loader = ExportLoader(spark, str(tmp_path))
    loader.run(write_exports(tmp_path / "raw", {"A_hourly.csv": [VALID_LINE, ""]}))
    updated_exports = {
        "A_hourly.csv": [VALID_LINE] * 9,
        "B_hourly.csv": [],
        "B_hourly.csv.1": [VALID_LINE],
    }
    raw_dir = write_exports(tmp_path / "raw", updated_exports)
    loader.run(raw_dir)
    files_before_rerun = sorted(tmp_path.rglob("*"))
    loader.run(raw_dir)
    assert_rows_equal(
        ledger(loader), [("A_hourly.csv", 1, 1, 1), ("B_hourly.csv", 2, 0, 0)]
    )
    assert sorted(tmp_path.rglob("*")) == files_before_rerun


@pytest.mark.parametrize("stopped_table", ["quarantine", "loaded_files"])
def test_loader_resumes_after_failure_without_duplicates(
    spark, tmp_path, stop_before_commit, stopped_table
):
    file_names = [f"{zone}_hourly.csv" for zone in "ABCD"]
    raw_dir = write_exports(
        tmp_path / "raw", dict.fromkeys(file_names[1:], [VALID_LINE, "x"])
    )
    with stop_before_commit(stopped_table, nth=2):
        ExportLoader(spark, str(tmp_path), 2).run(raw_dir)
    loader = ExportLoader(spark, str(tmp_path), 2)
    loader.run(write_exports(tmp_path / "raw", {file_names[0]: [VALID_LINE, "x"]}))
    assert_rows_equal(
        ledger(loader).drop("load_run"), [(name, 1, 1) for name in file_names]
    )
    for output_table in (loader.tables.readings, loader.tables.quarantine):
        assert_rows_equal(
            output_table.read().select("file_name"), [(name,) for name in file_names]
        )


def test_pipeline_recovers_from_partial_write(spark, tmp_path):
    exports = {
        "IT_2021_hourly.csv": [
            VALID_LINE,
            make_export_line(country="ITALY", carbon="100"),
            "x",
        ],
        "SE_2021_hourly.csv": [make_export_line(country="Sweden", carbon="4")],
    }
    partial_output_dir = (
        tmp_path / "dataset/combined/combined_dataset-italy_hourly.parquet"
    )
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-0.parquet").write_text(
        "made-up remains of a stopped write"
    )
    build_reports(spark, write_exports(tmp_path / "raw", exports), str(tmp_path))
    [yearly_lines] = read_csv_lines(tmp_path / "results/query_1/df-parquet-n")
    assert [line.split(",")[1:3] for line in yearly_lines[1:]] == [
        ["IT", "300.0"],
        ["ITALY", "100.0"],
        ["SE", "4.0"],
    ]
    monthly_reports = [
        read_csv_lines(report_dir)
        for report_dir in (tmp_path / "results/query_2/df-parquet-n").iterdir()
    ]
    assert (
        monthly_reports == [[["date,carbon-intensity,cfe", "2021_01,200.0,40.0"]]] * 5
    )


def test_cli_builds_reports_and_publishes_timings_end_to_end(spark, tmp_path):
    write_exports(
        tmp_path / "dataset/raw",
        {
            "IT_2021_hourly.csv": [VALID_LINE, "x"],
            "IT-SE_2021_hourly.csv": [LOW_CARBON_LINE],
        },
    )
    report_command = "report --yearly --monthly --api sql --format avro --save --timed --publish --label small"
    for command in ["combine", "convert", report_command]:
        main([*command.split(), "--root", str(tmp_path)])
    # An export included in both datasets is counted only once in the monthly report.
    assert read_csv_lines(tmp_path / "results/query_2/sql-avro-n/by_date")[0][1:] == [
        "2021_01,200.0,40.0"
    ]
    timings_df = runs_by_size_format(spark, str(tmp_path)).select(
        "measurement", "tag_format", "tag_custom", "count"
    )
    assert_rows_equal(
        timings_df, [("t_q1", "avro", "small", 1), ("t_q2", "avro", "small", 1)]
    )


def test_loaded_exports_are_available_to_jobs_as_readings_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table readings"):
        stream_yearly_stats(spark, str(tmp_path))
    write_exports(
        tmp_path / "dataset/raw",
        {"IT_2021_hourly.csv": [VALID_LINE, "x", LOW_CARBON_LINE]},
    )
    main(["load", "--root", str(tmp_path)])
    assert_rows_equal(
        stream_yearly_stats(spark, str(tmp_path)).select("row_count", "carbon_mean"),
        [(2, 200.0)],
    )


@pytest.mark.parametrize("position", [0, 1])
def test_data_line_with_bom_is_preserved_and_quarantined_at_any_position(
    spark, tmp_path, position
):
    lines = [LOW_CARBON_LINE]
    bom_line = f"\ufeff{VALID_LINE}"
    lines.insert(position, bom_line)
    datasets = combine_exports(
        spark, write_exports(tmp_path / "raw", {"IT_hourly.csv": lines}), str(tmp_path)
    )
    assert_rows_equal(datasets["italy"], [(bom_line,), (LOW_CARBON_LINE,)])
    convert_datasets(spark, str(tmp_path), "parquet")
    assert (
        read_readings(
            spark, f"{tmp_path}/combined_dataset-italy_hourly.parquet"
        ).count()
        == 1
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine/combined_dataset-italy_hourly"),
        [("time", bom_line)],
    )


def test_exports_matching_no_dataset_are_not_extracted(run_job, tmp_path):
    file_names = ["IT_2021_hourly.csv", "FR_2021_hourly.csv", "IT_2021_daily.csv"]
    run_job(
        "combine_raw_exports",
        {"export_lines": make_archive_rows(dict.fromkeys(file_names, [HEADER]))},
        output=str(tmp_path),
    )
    assert [path.name for path in (tmp_path / "dataset/raw").iterdir()] == file_names[
        :1
    ]


def test_cli_builds_reports_from_datasets_partitioned_by_country(spark, tmp_path):
    exports = {
        "IT_hourly.csv": [VALID_LINE, make_export_line(country="San Marino")],
        "SE_hourly.csv": [make_export_line(country="")],
    }
    write_exports(tmp_path / "dataset/raw", exports)
    report_command = (
        "report --yearly --monthly --api df --format avro --save --single-file"
    )
    for command in ("combine", "convert --by-country", report_command):
        main([*command.split(), "--root", str(tmp_path)])
    assert len(list(tmp_path.glob("dataset/combined/*/country_key=*"))) == 2 * 3
    assert [
        len(lines) for lines in read_csv_lines(tmp_path / "results/query_1/df-avro-1")
    ] == [1 + 3]
    assert [
        len(lines)
        for lines in read_csv_lines(tmp_path / "results/query_2/df-avro-1/by_date")
    ] == [1 + 1]

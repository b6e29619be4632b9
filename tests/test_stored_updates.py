"""Tests for jobs that update stored tables: data preservation, failure recovery and idempotency."""

from pyspark.sql import functions as F

from gridtally.cli import main
from gridtally.plans.points.compaction import compact_and_report
from gridtally.plans.points.results import (
    publish_daily_points,
    publish_monthly_points,
    publish_yearly_points,
)
from gridtally.plans.points.runs import (
    append_records,
    load_line_protocol,
    merge_records,
    merge_run_points,
    runs_line_protocol,
    store_run_points,
)
from gridtally.plans.quality.cleaning import reading_range_checks
from gridtally.plans.revisions.history import as_of, version_history
from gridtally.plans.revisions.merge import (
    RevisedReadings,
    merge_reading_updates,
    refresh_monthly_stats,
)
from gridtally.schema import CARBON
from gridtally.sources.datasets import read_readings
from gridtally.sources.point_store import PointStore
from gridtally.sources.tables import read_table
from gridtally.sources.versioned import read_versioned
from tests.building import (
    parse_time,
    make_data_folder,
    make_message,
    make_reading,
    count_rows_on_disk,
    make_run_point,
    make_run_record,
    table,
)
from tests.comparing import assert_rows_equal

STORED_READINGS = [
    make_reading("2021-05-01", 1.0),
    make_reading("2024-01-01", 2.0),
    make_reading("2024-01-01", 3.0),
    make_reading("2024-01-02", 4.0),
]
UPDATES = [
    make_message(9, "2024-02-01", "2024-01-01", 10.0),
    make_message(1, "2024-02-02", "2024-01-01", 20.0),
    make_message(2, "2024-04-01", "2024-03-01", None),
]


def test_failed_merge_preserves_readings_and_succeeds_on_retry(
    spark, tmp_path, stop_before_commit
):
    data = make_data_folder(tmp_path, readings=STORED_READINGS, reading_updates=UPDATES)
    output = str(tmp_path / "out")
    merge_reading_updates(
        spark,
        make_data_folder(tmp_path / "no updates", readings=STORED_READINGS),
        output,
    )
    with stop_before_commit("revised_readings"):
        merge_reading_updates(spark, data, output)
    assert_rows_equal(
        read_versioned(spark, f"{output}/revised_readings").select(CARBON),
        [(1.0,), (2.0,), (3.0,), (4.0,)],
    )

    merged_df = merge_reading_updates(spark, data, output)
    assert_rows_equal(
        merged_df.select(CARBON, "action"),
        [(1.0, "kept"), (20.0, "updated"), (4.0, "kept"), (None, "inserted")],
    )
    assert_rows_equal(
        merge_reading_updates(spark, data, output).drop("action"),
        merged_df.drop("action").collect(),
    )


def test_failed_initial_merge_commits_nothing_and_succeeds_on_retry(
    spark, tmp_path, stop_before_commit
):
    data = make_data_folder(tmp_path, readings=STORED_READINGS, reading_updates=UPDATES)
    output = str(tmp_path / "out")
    with stop_before_commit("revised_readings"):
        merge_reading_updates(spark, data, output)
    assert RevisedReadings(spark, f"{output}/revised_readings").table.read().isEmpty()
    assert_rows_equal(
        merge_reading_updates(spark, data, output).select(CARBON),
        [(1.0,), (20.0,), (4.0,), (None,)],
    )


def test_merge_rewrites_only_revised_months_and_ignores_stale_updates(spark, tmp_path):
    target = RevisedReadings(spark, str(tmp_path))
    target.merge(
        table(spark, "reading_updates", []),
        initial=table(spark, "readings", STORED_READINGS),
    )
    files_before = target.table.read(["2021_05"]).inputFiles()
    target.merge(table(spark, "reading_updates", UPDATES[1:]))
    merged_df = target.merge(table(spark, "reading_updates", UPDATES[:1]))
    assert_rows_equal(merged_df.select(CARBON), [(1.0,), (20.0,), (4.0,), (None,)])
    assert merged_df.filter(F.col("action") == "inserted").isEmpty()
    assert target.table.read(["2021_05"]).inputFiles() == files_before


def test_refresh_monthly_stats_is_idempotent(spark, tmp_path):
    data = make_data_folder(tmp_path, readings=STORED_READINGS, reading_updates=UPDATES)
    expected = [
        ("2021_05", 1, 1.0, False),
        ("2024_01", 2, 12.0, True),
        ("2024_03", 1, None, True),
    ]
    for _ in range(2):
        assert_rows_equal(
            refresh_monthly_stats(spark, data, str(tmp_path / "out")).drop(
                "zone_id", "cfe"
            ),
            expected,
        )


def test_out_of_order_incremental_refreshes_match_full_recomputation(spark, tmp_path):
    readings = [make_reading("2024-01-01", 10.0), make_reading("2024-01-02", 10.0)]
    steps = [
        (make_message(2, "2024-02-02", "2024-01-01", 100.0), 55.0),
        (make_message(3, "2024-02-03", "2024-01-02", 200.0), 150.0),
        (make_message(1, "2024-02-01", "2024-01-01", 0.0), 150.0),
    ]
    for update, expected_mean in steps:
        data = make_data_folder(
            tmp_path / str(update["update_id"]),
            readings=readings,
            reading_updates=[update],
        )
        assert_rows_equal(
            refresh_monthly_stats(spark, data, str(tmp_path / "out")).select(
                "carbon_intensity"
            ),
            [(expected_mean,)],
        )


def test_as_of_returns_versions_valid_at_timestamp(spark):
    history_df = version_history(table(spark, "reading_updates", UPDATES))
    for timestamp, expected_ids in {
        "2024-01-31": [],
        "2024-02-01": [9],
        "2024-02-02": [1],
        "2030-01-01": [1, 2],
    }.items():
        assert (
            sorted(row.update_id for row in as_of(history_df, timestamp).collect())
            == expected_ids
        )


def test_publish_overwrites_only_target_measurement(spark, tmp_path):
    output = str(tmp_path / "out")
    old_data = make_data_folder(tmp_path / "a", readings=STORED_READINGS)
    new_data = make_data_folder(tmp_path / "b", readings=STORED_READINGS[:1])
    for publish in (
        publish_yearly_points,
        publish_monthly_points,
        publish_daily_points,
    ):
        publish(spark, old_data, output)
    publish_yearly_points(spark, new_data, output)
    counts_df = PointStore.under(spark, output).read().groupBy("measurement").count()
    assert_rows_equal(counts_df, [("query_1", 6), ("query_2", 4), ("daily", 18)])


def test_store_run_points_preserves_existing_points_and_deduplicates_records(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    store = PointStore.under(spark, output)
    store.append(table(spark, "run_points", [make_run_point("2024-01-01", 9.0)]))
    records = [
        make_run_record(run_id, "2024-01-01", float(run_id)) for run_id in (1, 1, 2)
    ]
    store_run_points(
        spark, make_data_folder(tmp_path / "a", run_log=records[:2]), output
    )
    store_run_points(spark, make_data_folder(tmp_path / "b", run_log=records), output)
    assert_rows_equal(
        store.read().select("run_id", "field_value"), [(None, 9.0), (1, 1.0), (2, 2.0)]
    )


def test_failed_merge_preserves_points_and_retries_are_idempotent(
    spark, tmp_path, stop_before_commit
):
    points = [
        make_run_point("2024-01-01", 9.0, custom=None),
        make_run_point("2024-01-01", 1.0, "fs_duration", custom=None),
    ]
    data = make_data_folder(
        tmp_path,
        run_points=points,
        run_log=[make_run_record(1, "2024-01-01", 1.23456, tag_custom="")],
    )
    output = str(tmp_path / "out")
    merge_run_points(
        spark, make_data_folder(tmp_path / "no records", run_points=points), output
    )
    with stop_before_commit("points"):
        merge_run_points(spark, data, output)
    assert_rows_equal(
        PointStore.under(spark, output).read().select("field_value"), [(9.0,), (1.0,)]
    )
    for _ in range(2):
        assert_rows_equal(
            merge_run_points(spark, data, output).select("field_value"),
            [(1.235,), (1.0,)],
        )


def test_load_line_protocol_result_excludes_published_reports(
    spark, odd_data, tmp_path
):
    publish_monthly_points(spark, odd_data, str(tmp_path))
    lines = [
        {"line_id": i, "line_text": f"{name} f=1 1700000000000000000"}
        for i, name in enumerate(["m", "daily"])
    ]
    loaded_df = load_line_protocol(
        spark, make_data_folder(tmp_path / "data", point_lines=lines), str(tmp_path)
    )
    assert_rows_equal(loaded_df.select("measurement"), [("m",), ("daily",)])
    assert (
        load_line_protocol(spark, make_data_folder(tmp_path / "no lines")).collect()
        == []
    )


def test_merge_writes_one_row_per_new_record_and_skips_stale_records(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    points = [
        make_run_point(parse_time("2024-01-01", hour), 9.0) for hour in range(3000)
    ]
    merge_records(
        store, table(spark, "run_log", []), initial=table(spark, "run_points", points)
    )
    for run_id in (2, 2, 1):
        merge_records(
            store,
            table(
                spark, "run_log", [make_run_record(run_id, "2024-01-01", float(run_id))]
            ),
        )
        assert count_rows_on_disk(tmp_path) == 3001
    assert_rows_equal(
        store.read().groupBy("field_value").count(), [(2.0, 1), (9.0, 2999)]
    )


def test_append_records_prunes_partitions_by_measurement_and_year(spark, tmp_path):
    store = PointStore.under(spark, str(tmp_path))
    other_partition_points = [
        make_run_point("2023-01-01", 1.0),
        make_run_point("2024-01-01", 1.0, measurement="t_q2"),
    ]
    store.append(table(spark, "run_points", other_partition_points))
    for path in tmp_path.rglob("part-*.parquet"):
        path.write_text("deliberately unreadable")
    for _ in range(2):
        append_records(
            store,
            table(
                spark,
                "run_log",
                [make_run_record(1, "2024-01-01 00:00:00.001999", 2.0)],
            ),
        )
    assert_rows_equal(store.read("t_q1", "2024-01-01").select("run_id"), [(1,)])


def test_compaction_is_atomic_and_removes_superseded_rows(
    spark, tmp_path, stop_before_commit
):
    store = PointStore.under(spark, str(tmp_path))
    for start_hour in (0, 200, 400):
        hours = range(start_hour, start_hour + 400)
        store.merge(
            table(
                spark,
                "run_points",
                [
                    make_run_point(parse_time("2024-01-01", hour), start_hour)
                    for hour in hours
                ],
            )
        )
    points = store.read().collect()
    with stop_before_commit("points"):
        compact_and_report(store)
    assert_rows_equal(PointStore.under(spark, str(tmp_path)).read(), points)

    before, after = compact_and_report(store)
    assert after.files == 1 < before.files and after.bytes < before.bytes
    assert count_rows_on_disk(tmp_path) == len(points) == 800
    assert_rows_equal(store.read(), points)
    assert compact_and_report(store) == (after, after)


def test_cli_compact_logs_unreferenced_files_from_earlier_runs_without_deleting(
    spark, tmp_path, caplog
):
    store = PointStore.under(spark, str(tmp_path))
    for seconds in (1.0, 2.0):
        store.merge(table(spark, "run_points", [make_run_point("2024-01-01", seconds)]))
    main(["compact", "--root", str(tmp_path), "--file-megabytes", "1"])
    assert_rows_equal(
        spark.read.parquet(*store.read().inputFiles()).select("field_value"), [(2.0,)]
    )
    assert (
        caplog.text.count("No longer used") == 2 and count_rows_on_disk(tmp_path) == 3
    )


def test_quarantines_malformed_points_but_not_blank_lines_or_comments(spark, tmp_path):
    lines = [
        "m f=1 1700000000000000000",
        "",
        "# made-up comment",
        "m f=1",
        "m f=x 1700000000000000000",
    ]
    data = make_data_folder(
        tmp_path,
        point_lines=[{"line_id": i, "line_text": line} for i, line in enumerate(lines)],
    )
    assert load_line_protocol(spark, data, str(tmp_path / "out")).count() == 1
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/rejected_point_lines")),
        [(3, lines[3]), (4, lines[4])],
    )


def test_points_round_trip_through_line_protocol(spark, odd_data, tmp_path):
    exported_rows = runs_line_protocol(spark, odd_data).collect()
    lines = [
        {"line_id": i, "line_text": row.line_text}
        for i, row in enumerate(exported_rows)
    ]
    loaded_df = load_line_protocol(spark, make_data_folder(tmp_path, point_lines=lines))
    assert_rows_equal(loaded_df, read_table(spark, odd_data, "run_points").collect())


def test_union_of_clean_and_rejected_readings_equals_input(spark, odd_data, tmp_path):
    reading_range_checks(spark, odd_data, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_readings")).drop("rules")
    combined_df = read_readings(
        spark, str(tmp_path / "clean_readings.parquet")
    ).unionByName(rejected_df)
    assert_rows_equal(combined_df, read_table(spark, odd_data, "readings").collect())

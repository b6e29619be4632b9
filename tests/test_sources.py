import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally import workspace
from gridtally.schema import READING_COLUMNS, READINGS
from gridtally.sources import versioned
from gridtally.sources.datasets import (
    FORMATS,
    read_country,
    read_readings,
    overwrite_country_partition,
    write_readings,
)
from gridtally.sources.exports import read_exports, restore_exports
from gridtally.sources.point_store import PointStore
from gridtally.sources.results import to_sorted_single_partition, save_csv
from gridtally.sources.text import read_numbered_lines
from gridtally.sources.versioned import (
    VersionedTable,
    read_versioned,
    list_unreferenced_folders,
)
from gridtally.workspace import checkpoint, resolve_output_folder, shared_folder
from tests import odd_tables
from tests.building import (
    make_archive_rows,
    parse_time,
    read_csv_lines,
    make_export_line,
    make_dataframe,
    make_reading,
    make_run_point,
    table,
)
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("file_format", FORMATS)
def test_readings_round_trip_in_every_format(spark, tmp_path, file_format):
    rows = [
        make_reading("2021-03-28 02:00", 1e-7, None, country=text, zone_name=text)
        for text in odd_tables.EDGE_CASE_STRINGS
    ]
    paths = [str(tmp_path / f"{name}.{file_format}") for name in ("first", "second")]
    write_readings(table(spark, "readings", rows), paths[0])
    write_readings(table(spark, "readings", rows), paths[1], by_country=True)
    combined_df = read_readings(spark, *paths)
    assert combined_df.schema == READINGS
    assert_rows_equal(
        combined_df,
        [
            [None if row[name] == "" else row[name] for name in READING_COLUMNS]
            for row in rows * 2
        ],
    )


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_tz_aware_timestamp_is_read_as_utc_regardless_of_session_timezone(
    spark, tmp_path, file_format
):
    path = str(tmp_path / f"zoned.{file_format}")
    tz_timestamp = F.lit("2023-12-31T23:00:00Z").cast("timestamp")
    write_readings(
        table(spark, "readings", [make_reading("2021-06-01")]).withColumn(
            "datetime_utc", tz_timestamp
        ),
        path,
    )
    assert_rows_equal(
        read_readings(spark, path).select("datetime_utc"),
        [(parse_time("2023-12-31 23:00"),)],
    )


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_country_read_and_overwrite_do_not_touch_other_partitions(
    spark, tmp_path, file_format
):
    path = str(tmp_path / f"all.{file_format}")
    countries = ["Italy", "Italy ", "ITALY", "007", "Côte, d'/x", None, ""]
    write_readings(
        table(
            spark,
            "readings",
            [make_reading("2024-01-01", 1.0, country=c) for c in countries],
        ),
        path,
        True,
    )
    files_before, [italy_file] = (
        set(read_readings(spark, path).inputFiles()),
        read_country(spark, "Italy", path).inputFiles(),
    )
    assert (
        len(files_before) == 6 and read_country(spark, "Atlantis", path).collect() == []
    )
    assert read_country(spark, None, path).count() == 2

    new_rows = [
        make_reading("2024-01-01", 2.0),
        make_reading("2024-01-01", 3.0, country="007"),
    ]
    overwrite_country_partition(table(spark, "readings", new_rows), path, "Italy")
    assert files_before - set(read_readings(spark, path).inputFiles()) == {italy_file}
    expected = [("Italy", 2.0), *((country or None, 1.0) for country in countries[1:])]
    assert_rows_equal(
        read_readings(spark, path).select("country", "co2_intensity_direct"), expected
    )


def test_empty_partitioned_dataset_is_readable(spark, tmp_path):
    write_readings(
        table(spark, "readings", []), f"{tmp_path}/none.avro", by_country=True
    )
    assert read_readings(spark, f"{tmp_path}/none.avro").collect() == []


def test_columns_are_resolved_by_position_when_names_differ(spark, tmp_path):
    df = table(spark, "readings", [make_reading("2021-06-01", 7.0)])
    path = str(tmp_path / "foreign.parquet")
    tz_timestamp = F.lit("2021-06-01T00:00:00Z").cast("timestamp")
    external_df = df.withColumns(
        {"datetime_utc": tz_timestamp, "co2_intensity_direct": F.lit(7)}
    )
    external_df.toDF(*"abcdefghijk").write.parquet(path)
    assert read_readings(spark, path).schema == READINGS
    assert_rows_equal(read_readings(spark, path), df.collect())
    df.drop("country").write.parquet(path, mode="overwrite")
    with pytest.raises(ValueError, match="eleven"):
        read_readings(spark, path)


@pytest.mark.parametrize("paths", [["a.json"], ["a.csv", "b.parquet"], ["csv"], []])
def test_read_rejects_unknown_or_mixed_file_extensions(spark, paths):
    with pytest.raises(ValueError):
        read_readings(spark, *paths)


def test_read_fails_on_malformed_csv_value(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(make_export_line(carbon="oops"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_readings(spark, str(tmp_path / "bad.csv")).collect()


@pytest.mark.parametrize("single_file", [False, True])
def test_save_csv_preserves_order_and_overwrites_output(
    spark, tmp_path, as_if_large, single_file
):
    save_csv(spark.range(5000, 5009), str(tmp_path))
    df = spark.range(900).repartition(5)
    sorted_df = (
        to_sorted_single_partition(df, [F.desc("id")])
        if single_file
        else df.orderBy(F.desc("id"))
    )
    save_csv(sorted_df, str(tmp_path), {"id": "the-id"})
    lines_per_file = read_csv_lines(tmp_path)
    assert (len(lines_per_file) == 1) == single_file
    assert {lines[0] for lines in lines_per_file} == {"the-id"}
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == list(
        range(899, -1, -1)
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 20, 0], ids=["whole", "mixed", "in splits"]
)
def test_line_numbers_match_for_whole_file_and_split_reads(
    spark, tmp_path, whole_file_bytes
):
    contents = {
        "long.txt": "".join(
            f"line {index}\n" if index % 7 else "\n" for index in range(3000)
        ),
        "windows.txt": "a\r\n\r\nb\r\n",
        "no end+é%.txt": "a\rb",
        "blank end.txt": "a\n\n",
        "empty.txt": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    contents["packed.txt.gz"] = contents["long.txt"]
    (tmp_path / "packed.txt.gz").write_bytes(
        gzip.compress(contents["long.txt"].encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    session.conf.set("spark.sql.files.openCostInBytes", 10)
    lines_df = read_numbered_lines(
        session, [str(tmp_path)], whole_file_bytes=whole_file_bytes
    ).drop("file_path")
    assert_rows_equal(
        lines_df,
        [
            (name, *line)
            for name, text in contents.items()
            for line in enumerate(text.splitlines(), 1)
        ],
    )


def test_archived_exports_round_trip_through_files(spark, tmp_path):
    edge_case_files = {
        name: ["x", ""]
        for name in ["_a", ".b", "%c", "d:e", "f.gz", "../g", "h+%20 [i]"]
    }
    rows = make_archive_rows({"long.csv": map(str, range(15_000)), **edge_case_files})
    assert (
        restore_exports(table(spark, "export_lines", rows[::-1]), str(tmp_path / "raw"))
        == 8
    )
    assert (tmp_path / "raw/long.csv").read_text() == "".join(
        f"{index}\n" for index in range(15_000)
    )
    lines_df = read_exports(spark, str(tmp_path / "raw")).drop("file_path")
    assert_rows_equal(
        lines_df, [(row["file_name"], row["line_no"], row["line_text"]) for row in rows]
    )


@pytest.fixture
def numbers(spark, tmp_path) -> VersionedTable:
    """Return a versioned table of ids 0-29, partitioned by ``floor(id / 10)``."""
    versioned_table = VersionedTable(
        spark,
        tmp_path / "numbers",
        StructType.fromDDL("id bigint"),
        F.floor(F.col("id") / 10),
    )
    versioned_table.append(spark.range(30))
    return versioned_table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replacing_partitions_does_not_affect_other_files_or_existing_readers(
    spark, numbers
):
    snapshot_df = numbers.read()
    untouched_files = numbers.read(["0"]).inputFiles()
    numbers.replace(spark.range(15, 16), ["1", "2"])
    assert ids(read_versioned(spark, numbers.path)) == [*range(10), 15]
    assert numbers.partitions() == ["0", "1"]
    assert numbers.read(["0"]).inputFiles() == untouched_files
    assert ids(snapshot_df) == list(range(30))


def test_failure_before_commit_leaves_table_unchanged(
    spark, numbers, stop_before_commit
):
    assert list_unreferenced_folders(spark, numbers.path) == []
    with stop_before_commit("numbers"):
        numbers.replace(spark.range(5), numbers.partitions())
    assert ids(numbers.read()) == list(range(30))
    assert ids(
        spark.read.parquet(*list_unreferenced_folders(spark, numbers.path))
    ) == list(range(5))


def test_table_initialization_and_batch_append_are_idempotent(spark, numbers):
    numbers.upsert(spark.range(2), ["id"], initial=spark.range(3))
    for batch_id in (0, 0, 1, 1):
        numbers.append(spark.range(1), batch_id)
    assert ids(numbers.read()) == [0, 0, *range(30)]


def test_partition_fragmented_by_appends_is_compacted(spark, numbers, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    for _ in range(3):
        numbers.append(spark.range(1))
    assert len(numbers.read(["0"]).inputFiles()) == 1
    assert ids(numbers.read()) == [0, 0, 0, *range(30)]


@pytest.mark.parametrize("max_folders", [64, 2], ids=["as written", "gathered"])
def test_latest_upsert_replaces_all_earlier_rows_for_key(
    spark, tmp_path, any_size, monkeypatch, max_folders
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", max_folders)
    schema_ddl = "key string, value int"
    versioned_table = VersionedTable(
        spark, tmp_path, StructType.fromDDL(schema_ddl), F.isnull("key")
    )
    versioned_table.append(
        make_dataframe(spark, schema_ddl, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    )
    for batch_id, rows in [
        (0, [("a", 5), ("c", 6)]),
        (1, [("c", 7), (None, 8)]),
        (0, [("c", 6)]),
    ]:
        versioned_table.upsert(
            make_dataframe(spark, schema_ddl, rows), ["key"], batch_id=batch_id
        )
    versioned_table.append(make_dataframe(spark, schema_ddl, [("a", 9)]))
    assert_rows_equal(
        read_versioned(spark, str(tmp_path)),
        [("a", 5), ("a", 9), ("b", 3), ("c", 7), (None, 8)],
    )
    assert_rows_equal(
        versioned_table.matching(
            make_dataframe(spark, "key string", [("c",), ("c",), (None,), ("d",)])
        ),
        [("c", 7), (None, 8)],
    )


def test_reclaim_deletes_only_folders_written_by_same_instance(spark, numbers):
    other_writer = VersionedTable(
        spark, numbers.path, numbers.schema, numbers.partition
    )
    for row_count in (2, 3):
        other_writer.replace(spark.range(row_count), ["0"])
    other_writer.reclaim()
    assert ids(
        spark.read.parquet(*list_unreferenced_folders(spark, numbers.path))
    ) == list(range(10))
    numbers.reclaim()
    assert list_unreferenced_folders(spark, numbers.path) == [] and ids(
        other_writer.read()
    ) == [0, 1, 2, *range(10, 30)]


def test_reader_sees_commits_from_another_writer(spark, numbers):
    VersionedTable(spark, numbers.path, numbers.schema, numbers.partition).append(
        spark.range(30, 32)
    )
    assert ids(numbers.read()) == list(range(32))


def test_read_versioned_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, str(tmp_path))


def test_point_store_filters_by_measurement_and_time_range(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    times = ["2023-12-31 23:59:59.999", "2024-01-01", "2024-07-01", "2026-01-01"]
    points = [
        make_run_point(time, 1.0, measurement=name)
        for time in times
        for name in ("a", "b/ c", "é", "daily")
    ]
    store.append(table(spark, "run_points", points))
    for name in ("a", "b/ c", "daily"):
        filtered_df = store.read(name, "2024-01-01", "2024-07-01")
        assert_rows_equal(
            filtered_df.select("measurement", "point_time"),
            [(name, parse_time(times[1]))],
        )
    store.replace_measurement("a", table(spark, "run_points", []))
    assert_rows_equal(
        store.read().groupBy("measurement").count(),
        [("b/ c", 4), ("é", 4), ("daily", 4)],
    )


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3
    assert resolve_output_folder(spark, None).startswith(f"file:{checkpoint_dir}/")


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_cluster_rejects_local_output_when_shared_folder_is_remote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert resolve_output_folder(spark, str(tmp_path)) == f"file:{tmp_path}"
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: "hdfs://localhost/shared"
    )
    with pytest.raises(ValueError, match="of its own"):
        resolve_output_folder(spark, str(tmp_path))

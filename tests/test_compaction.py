"""Test per-task load and output file layout when compacting a point store too large for one task to sort."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridtally.plans.points.compaction import compact_and_report
from gridtally.sources import files, versioned
from gridtally.sources.point_store import PointStore
from tests.building import parse_time, make_run_point, table
from tests.comparing import assert_rows_equal
from tests.test_skew import collect_task_end_events, count_shuffled_rows_by_stage

POINTS = [
    make_run_point(parse_time("2024-01-01", index / 2), index / 8)
    for index in range(12_000)
]
EXPECTED_VALUES = [(point["point_time"], point["field_value"]) for point in POINTS]


@pytest.fixture
def store(spark, tmp_path, monkeypatch) -> PointStore:
    """Return a store built from three interleaved appends, totalling about 12 times the per-task sort limit."""
    monkeypatch.setattr(versioned, "SORT_BYTES", 256 * 1024, raising=False)
    store = PointStore.under(spark, str(tmp_path))
    for offset in range(3):
        store.append(table(spark, "run_points", POINTS[offset::3]))
    return store


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*.parquet"))


def read_values_in_file_order(directory: Path) -> list[tuple]:
    rows = (
        row
        for path in list_data_files(directory)
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    return [(row["point_time"], row["field_value"]) for row in rows]


def test_sort_for_single_output_file_is_distributed_across_tasks(
    spark, store, tmp_path
):
    stages = count_shuffled_rows_by_stage(spark, lambda: compact_and_report(store))
    assert max(map(max, stages)) < len(POINTS) / 6
    assert len(list_data_files(tmp_path)) == 1
    assert read_values_in_file_order(tmp_path) == EXPECTED_VALUES


def test_compaction_sorts_and_drops_superseded_values_in_one_shuffle(
    spark, store, tmp_path, as_if_large
):
    store.merge(
        table(
            spark,
            "run_points",
            [{**point, "field_value": -1.0} for point in POINTS[::2]],
        )
    )
    stages = count_shuffled_rows_by_stage(spark, lambda: compact_and_report(store))
    assert [sum(stage) for stage in stages if sum(stage) > 100] == [
        len(POINTS) + len(POINTS[::2])
    ]
    assert max(map(max, stages)) < len(POINTS) / 6
    assert read_values_in_file_order(tmp_path) == sorted(
        [*((time, -1.0) for time, _ in EXPECTED_VALUES[::2]), *EXPECTED_VALUES[1::2]]
    )


@pytest.mark.parametrize("order", ["point_time", "field_value"])
def test_only_later_merges_overwrite_values_regardless_of_sort_order(
    spark, tmp_path, any_size, order
):
    store = PointStore.under(spark, str(tmp_path))

    def make_points(*hours_and_values):
        rows = [
            make_run_point(parse_time("2024-01-01", hour), value) | {"tag_custom": None}
            for hour, value in hours_and_values
        ]
        return table(spark, "run_points", rows)

    store.append(make_points((0, 9.0), (0, 9.0), (1, 8.0), (1, 7.0), (2, 6.0)))
    store.merge(make_points((1, 5.0), (2, 4.0)))
    store.append(make_points((1, 3.0), (2, 2.0)))
    store.merge(make_points((2, 1.0), (3, 0.0)))
    store.table.compact(1024 * 1024, [order])
    store.table.reclaim()

    expected = [(0, 9.0), (0, 9.0), (1, 3.0), (1, 5.0), (2, 1.0), (3, 0.0)]
    assert sorted(read_values_in_file_order(tmp_path)) == [
        (parse_time("2024-01-01", hour), value) for hour, value in expected
    ]
    [path] = list_data_files(tmp_path)
    column = pq.ParquetFile(path).read()[order].to_pylist()
    assert column == sorted(column)


def test_files_are_written_in_time_order_up_to_target_size(store, tmp_path):
    _, after = compact_and_report(store, file_megabytes=1 / 16)
    sizes = [path.stat().st_size for path in list_data_files(tmp_path)]
    assert 32 * 1024 < min(sizes[:-1]) and max(sizes) <= 64 * 1024
    assert read_values_in_file_order(tmp_path) == EXPECTED_VALUES
    assert compact_and_report(store, file_megabytes=1 / 16) == (after, after)


def test_interrupted_compaction_loses_no_data_and_succeeds_on_retry(
    store, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(files, "move_file", simulate_failure)
        compact_and_report(store)
    assert_rows_equal(store.read().select("point_time", "field_value"), EXPECTED_VALUES)

    assert compact_and_report(store)[1].files == 1
    assert read_values_in_file_order(tmp_path) == EXPECTED_VALUES


def test_initial_load_does_not_buffer_rows_for_sorting(spark, tmp_path):
    store = PointStore.under(spark, str(tmp_path))
    points = [*POINTS, make_run_point("2023-01-01", 1.0)]
    tasks = collect_task_end_events(
        spark,
        lambda: store.merge(
            table(spark, "run_points", []), table(spark, "run_points", points)
        ),
    )
    writer_metrics = [
        task["Task Metrics"]
        for task in tasks
        if task["Task Metrics"]["Output Metrics"]["Records Written"]
    ]
    assert {metrics["Peak Execution Memory"] for metrics in writer_metrics} == {0}
    assert store.read().count() == len(points)

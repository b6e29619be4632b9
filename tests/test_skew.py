"""Data skew tests: when a hot key accounts for half the rows, no single task may receive all of them."""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import pytest

from gridtally.jobs import JOBS
from gridtally.operators import clipping, ordering
from tests.building import (
    parse_time,
    make_message,
    make_reading,
    make_run_point,
    make_run_record,
    write_rows,
)

NUM_HOT_KEY_ROWS = 12_000
NUM_FILES = 12


def build_skewed_tables() -> dict[str, list[dict]]:
    """Build synthetic tables where every other row has the same hot key (zone-hour, message, run config or record)."""
    tables = defaultdict(list)
    hot_hour = parse_time("2024-01-05")
    for index in range(NUM_HOT_KEY_ROWS):
        hour = parse_time("2023-12-01", index // 60 * 5)
        zone = f"Z{index % 60}"
        tables["readings"] += [
            make_reading(hour, index / 20, zone=zone, country=zone),
            make_reading(hot_hour, 450.0),
        ]
        hot_message = make_message(
            -1 - index * (index % 2), hot_hour, hot_hour, data_estimated=index % 2 == 1
        )
        tables["reading_updates"] += [
            make_message(index, hour, hour, zone=zone),
            hot_message,
        ]
        timestamp = parse_time("2024-06-01", index / 2)
        tables["run_points"] += [
            make_run_point(timestamp, index / 8, custom=zone),
            make_run_point(timestamp, 5 + index / 1000),
        ]
        tables["run_log"] += [
            make_run_record(index, timestamp, 1.0, tag_custom=zone),
            make_run_record(-1, hot_hour, 1.0),
        ]
    return tables


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hot")
    for name, rows in build_skewed_tables().items():
        rows_per_file = len(rows) // NUM_FILES
        for part in range(NUM_FILES):
            write_rows(
                folder / f"{name}.parquet/{part}.parquet",
                name,
                rows[part * rows_per_file : (part + 1) * rows_per_file],
            )
    return str(folder)


def collect_task_end_events(spark, action: Callable[[], object]) -> list[dict]:
    """Run ``action`` and return its ``SparkListenerTaskEnd`` events from the event log."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with log_path.open("rb") as log_file:

        def read_new_events() -> list[bytes]:
            marker, buffer = uuid.uuid4().hex, b""
            spark.sparkContext.setJobDescription(marker)
            spark.range(1).collect()
            spark.sparkContext.setJobDescription(None)
            for _ in range(600):
                if marker.encode() in (buffer := buffer + log_file.read()):
                    return buffer[: buffer.index(marker.encode())].splitlines()
                time.sleep(0.05)
            raise TimeoutError("The event log didn't catch up")

        log_file.seek(log_path.stat().st_size)
        read_new_events()
        action()
        return [
            json.loads(line)
            for line in read_new_events()
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]


def count_shuffled_rows_by_stage(
    spark, action: Callable[[], object]
) -> list[list[int]]:
    """Run ``action`` and return the number of shuffle records read by each task, grouped by stage."""
    counts_by_stage = defaultdict(list)
    for event in collect_task_end_events(spark, action):
        read_metrics = event.get("Task Metrics", {}).get("Shuffle Read Metrics", {})
        counts_by_stage[event["Stage ID"]].append(
            read_metrics.get("Total Records Read", 0)
        )
    return list(counts_by_stage.values())


@pytest.fixture
def small_tasks(spark, as_if_large, monkeypatch):
    """Scale the per-task size thresholds down to match the test tables."""
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 1000)
    monkeypatch.setattr(clipping, "LARGE_GROUP", 1000)
    monkeypatch.setattr(clipping, "TASK_VALUES", 1000)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def find_skewed_stages(spark, build_df: Callable) -> list[list[int]]:
    """Return per-task row counts for non-trivial stages where one task (of eight or more) read over 30% of the rows."""
    stages = count_shuffled_rows_by_stage(
        spark, lambda: build_df().write.format("noop").mode("overwrite").save()
    )
    assert any(map(sum, stages))
    return [
        counts
        for counts in stages
        if max(counts) > max(NUM_HOT_KEY_ROWS / 8, 0.3 * sum(counts))
    ]


def test_detects_skew_when_repartitioning_by_hot_key(spark, hot_data, small_tasks):
    assert find_skewed_stages(
        spark,
        lambda: spark.read.parquet(f"{hot_data}/readings.parquet").repartition(
            "zone_id"
        ),
    )


@pytest.mark.parametrize(
    "name",
    [
        "sort_readings",
        "carbon_duration_curve",
        "yearly_quartiles",
        "dedupe_readings",
        "rolling_carbon_mean",
        "sampled_yearly_means",
        "merge_reading_updates",
        "refresh_monthly_stats",
        "revision_history",
        "run_slowdowns",
        "clipped_run_stats",
        "predict_run_duration",
        "stream_sliding_carbon",
        "stream_estimate_corrections",
        "stream_run_report",
    ],
)
def test_hot_key_does_not_cause_skewed_stages(spark, hot_data, small_tasks, name):
    assert find_skewed_stages(spark, lambda: JOBS[name](spark, hot_data)) == []


def test_one_percent_sample_shuffles_small_fraction_of_table(
    spark, small_tasks, tmp_path
):
    rows = [
        make_reading(
            parse_time("2024-01-01", index % 8000), index / 7, zone=f"Z{index % 97}"
        )
        for index in range(60_000)
    ]
    write_rows(tmp_path / "readings.parquet", "readings", rows)
    events = collect_task_end_events(
        spark, lambda: JOBS["sampled_yearly_means"](spark, str(tmp_path)).collect()
    )
    write_metrics = [event["Task Metrics"]["Shuffle Write Metrics"] for event in events]
    assert (
        sum(metrics["Shuffle Records Written"] for metrics in write_metrics)
        < len(rows) / 20
    )
    assert sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics) < 3 * len(
        rows
    )

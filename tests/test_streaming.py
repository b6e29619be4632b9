"""Tests that streaming jobs recover from injected failures and still match their reference SQL."""

import pytest

from gridtally.plans.ingest.incremental import ExportLoader
from gridtally.schema import INPUT_TABLES
from gridtally.sources import versioned
from gridtally.streaming.corrections import (
    EstimateCorrections,
    stream_estimate_corrections,
)
from gridtally.streaming.exports import ExportIngest, read_downloads_stream
from gridtally.streaming.replay import replay_table
from gridtally.streaming.revisions import (
    LatestReadings,
    MonthlyRankings,
    stream_monthly_rankings,
)
from gridtally.streaming.spells import HighCarbonIntervals
from gridtally.streaming.statistics import (
    RunReport,
    SlidingCarbonStats,
    YearlyStats,
    stream_yearly_stats,
)
from tests import odd_tables
from tests.building import (
    parse_time,
    make_data_folder,
    make_export_line,
    make_message,
    make_reading,
    count_rows_on_disk,
    write_exports,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows_equal


def append_to_file_stream(spark, folder, table_name, rows):
    """Write ``rows`` to a new Parquet file in ``folder`` and return a streaming DataFrame over the folder."""
    write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", table_name, rows)
    return spark.readStream.schema(INPUT_TABLES[table_name]).parquet(str(folder))


def run_and_stop_before_commit(job, stream_df):
    """Run until the first micro-batch is written, then fail before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("simulated stop")

    job.store = store_and_fail
    with pytest.raises(Exception, match="simulated stop"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("kind", "second", "job"),
    [
        (MonthlyRankings, "result", stream_monthly_rankings),
        (EstimateCorrections, "messages", stream_estimate_corrections),
    ],
)
def test_failure_between_table_commits_causes_no_data_loss(
    spark, odd_data, tmp_path, stop_before_commit, kind, second, job
):
    rows = odd_tables.reading_updates()
    kind(spark, tmp_path / "job").catch_up(
        append_to_file_stream(spark, tmp_path / "in", "reading_updates", rows[::2])
    )
    stream_df = append_to_file_stream(
        spark, tmp_path / "in", "reading_updates", rows[1::2]
    )
    with stop_before_commit(second):
        kind(spark, tmp_path / "job").catch_up(stream_df)
    assert_matches_sql(kind(spark, tmp_path / "job").catch_up(stream_df), job, odd_data)


@pytest.mark.parametrize("max_folders", [64, 1], ids=["as appended", "condensed"])
def test_late_reading_merges_intervals_across_month_boundary(
    spark, tmp_path, monkeypatch, max_folders
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", max_folders)
    job = HighCarbonIntervals(spark, tmp_path / "job", threshold=100, least_hours=2)
    times = [parse_time("2023-12-31 22:00", hour) for hour in range(5)]
    initial_readings = [
        make_reading(time, carbon)
        for time, carbon in zip(times, [100.0, 120.0, 99.0, 110.0, None])
    ]
    intervals_df = job.catch_up(
        append_to_file_stream(spark, tmp_path / "in", "readings", initial_readings)
    )
    assert_rows_equal(intervals_df, [("IT", times[0], times[1], 2, 120.0)])
    intervals_df = job.catch_up(
        append_to_file_stream(
            spark, tmp_path / "in", "readings", [make_reading(times[2], 130.0)]
        )
    )
    assert_rows_equal(intervals_df, [("IT", times[0], times[3], 4, 130.0)])


def test_running_query_updates_result_as_files_arrive(spark, tmp_path):
    job = YearlyStats(spark, tmp_path / "job")
    query = job.start(
        append_to_file_stream(
            spark, tmp_path / "in", "readings", [make_reading("2024-01-01", 10.0)]
        )
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result().select("date", "carbon_mean"), [("2024", 10.0)])
        write_rows(
            tmp_path / "draft.parquet",
            "readings",
            [make_reading("2024-01-01", 30.0), make_reading("2021-01-01", 5.0)],
        )
        (tmp_path / "draft.parquet").rename(tmp_path / "in/later.parquet")
        query.processAllAvailable()
        assert_rows_equal(
            job.result().select("date", "carbon_mean"), [("2021", 5.0), ("2024", 20.0)]
        )
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("kind", "name"), [(YearlyStats, "readings"), (RunReport, "run_log")]
)
def test_starting_job_leaves_session_conf_unchanged(spark, tmp_path, kind, name):
    conf_before = spark.conf.getAll
    kind(spark, tmp_path / "job").catch_up(
        append_to_file_stream(spark, tmp_path / "in", name, [])
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.getAll == conf_before


def test_exports_are_ingested_exactly_once_across_restart(spark, tmp_path):
    downloads = write_exports(
        tmp_path / "raw",
        {"A_hourly.csv": [make_export_line(), ""], "A_daily.csv": [make_export_line()]},
    )
    run_and_stop_before_commit(
        ExportIngest(spark, tmp_path / "job"), read_downloads_stream(spark, downloads)
    )
    write_exports(tmp_path / "raw", {"B_hourly.csv": [make_export_line()] * 2})
    job = ExportIngest(spark, tmp_path / "job")
    loaded_df = job.catch_up(read_downloads_stream(spark, downloads))
    assert_rows_equal(
        loaded_df.groupBy("file_name").count(),
        [("A_hourly.csv", 1), ("B_hourly.csv", 2)],
    )
    assert_rows_equal(
        job.tables.quarantine.read().drop("load_id"), [("A_hourly.csv", 3, "blank", "")]
    )


@pytest.mark.parametrize("names", [[""], list("abcdef")], ids=["one file", "a folder"])
def test_replay_table_emits_all_rows_in_multiple_micro_batches(spark, tmp_path, names):
    for name in names:
        write_rows(
            tmp_path / "readings.parquet" / name,
            "readings",
            [make_reading("2024-01-01")] * 30,
        )
    job = YearlyStats(spark, tmp_path / "job")
    query = job.start(
        replay_table(spark, str(tmp_path), "readings", job.folder), availableNow=True
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        10 * len(names)
    ] * 3
    assert (tmp_path / "job/arrivals").exists() == (len(names) == 1)


def test_single_file_source_is_read_once_and_rejected_if_modified(spark, tmp_path):
    data = make_data_folder(tmp_path, readings=[make_reading("2024-01-01")])
    output = str(tmp_path / "out")
    for _ in range(2):
        assert_rows_equal(
            stream_yearly_stats(spark, data, output).select("row_count"), [(1,)]
        )
    with pytest.raises(ValueError, match="new output"):
        stream_yearly_stats(
            spark,
            make_data_folder(tmp_path, readings=[make_reading("2024-01-01")] * 2),
            output,
        )


def test_stream_picks_up_incrementally_loaded_exports(spark, tmp_path):
    for expected_count, name in enumerate(["A_hourly.csv", "B_hourly.csv"], 1):
        ExportLoader(spark, str(tmp_path)).run(
            write_exports(tmp_path / "raw", {name: [make_export_line()]})
        )
        assert_rows_equal(
            stream_yearly_stats(spark, str(tmp_path), str(tmp_path)).select(
                "row_count"
            ),
            [(expected_count,)],
        )


def test_superseded_messages_do_not_affect_monthly_means(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 1)
    job = MonthlyRankings(spark, tmp_path / "job")
    hours = [parse_time("2024-01-01", hour) for hour in range(3)]
    initial_values = [(300.37, "Italy"), (1e300, "Italy"), (5.0, "Atlantis")]
    initial_messages = [
        make_message(i, "2024-02-01", hours[i], carbon, country=name)
        for i, (carbon, name) in enumerate(initial_values)
    ]
    job.catch_up(
        append_to_file_stream(
            spark, tmp_path / "in", "reading_updates", initial_messages
        )
    )
    revisions = [make_message(10 + i, "2024-02-02", hours[i], 300.37) for i in (1, 2)]
    means_df = job.catch_up(
        append_to_file_stream(spark, tmp_path / "in", "reading_updates", revisions)
    )
    assert_rows_equal(means_df, [("Italy", "2024_01", 300.37, 40.0, 0, 0)])


@pytest.mark.parametrize(
    ("kind", "most_rows"),
    [(LatestReadings, 1), (MonthlyRankings, 3), (SlidingCarbonStats, 5)],
)
def test_single_message_batch_has_bounded_write_amplification(
    spark, tmp_path, kind, most_rows
):
    job = kind(spark, tmp_path / "job")
    initial_messages = [
        make_message(i, "2024-02-01", parse_time("2024-01-01", i)) for i in range(700)
    ]
    job.catch_up(
        append_to_file_stream(
            spark, tmp_path / "in", "reading_updates", initial_messages
        )
    )
    row_count_before = count_rows_on_disk(tmp_path / "job")
    job.catch_up(
        append_to_file_stream(
            spark,
            tmp_path / "in",
            "reading_updates",
            [make_message(700, "2024-02-02", "2024-01-09", 1.0)],
        )
    )
    assert 0 < count_rows_on_disk(tmp_path / "job") - row_count_before <= most_rows

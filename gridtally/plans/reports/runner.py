"""Compute, save and publish the yearly and monthly reports from stored datasets, timing each phase."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import timestamp_literal
from gridtally.plans.points.results import monthly_points, yearly_points
from gridtally.plans.points.runs import run_record_points
from gridtally.plans.reports import monthly, yearly
from gridtally.schema import (
    DURATION_FIELDS,
    MONTHLY_NAME,
    RUN_LOG,
    RUN_POINTS,
    TIMING_MEASUREMENTS,
    YEARLY_NAME,
)
from gridtally.session import run_concurrently
from gridtally.sources.datasets import (
    FORMATS,
    combined_folder,
    dataset_path,
    infer_format,
    list_datasets,
    read_country,
    read_readings,
    write_readings,
)
from gridtally.sources.point_store import PointStore
from gridtally.sources.tables import read_table, table_path
from gridtally.sources.text import read_numbered_lines
from gridtally.workspace import checkpoint, resolve_output_folder

# "sql" queries SQL views. The other values all run the DataFrame plan and only label results and timings.
APIS = ("rdd", "df", "sql", "default")

# Deployment modes used to tag timings: single machine ("local") or cluster ("composed").
MODES = ("local", "composed")

RESULT_NAMES = {"yearly": YEARLY_NAME, "monthly": MONTHLY_NAME}


@dataclass(frozen=True)
class ReportOptions:
    """Input, execution and output options for a report run.

    ``root`` is a folder on any file system accessible to Spark. If ``datasets`` is empty, the input is every
    ``file_format`` dataset in ``dataset/combined`` under ``root``, and the monthly report reads only the one
    named after ``country`` if it exists. ``monthly_datasets`` overrides the monthly report's input. ``cache``
    materializes each aggregate for reuse.
    """

    root: str
    reports: Sequence[str] = ("yearly", "monthly")
    api: str = "rdd"
    file_format: str = "csv"
    datasets: Sequence[str] = ()
    monthly_datasets: Sequence[str] = ()
    country: str | None = monthly.DEFAULT_COUNTRY
    months: int = monthly.DEFAULT_MONTHS
    cache: bool = True
    single_file: bool = False
    save: bool = False
    publish: bool = False
    timed: bool = False
    mode: str = "local"
    label: str = ""

    def __post_init__(self):
        if not self.reports:
            raise ValueError("Select the yearly report, the monthly report or both")
        choices = [
            ("api", self.api, APIS),
            ("format", self.file_format, FORMATS),
            ("mode", self.mode, MODES),
        ]
        for name, value, allowed in choices + [
            ("report", report, RESULT_NAMES) for report in self.reports
        ]:
            if value not in allowed:
                raise ValueError(
                    f"Unknown {name} {value!r}; choose from {', '.join(allowed)}"
                )
        paths = [*self.datasets, *self.monthly_datasets]
        if paths and infer_format(*paths) != self.file_format:
            raise ValueError(
                f"The datasets are not in {self.file_format} format: {paths}"
            )

    def result_folder(self, report: str) -> str:
        """Return the report's output folder, which is unique per API, format and file layout."""
        variant = "-".join(
            [self.api, self.file_format, "1" if self.single_file else "n"]
        )
        return f"{self.root}/results/{RESULT_NAMES[report]}/{variant}"


@dataclass
class ReportResult:
    """A report's sorted tables by name, the series to publish, and each phase's duration in seconds."""

    tables: dict[str, DataFrame]
    series: DataFrame
    points: DataFrame
    save: Callable[[str, bool], None]
    durations: dict[str, float] = field(default_factory=dict)


def run_reports(spark: SparkSession, options: ReportOptions) -> dict[str, ReportResult]:
    """Run the selected reports sequentially so they don't affect each other's timings."""
    return {report: _run_report(spark, report, options) for report in options.reports}


def _run_report(
    spark: SparkSession, report: str, options: ReportOptions
) -> ReportResult:
    store = PointStore.under(spark, options.root)
    record_lap = _stopwatch()

    result = (
        _yearly_result(spark, options)
        if report == "yearly"
        else _monthly_result(spark, options)
    )
    if options.timed:
        run_concurrently(
            spark,
            [partial(_force_evaluation, table) for table in result.tables.values()],
        )
    result.durations["query_duration"] = record_lap()

    if options.save:
        result.save(options.result_folder(report), options.single_file)
        result.durations["fs_duration"] = record_lap()
    if options.publish:
        store.replace_measurement(RESULT_NAMES[report], result.points)
        result.durations["influx_duration"] = record_lap()
    if options.publish and options.timed:
        store.append(
            run_record_points(
                _build_run_record(spark, report, options, result.durations)
            )
        )
    return result


def _resolve_dataset_paths(
    spark: SparkSession, options: ReportOptions, country: str | None = None
) -> list[str]:
    folder = combined_folder(options.root)
    paths = list_datasets(spark, folder, options.file_format)
    country_path = country and dataset_path(
        folder, country.lower(), options.file_format
    )
    return [country_path] if country_path in paths else paths


def _yearly_result(spark: SparkSession, options: ReportOptions) -> ReportResult:
    readings = read_readings(
        spark, *(options.datasets or _resolve_dataset_paths(spark, options))
    )
    if options.api == "sql":
        stats = yearly.with_report_labels(yearly.yearly_stats_in_sql(readings))
    else:
        stats = yearly.yearly_stats(readings)
    if options.cache:
        stats = checkpoint(stats)
    report = stats.orderBy(*yearly.YEARLY_ORDER)
    return ReportResult(
        {"by_country": report},
        stats,
        yearly_points(stats),
        partial(yearly.save_yearly, report),
    )


def _monthly_result(spark: SparkSession, options: ReportOptions) -> ReportResult:
    paths = (
        options.monthly_datasets
        or options.datasets
        or _resolve_dataset_paths(spark, options, options.country)
    )
    readings = (
        read_country(spark, options.country, *paths)
        if options.country
        else read_readings(spark, *paths)
    )
    build_tables = (
        monthly.monthly_tables_in_sql
        if options.api == "sql"
        else monthly.monthly_tables
    )
    tables = build_tables(
        monthly.filter_by_country(readings, options.country),
        options.months,
        options.cache,
    )
    series = tables[monthly.SERIES_TABLE]
    return ReportResult(
        tables, series, monthly_points(series), partial(monthly.save_monthly, tables)
    )


def _force_evaluation(table: DataFrame) -> None:
    table.write.format("noop").mode("overwrite").save()


def _stopwatch() -> Callable[[], float]:
    """Create a timer that returns the seconds elapsed since its previous call, or since creation on the first."""
    timestamps = [time.perf_counter()]

    def record_lap() -> float:
        timestamps.append(time.perf_counter())
        return timestamps[-1] - timestamps[-2]

    return record_lap


def _build_run_record(
    spark: SparkSession,
    report: str,
    options: ReportOptions,
    durations: dict[str, float],
) -> DataFrame:
    values = {
        "run_id": None,
        "finished_at": timestamp_literal(datetime.now(timezone.utc)),
        "measurement": TIMING_MEASUREMENTS[report],
        "tag_mode": options.mode,
        "tag_api": options.api,
        "tag_format": options.file_format,
        "tag_cache": options.cache,
        "tag_coalesce": options.single_file,
        "tag_custom": options.label,
        **{name: durations.get(name) for name in DURATION_FIELDS},
    }
    columns = [
        F.lit(values[column.name]).cast(column.dataType).alias(column.name)
        for column in RUN_LOG
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def describe_results(spark: SparkSession, runs: Sequence[ReportOptions]) -> DataFrame:
    """Return the root-relative path, header and row count of each output folder written by ``runs``."""
    tables = {
        "yearly": [""],
        "monthly": [monthly.SERIES_TABLE, *monthly.EXTREME_TABLES],
    }
    folders = [
        f"{run.result_folder(report)}/{table}"
        for run in runs
        for report in run.reports
        for table in tables[report]
    ]
    folder = F.regexp_extract("file_path", r"^.*/(results/.+)/[^/]+$", 1).alias(
        "folder"
    )
    is_header = F.col("line_no") == 1
    return (
        read_numbered_lines(spark, folders)
        .groupBy(folder)
        .agg(
            F.max(F.when(is_header, F.col("line_text"))).alias("header"),
            F.count_if(~is_header).alias("row_count"),
        )
    )


def report_entry_point(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the input datasets, run the reports in two configurations and summarize the output.

    The first uses the report command's defaults; the second reads Parquet and writes single files. Returns each
    result ``folder`` with its header and row count.
    """
    root = resolve_output_folder(spark, output)
    readings = read_table(spark, data_dir, "readings")
    defaults = ReportOptions(root, save=True)
    runs = [
        defaults,
        replace(defaults, api="df", file_format="parquet", single_file=True),
    ]
    matches_country = F.col("country").eqNullSafe(defaults.country)
    datasets = {
        defaults.country.lower(): readings.filter(matches_country),
        "others": readings.filter(~matches_country),
    }

    def write_inputs_and_run(options: ReportOptions) -> None:
        paths = {
            name: dataset_path(combined_folder(root), name, options.file_format)
            for name in datasets
        }
        run_concurrently(
            spark,
            [
                partial(write_readings, datasets[name], path)
                for name, path in paths.items()
            ],
        )
        run_reports(spark, options)

    run_concurrently(
        spark, [partial(write_inputs_and_run, options) for options in runs]
    )
    return describe_results(spark, runs)


def timed_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure how long each report takes to compute, save and publish.

    Writes ``results`` and ``points``, appending one timing point per report to the latter. Returns all stored
    timings, one row per point and phase.
    """
    root = resolve_output_folder(spark, output)
    options = ReportOptions(
        root,
        api="df",
        file_format="parquet",
        datasets=[table_path(data_dir, "readings")],
        save=True,
        publish=True,
        timed=True,
    )
    run_reports(spark, options)
    points = PointStore.under(spark, root).read()
    return points.filter(
        F.col("measurement").isin(*TIMING_MEASUREMENTS.values())
    ).select(*RUN_POINTS.names)

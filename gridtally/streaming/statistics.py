"""Streaming aggregations that update statistics incrementally."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.periods import hours_interval, month_label, year_start
from gridtally.operators.aggregates import (
    STAT_COLUMNS,
    metric_stats,
    row_count,
    spread_stats,
)
from gridtally.plans.points.runs import normalise_records
from gridtally.plans.reports.yearly import with_report_labels
from gridtally.schema import CARBON, CFE, TIME
from gridtally.sources.versioned import VersionedTable
from gridtally.streaming.base import StreamJob
from gridtally.streaming.replay import replay_table
from gridtally.workspace import checkpoint, resolve_output_folder

# A message is late if it is published more than this many hours after its event time.
ALLOWED_LATENESS_HOURS = 48


class YearlyStats(StreamJob):
    """Maintains the yearly report over a stream of readings in the table ``folder/result``.

    State is one row per country and year regardless of stream length, so each micro-batch rewrites all of it.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = [
            "date string",
            "country string",
            "row_count bigint",
            *(f"{name} double" for name in STAT_COLUMNS),
        ]
        schema = StructType.fromDDL(", ".join(columns))
        self.table = VersionedTable(
            spark, f"{folder}/result", schema, F.lit("all"), rebalance=False
        )

    def state_settings(self) -> dict[str, str]:
        return {"spark.sql.shuffle.partitions": "4"}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped = stream_df.groupBy(F.year(TIME).alias("year"), "country")
        return with_report_labels(grouped.agg(row_count(), *metric_stats()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df, self.table.partitions())

    def result(self) -> DataFrame:
        return self.table.read()


class RunningAggregate(StreamJob):
    """Maintains grouped statistics in ``folder/result``, deduplicating records that may be redelivered at any time.

    Late records must not be dropped by a watermark, so streaming state would grow without bound. Processed IDs are
    stored in a month-partitioned table instead. Each micro-batch looks up and writes only its own IDs and groups.
    """

    id_column: str
    time_column: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: str,
        values: str,
        partition: Column,
    ):
        super().__init__(spark, folder)
        self.keys = StructType.fromDDL(keys).names
        self.table = VersionedTable(
            spark,
            f"{folder}/result",
            StructType.fromDDL(f"{keys}, {values}"),
            partition,
        )
        seen_schema = StructType.fromDDL(
            f"{self.id_column} bigint, {self.time_column} timestamp_ntz"
        )
        self.seen = VersionedTable(
            spark, f"{folder}/seen", seen_schema, month_label(self.time_column)
        )

    @abstractmethod
    def summarise(self, records_df: DataFrame) -> DataFrame:
        """Compute partial aggregates over the given deduplicated records, with the result table's columns."""

    @abstractmethod
    def combined(self) -> list[Column]:
        """Return aggregate expressions that merge a group's stored row, if any, with its row from ``summarise``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.seen.matching(
            batch_df.select(self.id_column, self.time_column), self.time_column
        )
        new_records_df = checkpoint(
            batch_df.distinct().join(seen_df, self.id_column, "left_anti")
        )
        batch_stats_df = self.summarise(new_records_df)
        partials_df = self.table.matching(
            batch_stats_df.select(*self.keys), "window_start"
        ).unionByName(batch_stats_df)
        # Write the result first: once the IDs are committed, a replayed batch would no longer see its records as new.
        self.table.upsert(
            partials_df.groupBy(*self.keys).agg(*self.combined()),
            self.keys,
            batch_id=batch_id,
        )
        self.seen.append(new_records_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class SlidingCarbonStats(RunningAggregate):
    """Aggregates published messages into per-zone carbon statistics over 24-hour windows sliding every six hours.

    Late messages are counted but excluded from the statistics.
    """

    COLUMNS = ("update_id", "published_at", TIME, "zone_id", CARBON)

    id_column = "update_id"
    time_column = TIME

    def __init__(self, spark: SparkSession, folder: str):
        keys = "zone_id string, window_start timestamp_ntz"
        values = "messages bigint, late_messages bigint, carbon_mean double, carbon_max double, carbon_count bigint"
        super().__init__(spark, folder, keys, values, month_label("window_start"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.COLUMNS)

    def summarise(self, records_df: DataFrame) -> DataFrame:
        is_late = F.col("published_at") > F.col(TIME) + hours_interval(
            ALLOWED_LATENESS_HOURS
        )
        on_time_carbon = F.when(~is_late, F.col(CARBON))
        windowed_df = records_df.groupBy(
            "zone_id", F.window(TIME, "24 hours", "6 hours")
        ).agg(
            F.count_if(~is_late).alias("messages"),
            F.count_if(is_late).alias("late_messages"),
            F.avg(on_time_carbon).alias("carbon_mean"),
            F.max(on_time_carbon).alias("carbon_max"),
            F.count(on_time_carbon).alias("carbon_count"),
        )
        return windowed_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )

    def combined(self) -> list[Column]:
        counts = (
            F.sum(name).alias(name)
            for name in ("messages", "late_messages", "carbon_count")
        )
        return [
            *counts,
            _pooled_mean("carbon_mean", "carbon_count"),
            F.max("carbon_max").alias("carbon_max"),
        ]

    def result(self) -> DataFrame:
        return self.table.read().drop("carbon_count")


class RunReport(RunningAggregate):
    """Aggregates run records into duration statistics per configuration and year, deduplicated by ``run_id``."""

    _CONFIGURATION = ("measurement", "tag_api", "tag_format", "tag_cache", "tag_custom")

    id_column = "run_id"
    time_column = "finished_at"

    def __init__(self, spark: SparkSession, folder: str):
        keys = ", ".join(
            [*(f"{name} string" for name in self._CONFIGURATION), "window_start date"]
        )
        super().__init__(
            spark,
            folder,
            keys,
            "mean double, stddev double, count bigint",
            F.year("window_start"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        runs_df = normalise_records(
            stream_df.filter(F.col("query_duration").isNotNull())
        )
        return runs_df.select(
            "run_id", "finished_at", *self._CONFIGURATION, "query_duration"
        )

    def summarise(self, records_df: DataFrame) -> DataFrame:
        windowed_df = records_df.withColumn("window_start", year_start("finished_at"))
        return windowed_df.groupBy(*self.keys).agg(*spread_stats("query_duration"))

    def combined(self) -> list[Column]:
        total_count = F.sum("count")
        sum_squares_within = F.sum(F.zeroifnull("stddev") ** 2 * (F.col("count") - 1))
        sum_squares_between = (
            (F.max("mean") - F.min("mean")) ** 2
            * F.min("count")
            * F.max("count")
            / total_count
        )
        stddev = F.sqrt(
            F.try_divide(sum_squares_within + sum_squares_between, total_count - 1)
        )
        return [
            _pooled_mean("mean", "count"),
            stddev.alias("stddev"),
            total_count.alias("count"),
        ]


def _pooled_mean(mean_col: str, count_col: str) -> Column:
    return F.try_divide(
        F.sum(F.col(mean_col) * F.col(count_col)), F.sum(count_col)
    ).alias(mean_col)


def stream_yearly_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the yearly report incrementally instead of recomputing it.

    Stores its table and checkpoint in ``streams/yearly_stats``. Returns one row per year and country.
    """
    job = YearlyStats(
        spark, f"{resolve_output_folder(spark, output)}/streams/yearly_stats"
    )
    return job.catch_up(
        replay_table(
            spark, data_dir, "readings", job.folder, [TIME, "country", CARBON, CFE]
        )
    )


def stream_sliding_carbon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-zone carbon statistics from on-time messages over 24-hour windows sliding every six hours.

    Stores its table and checkpoint in ``streams/sliding_carbon``. Returns one row per zone and window.
    """
    job = SlidingCarbonStats(
        spark, f"{resolve_output_folder(spark, output)}/streams/sliding_carbon"
    )
    return job.catch_up(
        replay_table(spark, data_dir, "reading_updates", job.folder, job.COLUMNS)
    )


def stream_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update run duration statistics incrementally while an experiment is in progress.

    Stores its table and checkpoint in ``streams/run_report``. Returns one row per configuration and year.
    """
    job = RunReport(spark, f"{resolve_output_folder(spark, output)}/streams/run_report")
    return job.catch_up(replay_table(spark, data_dir, "run_log", job.folder))

"""Upsert published revisions into the stored readings and the monthly means derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.periods import in_range, month_label, month_start
from gridtally.operators.aggregates import latest, report_means, row_count
from gridtally.operators.joins import LookupTable, union_all
from gridtally.schema import (
    CARBON,
    CFE,
    PUBLICATION_ORDER,
    READING_COLUMNS,
    READING_UPDATES,
    TIME,
    ZONE_HOUR,
)
from gridtally.sources.tables import read_table
from gridtally.sources.versioned import VersionedTable
from gridtally.workspace import resolve_output_folder


def get_latest_messages(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest published message for each zone-hour, breaking ties by highest ID."""
    return latest(updates, ZONE_HOUR, PUBLICATION_ORDER, *extra_aggs)


class LatestMessageTable:
    """Table that stores the latest message per zone-hour, optionally limited to a subset of ``columns``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(READING_UPDATES.names),
    ):
        schema = StructType([READING_UPDATES[name] for name in columns])
        self.table = VersionedTable(spark, path, schema, month_label(TIME))

    def news_in(self, messages: DataFrame) -> DataFrame:
        """Return each zone-hour's latest message if it is new or supersedes the stored row.

        The superseded row, if any, is included as ``replaced``.
        """
        existing = self.table.matching(messages.select(*ZONE_HOUR), TIME).withColumn(
            "replaced", F.struct("*")
        )
        candidates = union_all([existing, messages.select(*self.table.schema.names)])
        latest_messages = get_latest_messages(
            candidates, F.any_value("replaced", True).alias("stored")
        ).drop("replaced")
        is_new = ~F.col("stored.update_id").eqNullSafe(F.col("update_id"))
        return latest_messages.filter(is_new).withColumnRenamed("stored", "replaced")

    def store(self, changes: DataFrame) -> None:
        """Upsert ``changes``, which must be the output of ``news_in``."""
        self.table.upsert(changes, ZONE_HOUR)


class RevisedReadings:
    """Readings table, partitioned by month so that a merge rewrites only the affected partitions.

    Each revised row tracks its source message, so a late-arriving older message can't overwrite a newer
    one. ``merge_no`` records the last merge that affected the row, and ``was_stored`` records whether its
    zone-hour existed before that merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            StructType([*READING_UPDATES])
            .add("merge_no", "integer")
            .add("was_stored", "boolean")
        )
        self.table = VersionedTable(spark, path, schema, month_label(TIME))

    def merge(self, updates: DataFrame, initial: DataFrame | None = None) -> DataFrame:
        """Upsert ``updates``, keeping only the latest message for each affected zone-hour.

        A new table is initialized from ``initial``. Returns the merged table, with an ``action`` column giving
        this merge's effect on each row: ``updated``, ``inserted`` or ``kept``.
        """
        merge_no = self.table.next_version()

        def resolve_conflicts(existing: DataFrame, messages: DataFrame) -> DataFrame:
            candidates = union_all(
                [
                    existing.select(
                        *READING_UPDATES.names, F.lit(True).alias("is_stored")
                    ),
                    messages,
                ]
            )
            latest_messages = get_latest_messages(
                candidates, (F.count("is_stored") > 0).alias("was_stored")
            )
            return latest_messages.drop("is_stored").withColumn(
                "merge_no", F.lit(merge_no)
            )

        self.table.merge(updates, ZONE_HOUR, resolve_conflicts, initial)
        upsert_action = F.when(F.col("was_stored"), "updated").otherwise("inserted")
        action = F.when(F.col("merge_no") == merge_no, upsert_action).otherwise("kept")
        return self.table.read().select(*READING_COLUMNS, action.alias("action"))


def _zone_month_means(readings: DataFrame, is_revised: Column) -> DataFrame:
    grouped = readings.groupBy("zone_id", month_start(TIME).alias("date"))
    means = grouped.agg(
        row_count(), *report_means(), F.bool_or(is_revised).alias("refreshed")
    )
    return means.withColumn("date", month_label("date"))


def revised_zone_months(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` and return the row count and both means for the affected zone-months only."""
    columns = [*ZONE_HOUR, CARBON, CFE]
    month = month_start(TIME)
    latest_updates = LookupTable(
        get_latest_messages(updates.select(*columns, *PUBLICATION_ORDER)),
        ZONE_HOUR,
        start=F.min(month).cast("string"),
        stop=F.add_months(F.max(month), 1).cast("string"),
    )
    # A simple time range predicate lets the scan skip most of the history before the join.
    readings_in_range = readings.filter(
        in_range(
            TIME, latest_updates.measures["start"], latest_updates.measures["stop"]
        )
    )
    _, unmatched = latest_updates.split(readings_in_range.select(*columns))
    return _zone_month_means(
        union_all([unmatched, latest_updates.table]), F.col("update_id").isNotNull()
    ).filter("refreshed")


class MonthlyZoneMeans:
    """Table of monthly means per zone. ``refreshed`` flags the months affected by revisions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "zone_id string, date string, row_count bigint, carbon_intensity double, cfe double, refreshed boolean"
        )
        self.table = VersionedTable(
            spark, path, schema, F.substring_index("date", "_", 1), rebalance=False
        )
        self.revisions = LatestMessageTable(
            spark, f"{path}/revisions", [*PUBLICATION_ORDER, *ZONE_HOUR, CARBON, CFE]
        )

    def create(self, readings: DataFrame) -> None:
        """Initialize the table from ``readings`` if it doesn't exist yet."""
        if self.table.next_version() == 1:
            self.table.append(_zone_month_means(readings, is_revised=F.lit(False)))

    def refresh(self, readings: DataFrame, updates: DataFrame) -> None:
        """Recompute the zone-months affected by ``updates``.

        The latest messages are stored alongside the means, so revisions from earlier refreshes still apply,
        regardless of arrival order.
        """
        self.revisions.store(self.revisions.news_in(updates))
        keys = ["zone_id", "date"]
        month = month_label(TIME).alias("date")
        affected = LookupTable(
            updates.select("zone_id", month).distinct(),
            keys,
            months=F.collect_set("date"),
        )
        messages = affected.matching(
            self.revisions.table.read(affected.measures["months"]).select("*", month)
        )
        self.table.upsert(revised_zone_months(readings, messages), keys)


def merge_reading_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest message for each zone-hour into the stored readings.

    The ``revised_readings`` table is initialized from the readings. Returns all its rows, with the ``action``
    this merge applied to each.
    """
    target = RevisedReadings(
        spark, f"{resolve_output_folder(spark, output)}/revised_readings"
    )
    return target.merge(
        read_table(spark, data_dir, "reading_updates"),
        read_table(spark, data_dir, "readings"),
    )


def refresh_monthly_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly zone means to reflect revisions.

    The first run initializes ``monthly_zone_means`` from the readings. Returns that table, one row per zone
    and month.
    """
    readings = read_table(spark, data_dir, "readings")
    target = MonthlyZoneMeans(
        spark, f"{resolve_output_folder(spark, output)}/monthly_zone_means"
    )
    target.create(readings)
    target.refresh(readings, read_table(spark, data_dir, "reading_updates"))
    return target.table.read()

"""Detect intervals of consecutive hours in which a zone's carbon intensity stays high."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.operators.intervals import (
    merge_across_months,
    merge_within_months,
    interval_hours,
)
from gridtally.schema import CARBON, TIME, ZONE_HOUR
from gridtally.sources.versioned import VersionedTable
from gridtally.streaming.base import StreamJob
from gridtally.streaming.replay import replay_table
from gridtally.workspace import resolve_output_folder

HIGH_CARBON_THRESHOLD = 400.0
MIN_INTERVAL_HOURS = 3


class HighCarbonIntervals(StreamJob):
    """Tracks intervals with carbon intensity at or above ``threshold``, which must not change across restarts.

    Each micro-batch merges its high-carbon hours into intervals and appends them, including short ones, since a
    late reading may extend or connect them. Its cost therefore depends only on its own size. Intervals from
    different batches are merged on read, and permanently when the table compacts a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = HIGH_CARBON_THRESHOLD,
        least_hours: int = MIN_INTERVAL_HOURS,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.least_hours = least_hours
        schema = StructType.fromDDL(
            "zone_id string, first_hour timestamp_ntz, last_hour timestamp_ntz, peak double"
        )
        self.table = VersionedTable(
            spark,
            f"{folder}/partial_spells",
            schema,
            F.year("first_hour"),
            rebalance=False,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        high_carbon_df = stream_df.filter(F.col(CARBON) >= self.threshold)
        return high_carbon_df.select("zone_id", TIME, TIME, CARBON).toDF(
            *self.table.schema.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            merge_within_months(batch_df), batch_id, condense=merge_within_months
        )

    def result(self) -> DataFrame:
        intervals_df = merge_across_months(
            merge_within_months(self.table.read())
        ).filter(interval_hours() >= self.least_hours)
        return intervals_df.select(
            "zone_id",
            "first_hour",
            "last_hour",
            interval_hours().alias("hours"),
            "peak",
        )


def stream_high_carbon_spells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = HIGH_CARBON_THRESHOLD,
    least_hours: int = MIN_INTERVAL_HOURS,
) -> DataFrame:
    """Track the intervals in which a zone's carbon intensity stays at or above ``threshold``.

    Stores its table and checkpoint in one folder per threshold under ``streams``. Returns one row per interval
    lasting at least ``least_hours``.
    """
    job = HighCarbonIntervals(
        spark,
        f"{resolve_output_folder(spark, output)}/streams/spells_{threshold}",
        threshold,
        least_hours,
    )
    return job.catch_up(
        replay_table(spark, data_dir, "readings", job.folder, [*ZONE_HOUR, CARBON])
    )

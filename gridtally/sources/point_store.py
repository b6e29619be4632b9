"""Time-series point store: one row per field, partitioned by measurement and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import TimestampLike, as_utc, in_range
from gridtally.operators.joins import union_all
from gridtally.schema import (
    MEASUREMENTS,
    REPORT_MEASUREMENTS,
    STORE_TAGS,
    STORED_POINTS,
    conform_to_schema,
)
from gridtally.sources.versioned import VersionedTable

_FIELD_KEY = ["point_time", "measurement", *STORE_TAGS, "field_name"]

# Ingested measurement names have unbounded cardinality, so all but the built-in ones share a partition per year.
_SHARED_PARTITION = "other"


class PointStore:
    """Versioned store for the points of all measurements. Missing tag columns are stored as null."""

    def __init__(self, spark: SparkSession, path: str):
        name = F.col("measurement")
        partition = F.concat_ws(
            "-",
            F.when(name.isin(*MEASUREMENTS), name).otherwise(_SHARED_PARTITION),
            F.year("point_time"),
        )
        self.table = VersionedTable(
            spark, path, STORED_POINTS, partition, rebalance=False
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "PointStore":
        """Return the store at its default location under ``root``."""
        return cls(spark, f"{root}/points")

    def read(
        self,
        measurement: str | None = None,
        start: TimestampLike | None = None,
        stop: TimestampLike | None = None,
    ) -> DataFrame:
        """Read points for one or all measurements from ``start`` up to ``stop``, with partition pruning."""
        partitions = (
            self.table.partitions()
            if measurement is None
            else self._partitions_for(measurement)
        )
        if start is not None:
            partitions = [
                name
                for name in partitions
                if _parse_partition_year(name) >= as_utc(start).year
            ]
        if stop is not None:
            partitions = [
                name
                for name in partitions
                if _parse_partition_year(name) <= as_utc(stop).year
            ]
        points = self.table.read(partitions).filter(in_range("point_time", start, stop))
        return (
            points
            if measurement is None
            else points.filter(F.col("measurement") == measurement)
        )

    def read_timings(self) -> DataFrame:
        """Read points for all measurements except the published reports."""
        partitions = self.table.partitions()
        return self.table.read(
            [
                name
                for name in partitions
                if name.partition("-")[0] not in REPORT_MEASUREMENTS
            ]
        )

    def read_at(self, points: DataFrame) -> DataFrame:
        """Read stored rows that match ``points`` on measurement and time, skipping files that can't match."""
        return self.table.matching(
            points.select("measurement", "point_time"), "point_time"
        )

    def append(self, points: DataFrame) -> None:
        """Append points without modifying existing rows."""
        self.table.append(points)

    def merge(self, points: DataFrame, initial: DataFrame | None = None) -> None:
        """Upsert values keyed by point and field. ``points`` must have at most one row per key.

        The first merge that passes ``initial`` also seeds the store with it; existing values take precedence.
        """
        self.table.upsert(conform_to_schema(points, STORED_POINTS), _FIELD_KEY, initial)

    def replace_measurement(self, measurement: str, points: DataFrame) -> None:
        """Overwrite ``measurement`` with ``points``, leaving other measurements unchanged."""
        partitions = self._partitions_for(measurement)
        df = points.withColumn("measurement", F.lit(measurement))
        if measurement not in MEASUREMENTS:
            df = union_all(
                [
                    df,
                    self.table.read(partitions).filter(
                        F.col("measurement") != measurement
                    ),
                ]
            )
        self.table.replace(df, partitions)

    def compact(self, file_bytes: int) -> None:
        """Compact small files into time-sorted files, then delete superseded files written by this instance."""
        self.table.compact(file_bytes, _FIELD_KEY)
        self.table.reclaim()

    def _partitions_for(self, measurement: str) -> list[str]:
        prefix = measurement if measurement in MEASUREMENTS else _SHARED_PARTITION
        return [
            name for name in self.table.partitions() if name.partition("-")[0] == prefix
        ]


def _parse_partition_year(partition: str) -> int:
    return int(partition.partition("-")[2])

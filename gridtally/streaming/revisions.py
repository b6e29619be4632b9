"""Streaming jobs over published revisions, where a later message supersedes an earlier one.

The state of these jobs is as large as the data, so it is kept in month-partitioned tables rather than the
state store. Each micro-batch looks up only its own zone-hours and writes only messages that become the latest.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.periods import month_label
from gridtally.operators.ordering import position_over
from gridtally.plans.reports.monthly import RANKING_TABLES
from gridtally.plans.revisions.merge import LatestMessageTable
from gridtally.schema import CARBON, CFE, METRICS, PUBLICATION_ORDER, TIME, ZONE_HOUR
from gridtally.sources.versioned import VersionedTable
from gridtally.streaming.base import StreamJob
from gridtally.streaming.replay import replay_table
from gridtally.workspace import checkpoint, resolve_output_folder

# Values are summed as decimals with this many digits on each side of the point, scaled by a power of ten.
_DECIMAL_SCALE = 12
_SUM_TYPE = f"decimal(38, {_DECIMAL_SCALE})"
_SUM_KEY = ["country", "date", *(f"{metric}_scale" for metric in METRICS)]


class LatestReadings(StreamJob):
    """Maintains the latest message for each zone and hour in the table ``folder/latest``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = LatestMessageTable(spark, f"{folder}/latest")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.store(self.latest.news_in(batch_df))

    def result(self) -> DataFrame:
        return self.latest.table.read()


class MonthlyRankings(StreamJob):
    """Maintains each country's monthly means and their rankings in the table ``folder/result``.

    Each micro-batch adds its updates to the monthly sums and retracts the messages they supersede. The sums are
    decimals bucketed by order of magnitude, so retracting even a huge value leaves no rounding error.
    """

    COLUMNS = (*PUBLICATION_ORDER, *ZONE_HOUR, "country", CARBON, CFE)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = LatestMessageTable(spark, f"{folder}/latest", self.COLUMNS)
        metric_fields = (
            f"{metric}_scale double, {metric}_sum {_SUM_TYPE}, {metric}_count bigint"
            for metric in METRICS
        )
        sums_schema = StructType.fromDDL(
            ", ".join(["country string, date string, messages bigint", *metric_fields])
        )
        self.sums = VersionedTable(
            spark, f"{folder}/sums", sums_schema, F.lit("all"), rebalance=False
        )
        result_schema = StructType.fromDDL(
            "country string, date string, carbon_intensity double, cfe double, "
            "carbon_position bigint, cfe_position bigint"
        )
        self.table = VersionedTable(
            spark, f"{folder}/result", result_schema, F.lit("all"), rebalance=False
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(self.latest.news_in(batch_df))
        superseded_df = updates_df.filter(F.col("replaced").isNotNull()).select(
            "replaced.*"
        )
        # Write sums first: once the messages are committed, a replayed batch would no longer see them as new.
        self.sums.append(
            _sum_deltas(
                _compute_deltas(updates_df, 1).union(_compute_deltas(superseded_df, -1))
            ),
            batch_id,
            condense=_sum_deltas,
        )
        self.latest.store(updates_df)

        means_df = (
            _sum_deltas(self.sums.read())
            .filter(F.col("messages") > 0)
            .groupBy("country", "date")
            .agg(
                _mean_from_sums("carbon").alias("carbon_intensity"),
                _mean_from_sums("cfe").alias("cfe"),
            )
        )
        sort_orders = {
            "carbon_position": RANKING_TABLES["by_carbon_intensity"],
            "cfe_position": RANKING_TABLES["by_cfe"],
        }
        country_window = Window.partitionBy("country")
        rank_cols = {
            name: position_over(country_window.orderBy(*order.columns()))
            for name, order in sort_orders.items()
        }
        self.table.replace(means_df.withColumns(rank_cols), self.table.partitions())

    def result(self) -> DataFrame:
        return self.table.read()


def _compute_deltas(messages_df: DataFrame, sign: int) -> DataFrame:
    """Return each message's signed contribution to its monthly sums: ``sign`` is 1 to add, -1 to retract."""
    delta_cols = {
        "country": F.col("country"),
        "date": month_label(TIME),
        "messages": F.lit(sign),
    }
    for metric, column in METRICS.items():
        scale = F.pow(
            10,
            _DECIMAL_SCALE
            * F.floor(F.log10(F.greatest(F.abs(column), F.lit(1))) / _DECIMAL_SCALE),
        )
        delta_cols[f"{metric}_scale"] = scale
        delta_cols[f"{metric}_sum"] = (sign * F.col(column) / scale).cast(_SUM_TYPE)
        delta_cols[f"{metric}_count"] = sign * F.col(column).isNotNull().cast("int")
    return messages_df.select(*(expr.alias(name) for name, expr in delta_cols.items()))


def _sum_deltas(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*_SUM_KEY).agg(
        *(F.sum(name).alias(name) for name in terms.columns if name not in _SUM_KEY)
    )


def _mean_from_sums(metric: str) -> Column:
    return F.try_divide(
        F.sum(F.col(f"{metric}_sum") * F.col(f"{metric}_scale")),
        F.sum(f"{metric}_count"),
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the published messages and keep the latest one for each zone-hour.

    Stores its table and checkpoint in ``streams/latest_readings``. Returns the latest messages with all columns.
    """
    job = LatestReadings(
        spark, f"{resolve_output_folder(spark, output)}/streams/latest_readings"
    )
    return job.catch_up(replay_table(spark, data_dir, "reading_updates", job.folder))


def stream_monthly_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-rank each country's months whenever a revision changes a monthly mean.

    Stores its tables and checkpoint in ``streams/monthly_rankings``. Returns one row per country and month.
    """
    job = MonthlyRankings(
        spark, f"{resolve_output_folder(spark, output)}/streams/monthly_rankings"
    )
    return job.catch_up(
        replay_table(spark, data_dir, "reading_updates", job.folder, job.COLUMNS)
    )

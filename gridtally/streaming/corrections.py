"""Match published estimates with the measurements that later correct them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.periods import epoch_hour, hours_interval, month_label
from gridtally.operators.joins import skew_join
from gridtally.schema import CARBON, READING_UPDATES, TIME, ZONE_HOUR
from gridtally.sources.versioned import VersionedTable
from gridtally.streaming.base import StreamJob
from gridtally.streaming.replay import replay_table
from gridtally.workspace import checkpoint_and_measure, resolve_output_folder

# A measurement corrects the estimates for its zone-hour that were published up to this many hours earlier.
CORRECTION_HOURS = 168

MESSAGE_COLUMNS = (
    "update_id",
    "published_at",
    *ZONE_HOUR,
    CARBON,
    "data_estimated",
    "data_estimation_method",
)


def find_new_corrections(
    messages_df: DataFrame, message_count: int | None = None
) -> DataFrame:
    """Return the estimate-measurement pairs in deduplicated ``messages_df`` where at least one side ``is_new``.

    The publication week is part of the join key, so only messages published close together are
    compared. Skewed keys (a zone-hour with very many versions in one week) are split across tasks.
    """

    def week_bucket(timestamp: Column) -> Column:
        return F.floor(epoch_hour(timestamp) / CORRECTION_HOURS)

    published_at = F.col("published_at")
    deadline = F.col("published_at") + hours_interval(CORRECTION_HOURS)
    estimates_df = messages_df.filter(F.col("data_estimated")).select(
        *ZONE_HOUR,
        F.explode(F.sequence(week_bucket(published_at), week_bucket(deadline))).alias(
            "week"
        ),
        F.col("update_id").alias("estimate_id"),
        F.col("data_estimation_method").alias("method"),
        F.col(CARBON).alias("estimated_carbon"),
        published_at.alias("open_from"),
        deadline.alias("open_to"),
        F.col("is_new").alias("estimate_is_new"),
    )
    measurements_df = messages_df.filter(~F.col("data_estimated")).withColumn(
        "week", week_bucket(published_at)
    )
    in_correction_window = published_at.between(F.col("open_from"), F.col("open_to"))
    return (
        skew_join(estimates_df, measurements_df, [*ZONE_HOUR, "week"], message_count)
        .filter(in_correction_window & (F.col("estimate_is_new") | F.col("is_new")))
        .withColumnsRenamed({"update_id": "measured_id", CARBON: "measured_carbon"})
    )


class EstimateCorrections(StreamJob):
    """Appends each pair of an estimate and a correcting measurement to ``folder/pairs`` exactly once.

    Either side may arrive first, with unbounded delay, so a stream-stream join could never evict state. Messages
    are stored in a month-partitioned table instead, and each micro-batch looks up only its own zone-hours.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        message_schema = StructType([READING_UPDATES[name] for name in MESSAGE_COLUMNS])
        pair_schema = StructType.fromDDL(
            "estimate_id bigint, measured_id bigint, zone_id string, datetime_utc timestamp_ntz, "
            "method string, estimated_carbon double, measured_carbon double"
        )
        self.messages = VersionedTable(
            spark, f"{folder}/messages", message_schema, month_label(TIME)
        )
        self.pairs = VersionedTable(spark, f"{folder}/pairs", pair_schema, F.year(TIME))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*MESSAGE_COLUMNS).dropna(
            subset=[CARBON, "data_estimated"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.messages.matching(batch_df.select(*ZONE_HOUR), TIME)
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            batch_df.withColumn("is_new", F.lit(True))
        )
        deduplicated_df = combined_df.groupBy(*MESSAGE_COLUMNS).agg(
            F.bool_and("is_new").alias("is_new")
        )
        messages_df, metrics = checkpoint_and_measure(
            deduplicated_df, count=F.count("*")
        )
        # Write pairs first: once the messages are committed, a replayed batch would no longer see them as new.
        self.pairs.append(find_new_corrections(messages_df, metrics["count"]), batch_id)
        self.messages.append(messages_df.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_estimate_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each estimate to the measurements published within the following week.

    Stores its tables and checkpoint in ``streams/estimate_corrections``. Returns one row per
    estimate-measurement pair.
    """
    job = EstimateCorrections(
        spark, f"{resolve_output_folder(spark, output)}/streams/estimate_corrections"
    )
    return job.catch_up(
        replay_table(spark, data_dir, "reading_updates", job.folder, MESSAGE_COLUMNS)
    )

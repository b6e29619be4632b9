"""Base class for streaming jobs: starting queries, writing micro-batches and resuming from checkpoints."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.session import with_settings


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from there on restart.

    Spark replays the last micro-batch after an interruption, so ``store`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``store``."""
        return stream_df

    def state_settings(self) -> dict[str, str]:
        """Return the settings for a job that uses Spark's state store. They are fixed on the first start."""
        return {}

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes Spark's trigger options, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
        )
        with with_settings(self.spark, self.state_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

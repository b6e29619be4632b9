"""Version history (SCD Type 2) of published readings, for rebuilding reports as of any point in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import TimestampLike, month_label, timestamp_literal
from gridtally.operators.ordering import with_group_positions
from gridtally.schema import CARBON, CFE, PUBLICATION_ORDER, TIME, ZONE_HOUR
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def version_history(updates: DataFrame) -> DataFrame:
    """Return one row per distinct message, with a 1-based ``version`` and a validity interval.

    ``valid_to`` is exclusive, and null for the current version.
    """
    messages = updates.select(
        "update_id",
        *ZONE_HOUR,
        F.col("published_at").alias("valid_from"),
        F.col(CARBON).alias("carbon"),
        F.col(CFE).alias("cfe"),
        "data_estimated",
    ).distinct()
    versions = with_group_positions(
        messages, ZONE_HOUR, ["valid_from", "update_id"], next_of=["valid_from"]
    )
    version_columns = [
        (F.col("position") + 1).alias("version"),
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
    ]
    return versions.select(
        "update_id", *ZONE_HOUR, *version_columns, "carbon", "cfe", "data_estimated"
    )


def as_of(history: DataFrame, timestamp: TimestampLike) -> DataFrame:
    """Return the version of each zone-hour that was valid at ``timestamp``."""
    ts = timestamp_literal(timestamp)
    return history.filter(
        (F.col("valid_from") <= ts)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    )


def compare_first_to_latest(updates: DataFrame) -> DataFrame:
    """Compare the first and latest published carbon intensity per country and month.

    Each zone-hour is attributed to the country in its latest message. It counts as revised if the two values
    differ, or if exactly one is null.
    """
    sort_key = F.struct(*PUBLICATION_ORDER)
    zone_hours = updates.groupBy(*ZONE_HOUR).agg(
        F.min_by(CARBON, sort_key).alias("first"),
        F.max_by(F.struct("country", CARBON), sort_key).alias("newest"),
    )
    first = F.col("first")
    latest = F.col("newest")[CARBON]
    return zone_hours.groupBy(
        F.col("newest.country").alias("country"), month_label(TIME).alias("date")
    ).agg(
        F.count("*").alias("zone_hours"),
        F.count_if(~first.eqNullSafe(latest)).alias("revised_hours"),
        F.avg(first).alias("first_mean"),
        F.avg(latest).alias("latest_mean"),
        F.max(F.abs(latest - first)).alias("largest_change"),
    )


def revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each zone-hour's versions and validity intervals so that past reports can be audited.

    Overwrites and returns the ``revision_history`` table, one row per message. Use ``as_of`` for point-in-time
    queries.
    """
    history = version_history(read_table(spark, data_dir, "reading_updates"))
    return save_table(
        history, f"{resolve_output_folder(spark, output)}/revision_history"
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how revisions have changed each country's monthly mean carbon intensity since first publication.

    Returns one row per country and month with messages.
    """
    return compare_first_to_latest(read_table(spark, data_dir, "reading_updates"))

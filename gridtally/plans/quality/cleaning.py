"""Deduplicate and validate readings before they are used in reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.text import empty_as_null
from gridtally.schema import (
    CARBON,
    CFE,
    LIFECYCLE,
    NUMERIC_COLUMNS,
    READING_COLUMNS,
    RENEWABLE,
    ZONE_HOUR,
)
from gridtally.session import run_concurrently
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one input row per zone and hour, adding the row count before deduplication as ``copies``.

    Prefers measured rows, then estimated rows, then rows of unknown status, and within a status the fewest
    null numeric values. Remaining ties are broken by column values, so the result is independent of input order.
    """
    non_key_columns = [name for name in READING_COLUMNS if name not in ZONE_HOUR]

    def nulls_last(name: str) -> list[Column]:
        return [F.isnull(name).alias(f"lacks_{name}"), F.col(name)]

    status_rank = F.coalesce(F.col("data_estimated").cast("int"), F.lit(2)).alias(
        "kind"
    )
    null_count = sum(F.isnull(name).cast("int") for name in NUMERIC_COLUMNS).alias(
        "missing"
    )
    sort_key = F.struct(
        status_rank,
        null_count,
        *(column for name in non_key_columns for column in nulls_last(name)),
    )
    deduplicated = readings.groupBy(*ZONE_HOUR).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("copies")
    )
    return deduplicated.select(*ZONE_HOUR, "best.*", "copies").select(
        *READING_COLUMNS, "copies"
    )


def invalid_value_rules() -> dict[str, Column]:
    """Return the conditions that flag out-of-range or inconsistent values, keyed by rule name."""
    return {
        "negative_intensity": F.least(CARBON, LIFECYCLE) < 0,
        "percent_range": (F.least(CFE, RENEWABLE) < 0)
        | (F.greatest(CFE, RENEWABLE) > 100),
        "lifecycle_below_direct": F.col(LIFECYCLE) < F.col(CARBON),
        "renewable_above_cfe": F.col(RENEWABLE) > F.col(CFE),
    }


def with_rule_violations(readings: DataFrame) -> DataFrame:
    """Add ``rules``, the comma-separated names of the rules that each row violates (empty for valid rows)."""
    rules = {
        "no_country": empty_as_null("country").isNull(),
        "no_metric": F.isnull(CARBON) | F.isnull(CFE),
        **invalid_value_rules(),
    }
    return readings.withColumn(
        "rules",
        F.concat_ws(",", *(F.when(violated, name) for name, violated in rules.items())),
    )


def dedupe_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the most reliable reading for each zone-hour so that duplicates don't bias the means.

    Overwrites and returns ``unique_readings.parquet``.
    """
    deduplicated = deduplicate_readings(read_table(spark, data_dir, "readings"))
    return save_table(
        deduplicated, f"{resolve_output_folder(spark, output)}/unique_readings.parquet"
    )


def reading_range_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine readings that are incomplete or physically impossible.

    Overwrites ``clean_readings.parquet`` and ``rejected_readings``. Returns the zone, hour and violated ``rules``
    of each rejected row.
    """
    output_dir = resolve_output_folder(spark, output)
    checked = with_rule_violations(read_table(spark, data_dir, "readings"))
    is_valid = F.col("rules") == ""
    _, rejected = run_concurrently(
        spark,
        [
            lambda: save_table(
                checked.filter(is_valid).drop("rules"),
                f"{output_dir}/clean_readings.parquet",
            ),
            lambda: save_table(
                checked.filter(~is_valid), f"{output_dir}/rejected_readings"
            ),
        ],
    )
    return rejected.select(*ZONE_HOUR, "rules")

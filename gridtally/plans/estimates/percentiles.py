"""Single-pass approximate percentiles. Each is an observed value with a rank error of at most 0.1% of its group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.quantiles import approximate_quantiles
from gridtally.schema import CARBON, TIME
from gridtally.sources.tables import read_table


def approx_carbon_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carbon intensity percentiles in a single pass, for when exact quartiles are too expensive.

    Returns one row per country and year, with the 5th, 50th, 95th and 99th percentiles.
    """
    readings = read_table(spark, data_dir, "readings").withColumn("year", F.year(TIME))
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return approximate_quantiles(readings, ["country", "year"], CARBON, probabilities)


def approx_run_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run durations in a single pass.

    Returns one row per report, API, format and phase, with the 50th, 95th and 99th percentiles.
    """
    group_keys = ["measurement", "tag_api", "tag_format", "field_name"]
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return approximate_quantiles(
        read_table(spark, data_dir, "run_points"),
        group_keys,
        "field_value",
        probabilities,
    )

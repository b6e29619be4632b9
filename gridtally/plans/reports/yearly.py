"""Yearly report: mean, minimum and maximum of carbon intensity and carbon-free share per country.

Readings are not deduplicated, and a country's zones are aggregated without weighting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import year_label
from gridtally.functions.places import to_country_code
from gridtally.operators.aggregates import STAT_COLUMNS, metric_stats
from gridtally.operators.joins import join_with_suffixes, union_all
from gridtally.operators.ordering import with_positions
from gridtally.schema import TIME, YEARLY_NAME
from gridtally.sources.results import to_sorted_single_partition, save_csv
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint, resolve_output_folder

# Saved and published statistics use hyphenated names: carbon-mean, carbon-min, etc.
YEARLY_HEADERS = {column: column.replace("_", "-") for column in STAT_COLUMNS}
YEARLY_ORDER = ["country", "date"]

READINGS_VIEW = "carbon_data"

YEARLY_STATS_STATEMENT = f"""
    SELECT year(datetime_utc) AS year,
           country,
           avg(co2_intensity_direct) AS carbon_mean,
           min(co2_intensity_direct) AS carbon_min,
           max(co2_intensity_direct) AS carbon_max,
           avg(carbon_free_energy_percent) AS cfe_mean,
           min(carbon_free_energy_percent) AS cfe_min,
           max(carbon_free_energy_percent) AS cfe_max
    FROM {READINGS_VIEW}
    GROUP BY ALL
"""


def yearly_stats(*datasets: DataFrame) -> DataFrame:
    """Aggregate one or more readings datasets by year and country. The result is unsorted."""
    return with_report_labels(
        union_all(datasets)
        .groupBy(F.year(TIME).alias("year"), "country")
        .agg(*metric_stats())
    )


def yearly_stats_in_sql(readings: DataFrame) -> DataFrame:
    """Register the ``carbon_data`` temp view and aggregate it by integer year and full country name."""
    readings.createOrReplaceTempView(READINGS_VIEW)
    return readings.sparkSession.sql(YEARLY_STATS_STATEMENT)


def with_report_labels(stats: DataFrame) -> DataFrame:
    """Convert ``year`` and ``country`` to the report's ``date`` label and country code."""
    value_columns = [name for name in stats.columns if name not in ("year", "country")]
    return stats.select(
        year_label("year").alias("date"),
        to_country_code().alias("country"),
        *value_columns,
    )


def save_yearly(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Save the report as CSV with a header. The input must already be sorted by ``YEARLY_ORDER``."""
    output_df = report.select("date", "country", *STAT_COLUMNS)
    save_csv(
        (
            to_sorted_single_partition(output_df, YEARLY_ORDER)
            if single_file
            else output_df
        ),
        path,
        YEARLY_HEADERS,
    )


def yearly_country_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the yearly report: the mean, minimum and maximum of both metrics per country and year.

    Overwrites the CSV files in ``query_1``, sorted by country and year. Returns the written rows with a
    ``position`` column.
    """
    report = with_positions(
        yearly_stats(read_table(spark, data_dir, "readings")), YEARLY_ORDER
    )
    save_yearly(
        report, f"{resolve_output_folder(spark, output)}/{YEARLY_NAME}", single_file
    )
    return report


def yearly_country_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly report in SQL, leaving the ``carbon_data`` view registered for further queries.

    Unlike the saved report, the result has a numeric ``year`` and full country names. ``position`` is
    ordered by country, then year.
    """
    return with_positions(
        yearly_stats_in_sql(read_table(spark, data_dir, "readings")),
        ["country", "year"],
    )


def join_yearly_stats(
    means: DataFrame, minima: DataFrame, maxima: DataFrame
) -> DataFrame:
    """Inner join separately computed means, minima and maxima on country and year."""
    join_keys = ["country", "year"]
    return join_with_suffixes(
        {"mean": means, "min": minima, "max": maxima}, join_keys
    ).select(*join_keys, *STAT_COLUMNS)


def join_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean, minimum and maximum tables and join them on country and year.

    All three come from a single scan here; ``join_yearly_stats`` accepts them from any source. Readings with a
    null country are excluded.
    """
    grouped = read_table(spark, data_dir, "readings").groupBy(
        "country", F.year(TIME).alias("year")
    )
    stats = checkpoint(grouped.agg(*metric_stats()))
    tables = (
        stats.select("country", "year", f"carbon_{name}", f"cfe_{name}")
        for name in ("mean", "min", "max")
    )
    return join_yearly_stats(*tables)

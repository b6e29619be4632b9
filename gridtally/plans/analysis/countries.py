"""Hourly country analyses: average daily profiles and comparisons between two hourly series.

Two series are aligned by grouping on the hour with one conditional mean each, which needs a single
scan and no join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import TOLERANCE
from gridtally.functions.periods import month_label
from gridtally.functions.places import is_national, zone_country_code
from gridtally.operators.aggregates import metric_stats
from gridtally.schema import CARBON, TIME
from gridtally.sources.tables import read_table


def _mean_carbon_where(condition: Column) -> Column:
    return F.avg(F.when(condition, F.col(CARBON)))


def average_daily_profile(readings: DataFrame) -> DataFrame:
    """Average both metrics by country, year and UTC hour of day, flagging the lowest-carbon hour and any ties."""
    keys = ["country", F.year(TIME).alias("year"), F.hour(TIME).alias("hour_of_day")]
    diff_from_min = F.col("carbon_mean") - F.min("carbon_mean").over(
        Window.partitionBy("country", "year")
    )
    is_cleanest = F.coalesce(diff_from_min <= TOLERANCE, F.lit(False))
    return (
        readings.groupBy(*keys)
        .agg(*metric_stats(["mean"]))
        .withColumn("cleanest", is_cleanest)
    )


def compare_countries(readings: DataFrame, first: str, second: str) -> DataFrame:
    """Compare two countries' monthly carbon intensity over overlapping hours. Country names prefix their columns."""
    country = F.col("country")
    first_carbon = F.col("one")
    second_carbon = F.col("other")
    hourly = (
        readings.filter(country.isin(first, second) & F.col(CARBON).isNotNull())
        .groupBy(TIME)
        .agg(
            _mean_carbon_where(country == first).alias("one"),
            _mean_carbon_where(country == second).alias("other"),
        )
    )
    has_both = first_carbon.isNotNull() & second_carbon.isNotNull()
    return hourly.groupBy(month_label(TIME).alias("date")).agg(
        F.count_if(has_both).alias("shared_hours"),
        F.count_if(second_carbon.isNull()).alias(f"{first.lower()}_only"),
        F.count_if(first_carbon.isNull()).alias(f"{second.lower()}_only"),
        F.avg(F.when(has_both, first_carbon)).alias(f"{first.lower()}_mean"),
        F.avg(F.when(has_both, second_carbon)).alias(f"{second.lower()}_mean"),
        F.max(F.abs(first_carbon - second_carbon)).alias("max_gap"),
    )


def compare_national_to_zones(readings: DataFrame) -> DataFrame:
    """Compare the national series with the unweighted mean of subnational zones, per country code and month."""
    hourly = (
        readings.groupBy(zone_country_code().alias("code"), TIME)
        .agg(
            _mean_carbon_where(is_national()).alias("national"),
            _mean_carbon_where(~is_national()).alias("zonal"),
        )
        .dropna(subset=["national", "zonal"])
    )
    abs_diff = F.abs(F.col("national") - F.col("zonal"))
    return hourly.groupBy("code", month_label(TIME).alias("date")).agg(
        F.count("*").alias("hours"),
        F.avg("national").alias("national_mean"),
        F.avg("zonal").alias("zonal_mean"),
        F.avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily profile of both metrics and flag the lowest-carbon hours.

    Returns one row per country, year and UTC hour of day.
    """
    return average_daily_profile(read_table(spark, data_dir, "readings"))


def compare_two_countries(
    spark: SparkSession, data_dir: str, first: str = "Italy", second: str = "Sweden"
) -> DataFrame:
    """Compare two countries like for like, using only the hours for which both have data.

    Returns one row per month in which either has a carbon intensity value.
    """
    return compare_countries(read_table(spark, data_dir, "readings"), first, second)


def national_vs_zonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the mean of a country's subnational zones matches its national series.

    Returns one row per country ``code`` and month, using only the hours that have both values.
    """
    return compare_national_to_zones(read_table(spark, data_dir, "readings"))

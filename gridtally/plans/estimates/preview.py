"""A small, reproducible stratified sample of the readings that keeps small countries represented."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.joins import LookupTable
from gridtally.operators.sampling import stratified_sample, with_row_locators
from gridtally.schema import CARBON, READING_COLUMNS, TIME
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder

DOWNSAMPLE_FACTOR = 100
MIN_SAMPLE_ROWS = 100

_GROUP_KEYS = ["country", "year"]


def preview_means(
    readings: DataFrame,
    sample_path: str,
    seed: int = 0,
    downsample_factor: int = DOWNSAMPLE_FACTOR,
    min_rows: int = MIN_SAMPLE_ROWS,
) -> DataFrame:
    """Save a sample of carbon readings by country and year; return its means with the population and sample sizes."""
    population = (
        with_row_locators(readings)
        .filter(F.col(CARBON).isNotNull())
        .withColumn("year", F.year(TIME))
    )
    count = F.count("*")
    sample_size = F.least(
        F.greatest(F.ceil(count / downsample_factor), F.lit(min_rows)), count
    )
    quotas = LookupTable(
        population.groupBy(*_GROUP_KEYS).agg(
            count.alias("value_count"), sample_size.alias("sample_size")
        ),
        _GROUP_KEYS,
    )
    sample = save_table(
        stratified_sample(population, quotas, seed).select(*READING_COLUMNS),
        sample_path,
    )
    means = sample.groupBy("country", F.year(TIME).alias("year")).agg(
        F.avg(CARBON).alias("carbon_mean")
    )
    return quotas.attach(means).select(
        *_GROUP_KEYS, "value_count", "sample_size", "carbon_mean"
    )


def sampled_yearly_means(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Estimate yearly carbon means from a stratified sample small enough for local analysis.

    Overwrites ``sampled_readings.parquet`` with 1% of the readings per country and year, and at least 100 where
    available. Returns one row per country and year.
    """
    sample_path = f"{resolve_output_folder(spark, output)}/sampled_readings.parquet"
    return preview_means(read_table(spark, data_dir, "readings"), sample_path, seed)

"""The monthly report: one country's monthly means, and its highest and lowest months per metric.

A single aggregation reduces any input to one row per calendar month, so the rankings are cheap sorts.
Means are compared at six decimal places, with ties broken by earliest month and nulls sorted last.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import TIE_DECIMALS, round_for_ranking
from gridtally.functions.periods import month_label, month_start
from gridtally.operators.aggregates import report_means
from gridtally.operators.joins import union_with_source
from gridtally.operators.ordering import position_over
from gridtally.plans.reports.yearly import READINGS_VIEW
from gridtally.schema import MONTHLY_NAME, TIME
from gridtally.session import run_concurrently
from gridtally.sources.results import to_sorted_single_partition, save_csv
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint, resolve_output_folder

# Output names for the two mean columns in saved and published results.
MONTHLY_HEADERS = {"carbon_intensity": "carbon-intensity", "cfe": "cfe"}

DEFAULT_COUNTRY = "Italy"
DEFAULT_MONTHS = 5

MEANS_VIEW = "base"

MEANS_VIEW_STATEMENT = f"""
    CREATE OR REPLACE TEMPORARY VIEW {MEANS_VIEW} AS
    WITH months AS (
        SELECT trunc(date(datetime_utc), 'month') AS first_day,
               avg(co2_intensity_direct) AS carbon_intensity,
               avg(carbon_free_energy_percent) AS cfe
        FROM {READINGS_VIEW}
        GROUP BY first_day
    )
    SELECT date_format(first_day, 'yyyy_MM') AS date, carbon_intensity, cfe FROM months
"""


@dataclass(frozen=True)
class MonthOrder:
    """Sort order for months: by one of the two means, or chronological."""

    mean: str | None = None
    descending: bool = False

    def key(self) -> Column:
        """Return an ascending numeric sort key, which is null if the month's mean is null."""
        if self.mean is None:
            return F.lit(0.0)
        return (
            -round_for_ranking(self.mean)
            if self.descending
            else round_for_ranking(self.mean)
        )

    def columns(self) -> list[Column]:
        """Return the sort columns for this order."""
        return [self.key().asc_nulls_last(), F.col("date")]

    def in_sql(self) -> str:
        """Return the ``ORDER BY`` clause for this order."""
        if self.mean is None:
            return "ORDER BY date"
        return f"ORDER BY round({self.mean}, {TIE_DECIMALS}) {'DESC' if self.descending else 'ASC'} NULLS LAST, date"


SERIES_TABLE = "by_date"
EXTREME_TABLES = {
    "by_carbon_intensity_top": MonthOrder("carbon_intensity", descending=True),
    "by_carbon_intensity_bottom": MonthOrder("carbon_intensity"),
    "by_cfe_top": MonthOrder("cfe", descending=True),
    "by_cfe_bottom": MonthOrder("cfe"),
}
RANKING_TABLES = {
    "by_carbon_intensity": MonthOrder("carbon_intensity", descending=True),
    "by_cfe": MonthOrder("cfe", descending=True),
}
TABLE_ORDERS = {SERIES_TABLE: MonthOrder(), **EXTREME_TABLES, **RANKING_TABLES}


def filter_by_country(readings: DataFrame, country: str | None) -> DataFrame:
    """Return the readings that match ``country`` exactly, or all readings if it is ``None``."""
    return readings if country is None else readings.filter(F.col("country") == country)


def monthly_means(readings: DataFrame) -> DataFrame:
    """Compute each metric's unweighted monthly mean over the readings of all zones, with ``date`` as ``yyyy_MM``."""
    means = readings.groupBy(month_start(TIME).alias("month")).agg(*report_means())
    return means.select(month_label("month").alias("date"), *MONTHLY_HEADERS)


def _materialise_means(means: DataFrame) -> DataFrame:
    """Checkpoint the means (only twelve rows per year) and coalesce to one partition so sorting needs no shuffle."""
    return checkpoint(means).coalesce(1)


def monthly_tables(
    readings: DataFrame, months: int = DEFAULT_MONTHS, cache: bool = True
) -> dict[str, DataFrame]:
    """Build the report's five sorted tables, keyed by name. With ``cache``, the readings are scanned only once."""
    means = (
        _materialise_means(monthly_means(readings))
        if cache
        else monthly_means(readings)
    )
    extremes = {
        name: means.orderBy(*order.columns()).limit(months)
        for name, order in EXTREME_TABLES.items()
    }
    return {SERIES_TABLE: means.orderBy("date"), **extremes}


def monthly_tables_in_sql(
    readings: DataFrame, months: int = DEFAULT_MONTHS, cache: bool = True
) -> dict[str, DataFrame]:
    """Build ``monthly_tables`` with Spark SQL. The ``carbon_data`` and ``base`` temp views remain available."""
    spark = readings.sparkSession
    readings.createOrReplaceTempView(READINGS_VIEW)
    spark.sql(MEANS_VIEW_STATEMENT)
    if cache:
        _materialise_means(spark.table(MEANS_VIEW)).createOrReplaceTempView(MEANS_VIEW)
    clauses = {
        name: f"{order.in_sql()} LIMIT {months:d}"
        for name, order in EXTREME_TABLES.items()
    }
    return {
        name: spark.sql(
            f"SELECT date, carbon_intensity, cfe FROM {MEANS_VIEW} {clause}"
        )
        for name, clause in {SERIES_TABLE: MonthOrder().in_sql(), **clauses}.items()
    }


def save_monthly(
    tables: Mapping[str, DataFrame], folder: str, single_file: bool = False
) -> None:
    """Save each sorted table as CSV with a header, in a subfolder named after the table."""

    def save(name: str, table: DataFrame) -> None:
        output_table = (
            to_sorted_single_partition(table, TABLE_ORDERS[name].columns())
            if single_file
            else table
        )
        save_csv(output_table, f"{folder}/{name}", MONTHLY_HEADERS)

    run_concurrently(
        next(iter(tables.values())).sparkSession,
        [partial(save, *item) for item in tables.items()],
    )


def union_with_positions(
    tables: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union the tables, adding each row's source table name and its ``position`` in that table."""
    keyed_tables = {
        name: table.withColumn("key", TABLE_ORDERS[name].key())
        for name, table in tables.items()
    }
    table_window = Window.partitionBy(source_column).orderBy(
        F.asc_nulls_last("key"), "date"
    )
    position = position_over(table_window).alias("position")
    return union_with_source(keyed_tables, source_column).select(
        source_column, position, "date", *MONTHLY_HEADERS
    )


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = DEFAULT_COUNTRY,
    months: int = DEFAULT_MONTHS,
    single_file: bool = False,
) -> DataFrame:
    """Build the monthly report: one country's monthly series and its top and bottom months for each metric.

    Overwrites five CSV tables in ``query_2``: the series, and the top and bottom ``months`` by each mean.
    Returns their union, with each row's ``report`` and ``position``.
    """
    tables = monthly_tables(
        filter_by_country(read_table(spark, data_dir, "readings"), country), months
    )
    save_monthly(
        tables, f"{resolve_output_folder(spark, output)}/{MONTHLY_NAME}", single_file
    )
    return union_with_positions(tables, "report")


def monthly_report_sql(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Build the monthly report with Spark SQL, keeping the ``carbon_data`` and ``base`` temp views for later queries.

    Returns the same rows as ``monthly_report`` without saving them.
    """
    readings = filter_by_country(read_table(spark, data_dir, "readings"), country)
    return union_with_positions(monthly_tables_in_sql(readings, months), "report")


def monthly_rankings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = DEFAULT_COUNTRY,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Rank all of a country's months by each metric, rather than only the top and bottom months.

    Overwrites two CSV tables in ``query_2``, sorted in descending order. Returns their union, where ``in_head`` and
    ``in_tail`` flag the first and last ``months`` rows of each ranking.
    """
    means = _materialise_means(
        monthly_means(
            filter_by_country(read_table(spark, data_dir, "readings"), country)
        )
    )
    tables = {
        name: means.orderBy(*order.columns()) for name, order in RANKING_TABLES.items()
    }
    save_monthly(tables, f"{resolve_output_folder(spark, output)}/{MONTHLY_NAME}")
    position = F.col("position")
    total_months = F.count("*").over(Window.partitionBy("ranking"))
    flags = {"in_head": position < months, "in_tail": position >= total_months - months}
    return union_with_positions(dict.fromkeys(tables, means), "ranking").withColumns(
        flags
    )

"""Convert carbon statistics to time-series points for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import day_of, day_start, period_start
from gridtally.functions.text import empty_as_null
from gridtally.operators.aggregates import metric_stats
from gridtally.operators.line_protocol import encode_points, split_lines
from gridtally.operators.points import to_points
from gridtally.plans.reports.monthly import (
    DEFAULT_COUNTRY,
    MONTHLY_HEADERS,
    monthly_means,
    filter_by_country,
)
from gridtally.plans.reports.yearly import YEARLY_HEADERS, yearly_stats
from gridtally.schema import DAILY_NAME, MONTHLY_NAME, TIME, YEARLY_NAME
from gridtally.sources.point_store import PointStore
from gridtally.sources.results import save_lines
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def yearly_points(stats: DataFrame) -> DataFrame:
    """Convert the yearly report to points timestamped at the start of each year and tagged by country."""
    return to_points(
        stats,
        YEARLY_NAME,
        period_start("date"),
        YEARLY_HEADERS,
        tag_country=F.col("country"),
    )


def monthly_points(means: DataFrame) -> DataFrame:
    """Convert monthly means to untagged points timestamped at the start of each month."""
    return to_points(means, MONTHLY_NAME, period_start("date"), MONTHLY_HEADERS)


def daily_points(readings: DataFrame) -> DataFrame:
    """Compute the yearly report's six statistics per zone and day, as points tagged by zone."""
    stats = readings.groupBy("zone_id", day_of(TIME).alias("day")).agg(*metric_stats())
    return to_points(
        stats, DAILY_NAME, day_start("day"), YEARLY_HEADERS, tag_zone=F.col("zone_id")
    )


def _readings_to_yearly_points(readings: DataFrame) -> DataFrame:
    # Tag values can't be empty, so empty and null countries must be grouped together.
    return yearly_points(
        yearly_stats(readings.withColumn("country", empty_as_null("country")))
    )


def _publish(points: DataFrame, measurement: str, output: str | None) -> DataFrame:
    spark = points.sparkSession
    store = PointStore.under(spark, resolve_output_folder(spark, output))
    store.replace_measurement(measurement, points)
    return store.read(measurement).select(*points.columns)


def publish_yearly_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the yearly report for dashboards as one point per country and year.

    Overwrites the ``query_1`` measurement in the point store and returns its stored fields.
    """
    return _publish(
        _readings_to_yearly_points(read_table(spark, data_dir, "readings")),
        YEARLY_NAME,
        output,
    )


def publish_monthly_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Publish a country's monthly means for dashboards as one point per month.

    Overwrites the ``query_2`` measurement in the point store and returns its stored fields.
    """
    means = monthly_means(
        filter_by_country(read_table(spark, data_dir, "readings"), country)
    )
    return _publish(monthly_points(means), MONTHLY_NAME, output)


def publish_daily_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one point per zone and day so that dashboards don't have to scan hourly rows.

    Overwrites the ``daily`` measurement in the point store and returns its stored fields.
    """
    return _publish(
        daily_points(read_table(spark, data_dir, "readings")), DAILY_NAME, output
    )


def results_line_protocol(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Export the yearly and monthly reports as line-protocol files for an external time-series database.

    Overwrites ``result_lines``. Returns the file contents, one row per line and field.
    """
    readings = read_table(spark, data_dir, "readings")
    monthly_report_points = monthly_points(
        monthly_means(filter_by_country(readings, country))
    )
    points = _readings_to_yearly_points(readings).unionByName(
        monthly_report_points, allowMissingColumns=True
    )
    saved_lines = save_lines(
        encode_points(points), f"{resolve_output_folder(spark, output)}/result_lines"
    )
    epoch_ns = F.col("nanoseconds").cast("long").alias("epoch_ns")
    return split_lines(saved_lines).select(
        "series", epoch_ns, "field_name", "field_value"
    )

"""Detect and fill gaps in each zone's hourly time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.periods import (
    day_of,
    epoch_hour,
    from_epoch_hour,
    hours_interval,
    month_label,
    month_start,
)
from gridtally.operators.aggregates import row_count
from gridtally.operators.series import (
    HOURS_PER_DAY,
    series_window,
    daily_profiles,
    with_lookback,
)
from gridtally.schema import CARBON, CFE, TIME
from gridtally.sources.tables import read_table

MAX_FILLED_GAP_HOURS = 6

# One bit per hour in a 64-bit integer, excluding the sign bit.
_HOURS_PER_MASK = 63


def _bitmask_agg(bit_index: Column) -> Column:
    """Aggregate ``bit_index`` values into a bitmask, an exact set that is partially aggregated before the shuffle."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    )


def coverage_by_month(readings: DataFrame) -> DataFrame:
    """Count rows, distinct hours and missing values per zone and month, from each zone's first month to its last."""
    daily_counts = readings.groupBy("zone_id", day_of(TIME).alias("day")).agg(
        row_count(),
        F.bit_count(_bitmask_agg(F.hour(TIME))).alias("hours"),
        F.count_if(F.isnull(CARBON)).alias("carbon_nulls"),
        F.count_if(F.isnull(CFE)).alias("cfe_nulls"),
    )
    count_columns = ["row_count", "hours", "carbon_nulls", "cfe_nulls"]
    monthly_counts = daily_counts.groupBy(
        "zone_id", month_start("day").alias("reported")
    ).agg(*(F.sum(name).alias(name) for name in count_columns))

    # Explode each reported month to add zero-count rows for any empty months before the zone's next reported one.
    next_reported = F.lead("reported").over(
        Window.partitionBy("zone_id").orderBy("reported")
    )
    month_ranges = monthly_counts.withColumn(
        "through", F.coalesce(F.add_months(next_reported, -1), "reported")
    )
    month_offset = F.explode(
        F.sequence(F.lit(0), F.months_between("through", "reported").cast("int"))
    )
    month = F.add_months("reported", F.col("later"))
    return (
        month_ranges.withColumn("later", month_offset)
        .withColumns(
            {
                name: F.when(F.col("later") == 0, F.col(name)).otherwise(0)
                for name in count_columns
            }
        )
        .select(
            "zone_id",
            month_label(month).alias("date"),
            "row_count",
            "hours",
            (HOURS_PER_DAY * F.dayofmonth(F.last_day(month)) - F.col("hours")).alias(
                "missing_hours"
            ),
            "carbon_nulls",
            "cfe_nulls",
        )
    )


def find_carbon_gaps(readings: DataFrame) -> DataFrame:
    """Find each zone's ranges of consecutive hours with no carbon intensity, excluding leading and trailing gaps.

    Hours with data are shuffled as bitmasks (140 rows per zone and year), which keeps each zone's window
    partition small. Only masks that contain or follow a gap are unpacked.
    """
    hour = epoch_hour(TIME)
    mask = F.col("mask")
    mask_start = F.col("origin")
    offset = F.pmod(hour, _HOURS_PER_MASK)
    masks = (
        readings.filter(F.col(CARBON).isNotNull())
        .groupBy("zone_id", (hour - offset).alias("origin"))
        .agg(_bitmask_agg(offset).alias("mask"), F.max(hour).alias("last"))
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("zone_id").orderBy("origin")),
        )
        .filter(
            (F.bit_count(mask) < _HOURS_PER_MASK) | (F.col("before") < mask_start - 1)
        )
    )
    present_hours = F.filter(
        F.sequence(mask_start, "last"), lambda h: F.getbit(mask, h - mask_start) == 1
    )
    candidate_gaps = F.zip_with(
        F.array_prepend("present", F.col("before")),
        "present",
        lambda prev_hour, next_hour: F.struct(
            (prev_hour + 1).alias("first"), (next_hour - 1).alias("last")
        ),
    )
    gaps = F.inline(F.filter(candidate_gaps, lambda gap: gap["first"] <= gap["last"]))
    return (
        masks.withColumn("present", present_hours)
        .select("zone_id", gaps)
        .select(
            "zone_id",
            from_epoch_hour("first").alias("gap_start"),
            from_epoch_hour("last").alias("gap_end"),
            (F.col("last") - F.col("first") + 1).alias("hours"),
        )
    )


def interpolate_gaps(
    readings: DataFrame, longest_gap: int = MAX_FILLED_GAP_HOURS
) -> DataFrame:
    """Return each zone's hourly carbon values, with short gaps linearly interpolated and flagged as ``filled``."""
    deltas = {
        "distance": F.col("epoch_hour") - F.lag("epoch_hour").over(series_window()),
        "rise": F.col("carbon") - F.lag("carbon").over(series_window()),
    }
    hour_delta = F.col("distance")
    offset = F.col("back")
    hours_to_fill = F.when(hour_delta <= longest_gap + 1, hour_delta - 1).otherwise(0)
    carbon = F.col("carbon") - F.when(
        offset > 0, F.col("rise") * offset / hour_delta
    ).otherwise(0.0)
    return (
        with_lookback(daily_profiles(readings), longest_gap + 1, deltas)
        .withColumn("back", F.explode(F.sequence(hours_to_fill, F.lit(0))))
        .select(
            "zone_id",
            (F.col(TIME) - hours_interval(offset)).alias(TIME),
            carbon.alias("carbon"),
            (offset > 0).alias("filled"),
        )
    )


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data coverage of each zone's monthly mean.

    Returns one row per zone and month from its first month to its last, including empty months. A ``row_count``
    greater than ``hours`` indicates duplicates.
    """
    return coverage_by_month(read_table(spark, data_dir, "readings"))


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each zone's carbon intensity series.

    Returns one row per gap, with its first and last missing hour and its length in ``hours``.
    """
    return find_carbon_gaps(read_table(spark, data_dir, "readings"))


def fill_short_gaps(
    spark: SparkSession, data_dir: str, longest_gap: int = MAX_FILLED_GAP_HOURS
) -> DataFrame:
    """Fill short gaps by linear interpolation, for tools that need a continuous series.

    Returns one row per zone and hour, reported or ``filled``. Gaps longer than ``longest_gap`` hours are not filled.
    """
    return interpolate_gaps(read_table(spark, data_dir, "readings"), longest_gap)

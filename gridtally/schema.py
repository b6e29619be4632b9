"""Schemas and column names for the input tables and the point store. All timestamps are in UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gridtally.functions.periods import from_epoch_micros

TIME = "datetime_utc"
CARBON = "co2_intensity_direct"
LIFECYCLE = "co2_intensity_lifecycle"
CFE = "carbon_free_energy_percent"
RENEWABLE = "renewable_energy_percent"

# The two reported metrics, keyed by the short names used in result columns.
METRICS = {"carbon": CARBON, "cfe": CFE}
NUMERIC_COLUMNS = [CARBON, LIFECYCLE, CFE, RENEWABLE]
ZONE_HOUR = ["zone_id", TIME]

# Sort key for updates to the same zone-hour; the highest value is the latest update.
PUBLICATION_ORDER = ["published_at", "update_id"]

RUN_TAGS = [
    "tag_mode",
    "tag_api",
    "tag_format",
    "tag_cache",
    "tag_coalesce",
    "tag_custom",
]
RUN_POINT = ["point_time", "measurement", *RUN_TAGS]
DURATION_FIELDS = ["query_duration", "fs_duration", "influx_duration"]

# Settings that affect a report's compute time. Excludes tag_coalesce, which only affects the write.
RUN_CONFIGURATION = [
    "measurement",
    "tag_mode",
    "tag_api",
    "tag_format",
    "tag_cache",
    "tag_custom",
]

# Point store measurement names. The two reports also use these names in result folders.
YEARLY_NAME = "query_1"
MONTHLY_NAME = "query_2"
DAILY_NAME = "daily"
TIMING_MEASUREMENTS = {"yearly": "t_q1", "monthly": "t_q2"}
REPORT_MEASUREMENTS = (YEARLY_NAME, MONTHLY_NAME, DAILY_NAME)
MEASUREMENTS = (*REPORT_MEASUREMENTS, *TIMING_MEASUREMENTS.values())

STORE_TAGS = [*RUN_TAGS, "tag_country", "tag_zone"]


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS = _struct(
    datetime_utc=TimestampNTZType(),
    country=StringType(),
    zone_name=StringType(),
    zone_id=StringType(),
    co2_intensity_direct=DoubleType(),
    co2_intensity_lifecycle=DoubleType(),
    carbon_free_energy_percent=DoubleType(),
    renewable_energy_percent=DoubleType(),
    data_source=StringType(),
    data_estimated=BooleanType(),
    data_estimation_method=StringType(),
)
READING_COLUMNS = READINGS.fieldNames()

READING_UPDATES = StructType(
    [*_struct(update_id=LongType(), published_at=TimestampNTZType()), *READINGS]
)

EXPORT_LINES = _struct(
    file_name=StringType(),
    line_no=LongType(),
    fetched_at=TimestampNTZType(),
    line_text=StringType(),
)

RUN_POINTS = _struct(
    point_time=TimestampNTZType(),
    measurement=StringType(),
    **dict.fromkeys(RUN_TAGS, StringType()),
    field_name=StringType(),
    field_value=DoubleType(),
)

RUN_LOG = _struct(
    run_id=LongType(),
    finished_at=TimestampNTZType(),
    measurement=StringType(),
    tag_mode=StringType(),
    tag_api=StringType(),
    tag_format=StringType(),
    tag_cache=BooleanType(),
    tag_coalesce=BooleanType(),
    tag_custom=StringType(),
    **dict.fromkeys(DURATION_FIELDS, DoubleType()),
)

POINT_LINES = _struct(line_id=LongType(), line_text=StringType())

# One row per field of a point. Tags are top-level columns to allow predicate pushdown.
STORED_POINTS = _struct(
    point_time=TimestampNTZType(),
    measurement=StringType(),
    **dict.fromkeys(STORE_TAGS, StringType()),
    field_name=StringType(),
    field_value=DoubleType(),
    run_id=LongType(),
)

INPUT_TABLES = {
    "readings": READINGS,
    "reading_updates": READING_UPDATES,
    "export_lines": EXPORT_LINES,
    "run_points": RUN_POINTS,
    "run_log": RUN_LOG,
    "point_lines": POINT_LINES,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``, filling missing columns with null.

    Timezone-aware timestamps are converted to UTC explicitly, since a cast would use the session time zone.
    """
    if tz_aware_columns := [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]:
        df = df.withColumns(
            {
                name: from_epoch_micros(F.unix_micros(f"`{name}`"))
                for name in tz_aware_columns
            }
        )
    exprs = dict.fromkeys(schema.names, "NULL") | {
        name: f"`{name}`" for name in df.columns
    }
    casts = (
        f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return df.selectExpr(*casts)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as an empty relation."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)

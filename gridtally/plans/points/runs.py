"""Load run timings into the point store and export them as line protocol."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.numbers import DURATION_DECIMALS
from gridtally.functions.periods import floor_to_millis
from gridtally.functions.tags import boolean_to_tag
from gridtally.functions.text import empty_as_null
from gridtally.operators.joins import union_all
from gridtally.operators.line_protocol import (
    decode_points,
    encode_points,
    is_blank_or_comment,
    is_valid_line,
)
from gridtally.operators.points import to_points
from gridtally.schema import (
    DURATION_FIELDS,
    REPORT_MEASUREMENTS,
    RUN_POINT,
    RUN_POINTS,
    RUN_TAGS,
)
from gridtally.session import run_concurrently
from gridtally.sources.point_store import PointStore
from gridtally.sources.results import save_lines, save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder

_FLAG_TAGS = ("tag_cache", "tag_coalesce")


def normalise_records(records: DataFrame) -> DataFrame:
    """Normalise run records to the point format: tags as strings or null, durations rounded to milliseconds."""
    tags = {
        tag: boolean_to_tag(tag) if tag in _FLAG_TAGS else empty_as_null(tag)
        for tag in RUN_TAGS
    }
    durations = {name: F.round(name, DURATION_DECIMALS) for name in DURATION_FIELDS}
    return records.withColumns({**tags, **durations})


def run_record_points(records: DataFrame) -> DataFrame:
    """Unpivot run records to one row per record and non-null duration, keeping ``run_id``."""
    passthrough_columns = {name: F.col(name) for name in [*RUN_TAGS, "run_id"]}
    fields = {name: name for name in DURATION_FIELDS}
    point_time = floor_to_millis("finished_at")
    return to_points(
        normalise_records(records),
        F.col("measurement"),
        point_time,
        fields,
        **passthrough_columns,
    )


def get_latest_field_values(
    points: DataFrame, order_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest value for each point and field, taken from the row with the highest ``order_column``."""
    return points.groupBy(*RUN_POINT, "field_name").agg(
        F.max_by("field_value", order_column).alias("field_value"),
        F.max(order_column).alias(order_column),
        *extra_aggs,
    )


def append_records(store: PointStore, records: DataFrame) -> None:
    """Deduplicate the records and append points for those whose ``run_id`` is not in the store yet.

    Duplicates of a record share its measurement and timestamp, so the store lookup is limited to those keys.
    """
    stored_ids = (
        store.read_at(_get_point_keys(records))
        .select("run_id")
        .filter(F.col("run_id").isNotNull())
    )
    store.append(
        run_record_points(records.distinct().join(stored_ids, "run_id", "left_anti"))
    )


def merge_records(
    store: PointStore, records: DataFrame, initial: DataFrame | None = None
) -> None:
    """Upsert the records' fields into the store. The highest ``run_id`` wins, regardless of merge order."""
    stored = store.read_at(_get_point_keys(records)).withColumns(
        {"is_stored": F.lit(True), "stored_id": F.col("run_id")}
    )
    has_incoming_row = F.bool_or(F.isnull("is_stored"))
    is_up_to_date = (F.count("is_stored") == 1) & F.max("stored_id").eqNullSafe(
        F.max("run_id")
    )
    needs_upsert = (has_incoming_row & ~is_up_to_date).alias("changes")
    latest_values = get_latest_field_values(
        union_all([run_record_points(records), stored]), "run_id", needs_upsert
    )
    store.merge(latest_values.filter("changes"), initial)


def _get_point_keys(records: DataFrame) -> DataFrame:
    return records.select(
        "measurement", floor_to_millis("finished_at").alias("point_time")
    )


def load_lines(store: PointStore, lines: DataFrame, quarantine_path: str) -> list[str]:
    """Upsert line-protocol text into the store (highest ``line_id`` wins) and return the report measurements written.

    Blank lines and comments are skipped; other invalid lines are saved to the table at ``quarantine_path``.
    """
    measurement = F.col("measurement")
    observation = Observation()
    reports = F.collect_set(
        F.when(measurement.isin(*REPORT_MEASUREMENTS), measurement)
    ).alias("reports")
    run_concurrently(
        lines.sparkSession,
        [
            lambda: store.merge(
                get_latest_field_values(
                    decode_points(lines, RUN_TAGS), "line_id"
                ).observe(observation, reports)
            ),
            lambda: save_table(
                lines.filter(~is_blank_or_comment() & ~is_valid_line()), quarantine_path
            ),
        ],
    )
    return observation.get["reports"]


def store_run_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load pending run records into the point store, skipping duplicates.

    The load is append-only, so distinct records for the same point are all kept. Returns the stored fields that
    came from run records, with their ``run_id``.
    """
    store = PointStore.under(spark, resolve_output_folder(spark, output))
    append_records(store, read_table(spark, data_dir, "run_log"))
    return (
        store.read()
        .filter(F.col("run_id").isNotNull())
        .select("run_id", *RUN_POINTS.names)
    )


def merge_run_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending run records into the stored timings, keeping the latest value of each field.

    The point store is initialised from ``run_points``. Returns its fields after the merge, excluding published reports.
    """
    store = PointStore.under(spark, resolve_output_folder(spark, output))
    merge_records(
        store,
        read_table(spark, data_dir, "run_log"),
        initial=read_table(spark, data_dir, "run_points"),
    )
    return store.read_timings().select(*RUN_POINTS.names)


def runs_line_protocol(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Back up the timings as line-protocol files that ``load_line_protocol`` can restore.

    Overwrites ``run_lines``. Returns the written lines, one per point.
    """
    points = read_table(spark, data_dir, "run_points")
    rounded = points.withColumn(
        "field_value", F.round("field_value", DURATION_DECIMALS)
    )
    return save_lines(
        encode_points(rounded), f"{resolve_output_folder(spark, output)}/run_lines"
    )


def load_line_protocol(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load timings from line-protocol text into the point store.

    Later lines override earlier ones field by field, and malformed lines are quarantined in ``rejected_point_lines``.
    Returns the store's fields, excluding published reports that this load did not write to.
    """
    output_dir = resolve_output_folder(spark, output)
    store = PointStore.under(spark, output_dir)
    updated_reports = load_lines(
        store,
        read_table(spark, data_dir, "point_lines"),
        f"{output_dir}/rejected_point_lines",
    )
    return union_all([store.read_timings(), *map(store.read, updated_reports)]).select(
        *RUN_POINTS.names
    )

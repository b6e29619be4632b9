"""Time-series points in long format: one row per field, with measurement, timestamp and tag columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.periods import TimestampLike, in_range


def to_points(
    rows: DataFrame,
    measurement: Column | str,
    time: Column,
    fields: Mapping[str, str],
    **tags: Column,
) -> DataFrame:
    """Unpivot each row into a point, dropping null values. ``fields`` maps value columns to field names.

    ``measurement`` is a literal name or a column of names.
    """
    id_cols = {"measurement": F.lit(measurement), "point_time": time, **tags}
    wide = rows.select(
        *(column.alias(name) for name, column in id_cols.items()), *fields
    )
    value_cols = [F.col(column).alias(name) for column, name in fields.items()]
    return wide.unpivot(list(id_cols), value_cols, "field_name", "field_value").filter(
        F.col("field_value").isNotNull()
    )


def filter_points(
    points: DataFrame,
    *filters: Column,
    start: TimestampLike | None = None,
    stop: TimestampLike | None = None,
    field: str | None = None,
) -> DataFrame:
    """Return the points from ``start`` (inclusive) to ``stop`` (exclusive) that match every filter.

    If ``field`` is set, only that field of each point is kept. All predicates are pushed down to the scan.
    """
    condition = in_range("point_time", start, stop)
    if field is not None:
        condition &= F.col("field_name") == field
    for tag_filter in filters:
        condition &= tag_filter
    return points.filter(condition)

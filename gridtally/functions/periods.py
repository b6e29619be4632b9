"""Calendar periods and epoch arithmetic for UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` convert through the session
time zone, which shifts hours around DST transitions. These helpers avoid that by using only dates and intervals.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | date | str


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def as_utc(timestamp: TimestampLike) -> datetime:
    """Convert a datetime, date or ISO string to a naive UTC datetime. Input without an offset is assumed to be UTC."""
    parsed = datetime.fromisoformat(str(timestamp))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def in_range(
    timestamp: Column | str, start: TimestampLike | None, stop: TimestampLike | None
) -> Column:
    """Check that ``start <= timestamp < stop``. A bound of ``None`` leaves that side unbounded."""
    after_start = (
        F.lit(True)
        if start is None
        else _to_column(timestamp) >= timestamp_literal(start)
    )
    return (
        after_start
        if stop is None
        else after_start & (_to_column(timestamp) < timestamp_literal(stop))
    )


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day_of(timestamp), "month")


def year_start(timestamp: Column | str) -> Column:
    """Return the first day of the year as a date."""
    return F.trunc(day_of(timestamp), "year")


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight."""
    return _to_column(day).cast("timestamp_ntz")


def year_label(year: Column | str) -> Column:
    """Format a year number as ``yyyy``."""
    return F.lpad(_to_column(year).cast("string"), 4, "0")


def month_digits(timestamp: Column | str) -> Column:
    """Format the month of a timestamp or date as ``MM``."""
    return F.lpad(F.month(timestamp).cast("string"), 2, "0")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy_MM``."""
    return join_labels(year_label(F.year(timestamp)), month_digits(timestamp))


def join_labels(first: Column | str, second: Column | str) -> Column:
    """Concatenate two labels with an underscore. Returns null if either is null."""
    return F.concat(first, F.lit("_"), second)


def period_start(label: Column | str) -> Column:
    """Return the start timestamp of the period labelled ``yyyy`` or ``yyyy_MM``."""
    return day_start(F.translate(label, "_", "-").cast("date"))


def hours_interval(hours: Column | str | int) -> Column:
    """Convert a number of hours to an interval."""
    return F.expr("INTERVAL '1' HOUR") * _to_column(hours)


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert an hour-aligned timestamp to hours since the Unix epoch."""
    return (_to_column(timestamp) - _epoch()).cast("interval hour").cast("long")


def from_epoch_hour(hours: Column | str) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return _epoch() + hours_interval(hours)


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((_to_column(timestamp) - _epoch()).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * _to_column(micros)


def floor_to_millis(timestamp: Column | str) -> Column:
    """Round a timestamp down to millisecond precision."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - F.pmod(micros, 1000))

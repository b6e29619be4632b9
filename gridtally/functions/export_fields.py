"""Strict validation and parsing of CSV export lines.

Spark's CSV reader accepts unclosed quotes, parses ``NaN`` and ``1e3`` as numbers, and doesn't report
why a line is malformed. This module uses regular expressions instead, validating a whole line in one match.
The quantifiers are possessive, so fields of any length match in linear time.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.numbers import PLAIN_DECIMAL_PATTERN
from gridtally.functions.text import empty_as_null
from gridtally.schema import NUMERIC_COLUMNS, READING_COLUMNS, READINGS, TIME

TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
BOOLEAN_PATTERN = r"(?i:true|false)"

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_ANY_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'


def _optionally_quoted(pattern: str) -> str:
    return rf'(?:"{pattern}"|{pattern})'


_FIELD_RULES = {
    **dict.fromkeys(READING_COLUMNS, _ANY_FIELD_PATTERN),
    TIME: _optionally_quoted(TIMESTAMP_PATTERN),
    "zone_id": rf'(?!,|"",){_ANY_FIELD_PATTERN}',
    **dict.fromkeys(
        NUMERIC_COLUMNS, _optionally_quoted(f"(?:{PLAIN_DECIMAL_PATTERN})?")
    ),
    "data_estimated": _optionally_quoted(f"{BOOLEAN_PATTERN}?"),
}


def is_valid(line: Column, columns: Collection[str] = tuple(READING_COLUMNS)) -> Column:
    """Check that a line has exactly eleven fields and that those in ``columns`` are well formed."""
    field_patterns = (
        _FIELD_RULES[name] if name in columns else _ANY_FIELD_PATTERN
        for name in READING_COLUMNS
    )
    valid = line.rlike(rf"^{','.join(field_patterns)}\z")
    if TIME in columns:
        valid &= _is_parseable_timestamp(
            F.btrim(F.substring_index(line, ",", 1), F.lit('"'))
        )
    return valid


def is_valid_timestamp(text: Column) -> Column:
    """Check that ``text`` is a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return text.rlike(rf"^{TIMESTAMP_PATTERN}\z") & _is_parseable_timestamp(text)


def _is_parseable_timestamp(text: Column) -> Column:
    return text.try_cast("timestamp_ntz").isNotNull()


def rejection_reason(line: Column) -> Column:
    """Return the name of the first check a line fails, or null if it is valid."""
    return (
        F.when(line == "", "blank")
        .when(~is_valid(line, []), "field_count")
        .when(~is_valid(line, [TIME]), "time")
        .when(~is_valid(line, ["zone_id"]), "zone")
        .when(~is_valid(line, NUMERIC_COLUMNS), "number")
        .when(~is_valid(line, ["data_estimated"]), "flag")
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into its eleven unquoted fields."""
    # A line never contains a newline, so it is safe to use one as a temporary field delimiter.
    delimited = F.regexp_replace(
        F.concat(line, F.lit(",")),
        rf'(?:"({_QUOTED_CONTENT_PATTERN})"|({_UNQUOTED_FIELD_PATTERN})),',
        "$1$2\n",
    )
    unquoted = F.split(F.replace(delimited, F.lit('""'), F.lit('"')), "\n")
    return F.when(line.contains('"'), F.slice(unquoted, 1, len(READINGS))).otherwise(
        F.split(line, ",")
    )


def cast_fields(
    fields: Column, columns: Collection[str] = tuple(READING_COLUMNS)
) -> list[Column]:
    """Cast the fields of a valid line to the readings schema. Empty fields become null.

    The casts never raise, because Spark may push a downstream filter on them ahead of the validity check.
    """
    return [
        empty_as_null(F.get(fields, index)).try_cast(column.dataType).alias(column.name)
        for index, column in enumerate(READINGS)
        if column.name in columns
    ]

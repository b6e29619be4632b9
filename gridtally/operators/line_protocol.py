"""Encode and decode points as line protocol: ``measurement,tag=value field=number epoch_nanoseconds``.

A backslash escapes a following comma, space or equals sign. Any other backslash is literal.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import (
    PLAIN_DECIMAL_PATTERN,
    is_finite,
    format_plain_decimal,
)
from gridtally.functions.periods import epoch_micros, from_epoch_micros
from gridtally.functions.tags import TAG_PREFIX
from gridtally.functions.text import empty_as_null

# Lines never contain newlines, so these placeholders can safely mask escaped separators before a plain split.
_ESCAPE_PLACEHOLDERS = {",": "\nc", " ": "\ns", "=": "\ne"}

_TOKEN_PATTERN = r"[^, =]++"

# The negative lookaheads reject duplicate keys within the tag set or the field set.
_TAG_PATTERN = rf",(?<tag>{_TOKEN_PATTERN})={_TOKEN_PATTERN}(?!(?:,[^, ]++)*?,\k<tag>=)"
_FIELD_PATTERN = (
    rf"(?<field>{_TOKEN_PATTERN})={PLAIN_DECIMAL_PATTERN}(?!(?:,[^, ]++)*?,\k<field>=)"
)
_VALID_LINE_PATTERN = rf"^(?!#){_TOKEN_PATTERN}(?:{_TAG_PATTERN})*+ (?:{_FIELD_PATTERN}(?:,(?! )|(?= )))++ \d{{19}}\z"


def _replace_all(text: Column | str, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape_separators(text: Column | str, separators: str = ", =") -> Column:
    return _replace_all(text, {separator: "\\" + separator for separator in separators})


def _mask_escapes() -> Column:
    line = F.col("line_text")
    escapes = {
        "\\" + separator: placeholder
        for separator, placeholder in _ESCAPE_PLACEHOLDERS.items()
    }
    return F.when(line.contains("\\"), _replace_all(line, escapes)).otherwise(line)


def _unmask_escapes(text: Column | str, escape: str = "") -> Column:
    return _replace_all(
        text,
        {
            placeholder: escape + separator
            for separator, placeholder in _ESCAPE_PLACEHOLDERS.items()
        },
    )


def encode_points(points: DataFrame) -> DataFrame:
    """Encode each point as one ``line_text``, with tags sorted by key and fields sorted by name.

    Null and empty tags are omitted, as are values the protocol can't represent: null, NaN and
    infinity. Points with no remaining fields are dropped.
    """
    tags = sorted(name for name in points.columns if name.startswith(TAG_PREFIX))
    field_pair = F.concat(
        _escape_separators("field_name"),
        F.lit("="),
        format_plain_decimal(F.col("field_value")),
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("field_name", field_pair.alias("text")))
    )
    grouped_points = (
        points.filter(is_finite("field_value"))
        .groupBy("point_time", "measurement", *tags)
        .agg(F.array_join(sorted_fields["text"], ",").alias("fields"))
    )
    tag_pairs = [
        F.concat(
            F.lit(f"{tag.removeprefix(TAG_PREFIX)}="),
            _escape_separators(empty_as_null(tag)),
        )
        for tag in tags
    ]
    series_key = F.concat_ws(",", _escape_separators("measurement", ", "), *tag_pairs)
    nanoseconds = epoch_micros("point_time").cast("decimal(22,0)") * 1000
    return grouped_points.select(
        F.concat_ws(" ", series_key, "fields", nanoseconds).alias("line_text")
    )


def is_valid_line() -> Column:
    """Check whether ``line_text`` is a complete point with plain decimal fields and a 19-digit timestamp."""
    return _mask_escapes().rlike(_VALID_LINE_PATTERN)


def is_blank_or_comment() -> Column:
    """Check whether ``line_text`` is blank or a ``#`` comment."""
    return (F.trim("line_text") == "") | F.col("line_text").startswith("#")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split well-formed lines into one row per field, preserving other columns.

    Adds ``series`` (measurement and tags, still escaped), ``nanoseconds`` as a string, ``field_name`` and
    ``field_value``.
    """
    return _explode_fields(
        _parse_line_sections(lines).withColumn(
            "series", _unmask_escapes("series", escape="\\")
        )
    )


def decode_points(lines: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Decode valid lines into one row per field, preserving other columns.

    ``tags`` lists the tag columns to extract. Missing tags are null, and unlisted tags are ignored.
    """
    id_cols = {
        "point_time": from_epoch_micros(
            F.substring("nanoseconds", 1, 16).try_cast("long")
        ),
        "measurement": _unmask_escapes(F.substring_index("series", ",", 1)),
        **{tag: _extract_tag_value(tag.removeprefix(TAG_PREFIX)) for tag in tags},
    }
    points = _parse_line_sections(lines.filter(is_valid_line())).withColumns(id_cols)
    return _explode_fields(points.drop("series", "nanoseconds"))


def _parse_line_sections(lines: DataFrame) -> DataFrame:
    parts = {
        name: F.get("parts", index)
        for index, name in enumerate(["series", "fields", "nanoseconds"])
    }
    return (
        lines.withColumn("parts", F.split(_mask_escapes(), " "))
        .withColumns(parts)
        .drop("line_text", "parts")
    )


def _extract_tag_value(key: str) -> Column:
    prefix = f",{key}="
    value = F.substring_index(F.substring_index("series", prefix, -1), ",", 1)
    return F.when(F.col("series").contains(prefix), _unmask_escapes(value))


def _explode_fields(points: DataFrame) -> DataFrame:
    field_cols = {
        "field_name": _unmask_escapes(F.substring_index("field", "=", 1)),
        "field_value": F.substring_index("field", "=", -1).try_cast("double"),
    }
    return (
        points.withColumn("field", F.explode(F.split("fields", ",")))
        .withColumns(field_cols)
        .drop("fields", "field")
    )

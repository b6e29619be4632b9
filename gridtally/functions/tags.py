"""Helpers for time-series point tags. The tag ``api`` is stored in the column ``tag_api``; a missing tag is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PREFIX = "tag_"


def tag_is(tag: str, *values: str) -> Column:
    """Build a filter for points whose tag equals one of ``values``. Points without the tag are excluded."""
    return F.col(TAG_PREFIX + tag).isin(*values)


def tag_is_not(tag: str, value: str) -> Column:
    """Build a filter for points whose tag does not equal ``value``. Points without the tag are included."""
    return ~F.col(TAG_PREFIX + tag).eqNullSafe(value)


def boolean_to_tag(column: str) -> Column:
    """Convert a boolean to the tag value ``True`` or ``False``, preserving nulls."""
    return F.when(F.col(column), "True").when(~F.col(column), "False")

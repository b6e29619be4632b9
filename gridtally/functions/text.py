"""String conversion helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null. Other values, including whitespace-only strings, are unchanged."""
    return F.nullif(text, F.lit(""))

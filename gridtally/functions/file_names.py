"""File name encoding and decoding for Spark's file readers.

Spark skips names that start with ``_`` or ``.``, can't open names with a colon, and infers compression from the
extension. A plain text file with such a name is stored as ``%`` followed by the percent-encoded name.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPRESSION_SUFFIX_PATTERN = r"\.(?=(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$)"


def encode_file_name(name: str) -> str:
    """Encode a text file's name so Spark can read the file. Ordinary names are returned unchanged."""
    if re.search(rf"^(?:[_.%]|$)|[:/]|{_COMPRESSION_SUFFIX_PATTERN}", name):
        return "%" + re.sub(
            rf"[%:/]|{_COMPRESSION_SUFFIX_PATTERN}",
            lambda match: f"%{ord(match[0]):02X}",
            name,
        )
    return name


def source_file_name() -> Column:
    """Return each row's source file name in a file scan, reversing ``encode_file_name``."""
    uri_name = F.col("_metadata.file_name")
    stored_name = _percent_decode(uri_name)
    original_name = F.coalesce(
        F.when(
            stored_name.startswith("%"),
            _percent_decode(F.substr(stored_name, F.lit(2))),
        ),
        stored_name,
    )
    return F.when(uri_name.contains("%"), original_name).otherwise(uri_name)


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

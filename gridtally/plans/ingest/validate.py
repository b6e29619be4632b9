"""Validate export lines and quarantine malformed ones.

Valid and rejected lines come from two filters over the same input. Validating a line takes a single
regex match, so reading the text twice is cheaper than caching it.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.export_fields import (
    is_valid,
    rejection_reason,
    split_fields,
    cast_fields,
)
from gridtally.schema import READING_COLUMNS
from gridtally.session import run_concurrently
from gridtally.sources.exports import hourly_data_lines
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import resolve_output_folder


def parse_valid_readings(
    lines: DataFrame,
    passthrough_columns: Sequence[str] = (),
    columns: Collection[str] = tuple(READING_COLUMNS),
) -> DataFrame:
    """Parse valid lines into typed readings, preceded by ``passthrough_columns``.

    Only the fields in ``columns`` are validated and returned.
    """
    line = F.col("line_text")
    fields = lines.filter(is_valid(line, columns)).select(
        *passthrough_columns, split_fields(line).alias("fields")
    )
    return fields.select(*passthrough_columns, *cast_fields(F.col("fields"), columns))


def get_rejected_lines(
    lines: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_columns``, ``reason`` and ``line_text`` for lines that ``parse_valid_readings`` drops."""
    line = F.col("line_text")
    return lines.filter(~is_valid(line)).select(
        *passthrough_columns, rejection_reason(line).alias("reason"), line
    )


def validate_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the hourly export lines into valid readings and rejected lines quarantined for review.

    Writes ``accepted_readings.parquet`` and ``rejected_lines``, and returns the latter: one row per malformed
    line, with its file name, line number and the first ``reason`` that applies.
    """
    root = resolve_output_folder(spark, output)
    lines = hourly_data_lines(read_table(spark, data_dir, "export_lines"))
    _, quarantine = run_concurrently(
        spark,
        [
            lambda: save_table(
                parse_valid_readings(lines), f"{root}/accepted_readings.parquet"
            ),
            lambda: save_table(
                get_rejected_lines(lines, ["file_name", "line_no"]),
                f"{root}/rejected_lines",
            ),
        ],
    )
    return quarantine

"""Reproducible stratified random sampling with an exact sample size per group."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.joins import LookupTable
from gridtally.operators.ordering import with_group_positions
from gridtally.workspace import checkpoint_and_measure


def with_row_locators(rows: DataFrame) -> DataFrame:
    """Add a ``place`` locator that distinguishes duplicates by file position, falling back to partition position."""
    try:
        file_metadata = rows.metadataColumn("_metadata")
        return rows.withColumn(
            "place", F.xxhash64(file_metadata["file_name"], file_metadata["row_index"])
        )
    except AnalysisException:
        return rows.withColumn("place", F.monotonically_increasing_id())


def stratified_sample(
    rows: DataFrame, strata: LookupTable, seed: int, margin: float = 6.0
) -> DataFrame:
    """Sample ``sample_size`` of the ``value_count`` rows of each group in ``strata``, without replacement.

    Rows must be distinct; ``with_row_locators`` ensures this. Each row is hashed with ``seed`` into a pseudorandom
    score, and the lowest scores per group are selected. The scan is prefiltered by a cutoff that oversamples by
    ``margin`` standard deviations. If a group has too few rows, it retries with a wider margin, which never
    changes which rows belong in the sample.
    """
    expected_count = strata.table.agg(F.zeroifnull(F.sum("sample_size"))).first()[0]
    # xxhash64 skips nulls, so include null flags to distinguish rows that differ only in null position.
    row_hash = F.xxhash64(F.lit(seed), *rows.columns, *map(F.isnull, rows.columns))
    scored = strata.attach(rows).withColumn(
        "ticket", F.shiftrightunsigned(row_hash, 11) / float(2**53)
    )
    while True:
        cutoff = (
            F.col("sample_size") + margin * (F.sqrt("sample_size") + margin)
        ) / F.col("value_count")
        ranked = with_group_positions(
            scored.filter(F.col("ticket") <= cutoff), strata.keys, ["ticket"]
        )
        selected = ranked.filter(F.col("position") < F.col("sample_size")).select(
            *rows.columns
        )
        sample, measures = checkpoint_and_measure(selected, drawn=F.count("*"))
        if measures["drawn"] == expected_count:
            return sample
        if strata.table.filter(cutoff < 1).isEmpty():
            raise ValueError("A group has fewer rows than its sample size")
        margin = 2 * margin + 1

"""Skew-aware joins, and helpers for joining and unioning result tables."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from gridtally.workspace import checkpoint_and_measure

BROADCAST_BYTES = 64 * 1024 * 1024

# Approximate row count at which a key is hot. Hot keys are detected from a sample sized to hit each about
# 50 times. Sampling only affects how rows are routed, never the join result.
HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_HITS = 50

# Maximum number of hot keys to join separately. Each remaining key accounts for under 0.1% of the rows.
_MAX_HOT_KEYS = 1000

_BYTES_PER_VALUE = 16


class LookupTable:
    """A lookup table with one row per key, for null-safe joins to much larger tables.

    The table is checkpointed and measured in one pass; ``measures`` specifies additional aggregates.
    If it fits in ``BROADCAST_BYTES``, it is broadcast to avoid shuffling the large side. Otherwise only
    its rows for the large side's hot keys are broadcast, and the remaining keys use a sort-merge join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        self.table, self.measures = checkpoint_and_measure(
            table,
            row_count=F.count("*"),
            key_bytes=estimate_total_bytes(table.schema[key] for key in keys),
            row_bytes=estimate_total_bytes(table.schema),
            **measures,
        )
        self.row_count = self.measures["row_count"]

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the table's non-key columns to ``rows`` using an ``inner`` or ``left`` join."""
        return self._join(
            self._sides(rows, self.table, self.measures["row_bytes"]), how
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table (a left semi join)."""
        return self.split(rows)[0]

    def split(
        self, rows: DataFrame, ruled_out: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into matched and unmatched rows by join key.

        ``ruled_out`` is a predicate for rows known not to match, which lets them skip the shuffle.
        """
        join_pairs = self._sides(
            rows, self.table.select(*self.keys), self.measures["key_bytes"], ruled_out
        )
        return self._join(join_pairs, "left_semi"), self._join(join_pairs, "left_anti")

    def _sides(
        self,
        rows: DataFrame,
        table: DataFrame,
        size: int,
        ruled_out: Column | None = None,
    ) -> list[tuple[DataFrame, DataFrame]]:
        """Split ``rows`` into disjoint subsets, each paired with the subset of ``table`` it can match."""
        if size <= BROADCAST_BYTES:
            return [(rows, F.broadcast(table))]
        key_hash = F.xxhash64(*self.keys)
        hot_keys = _find_hot_keys(rows, key_hash)
        if not hot_keys and ruled_out is None:
            return [(rows, table.hint("merge"))]
        is_hot = key_hash.isin(hot_keys)
        skip_shuffle = is_hot if ruled_out is None else is_hot | ruled_out
        return [
            (rows.filter(skip_shuffle), F.broadcast(table.filter(is_hot))),
            (rows.filter(~skip_shuffle), table.hint("merge")),
        ]

    def _join(
        self, join_pairs: Iterable[tuple[DataFrame, DataFrame]], how: str
    ) -> DataFrame:
        aliases = {key: f"lookup_{key}" for key in self.keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
        joined = (
            rows.join(table.withColumnsRenamed(aliases), conditions, how)
            for rows, table in join_pairs
        )
        return union_all(joined).drop(*aliases.values())


def _estimate_row_frequencies(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` and return each distinct sampled row with its estimated total count as ``copies``."""
    fraction = min(_HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, 1.0)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(*rows.columns)
        .agg((F.count("*") / fraction).alias("copies"))
    )


def _find_hot_keys(rows: DataFrame, value: Column) -> list:
    frequent = _estimate_row_frequencies(rows.select(value.alias("value"))).filter(
        F.col("copies") >= HOT_KEY_ROWS
    )
    return [row.value for row in frequent.orderBy(F.desc("copies")).take(_MAX_HOT_KEYS)]


def estimate_total_bytes(fields: Iterable[StructField]) -> Column:
    """Return an aggregate expression that estimates the columns' uncompressed in-memory size in bytes."""
    size_exprs = []
    for field in fields:
        match field.dataType:
            case StringType() | BinaryType():
                payload_bytes = f"zeroifnull(octet_length(`{field.name}`))"
            case ArrayType(elementType=NumericType()):
                payload_bytes = (
                    f"zeroifnull(array_size(`{field.name}`)) * {_BYTES_PER_VALUE}L"
                )
            case AtomicType():
                payload_bytes = "0"
            case _:
                raise TypeError(f"Can't measure the nested column {field.name}")
        size_exprs.append(f"{_BYTES_PER_VALUE}L + {payload_bytes}")
    return F.expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Inner-join with salting to handle hot keys on either or both sides. Each side is read twice.

    On each side, a hot key's distinct rows are hashed into salt blocks, and each pair of blocks gets its own
    join key. Pass ``row_count``, the total for both sides, if known, so that small joins skip skew detection.
    """
    if row_count is not None and row_count <= HOT_KEY_ROWS:
        return left.join(right, list(keys))
    sides = {"left": left, "right": right}
    key_counts = _estimate_row_frequencies(
        union_with_source(
            {side: rows.select(*keys) for side, rows in sides.items()}, "side"
        )
    )
    required_blocks = F.ceil(F.col("copies") / HOT_KEY_ROWS)
    block_aggs = (
        F.max(F.when(F.col("side") == side, required_blocks)).alias(f"{side}_blocks")
        for side in sides
    )
    block_counts = key_counts.groupBy(*keys).agg(*block_aggs)
    hot_keys = LookupTable(
        block_counts.filter(F.greatest("left_blocks", "right_blocks") > 1), keys
    )

    def add_salt(side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.greatest(f"{name}_blocks", F.lit(1)) for name in (side, other_side)
        )
        return hot_keys.attach(sides[side], "left").select(
            *sides[side].columns,
            F.pmod(F.xxhash64(*sides[side].columns), num_blocks).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )

    salt_cols = ["left_block", "right_block"]
    return (
        add_salt("left", "right")
        .join(add_salt("right", "left"), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def join_with_suffixes(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Inner-join named tables that have one row per key. Null keys never match.

    Non-key columns that appear in multiple tables are suffixed with the table name, as in ``mean_t1``.
    """
    column_counts = Counter(
        column
        for table in tables.values()
        for column in table.columns
        if column not in keys
    )
    suffixed = [
        table.withColumnsRenamed(
            {
                column: f"{column}_{name}"
                for column in table.columns
                if column_counts[column] > 1
            }
        )
        for name, table in tables.items()
    ]
    return reduce(lambda left, right: left.join(right, list(keys)), suffixed)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply ``union_all`` to named tables, prepending a column with each row's source table name."""
    return union_all(
        table.select(F.lit(name).alias(source_col), "*")
        for name, table in tables.items()
    )

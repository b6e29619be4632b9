"""Pairwise Pearson correlations within each family of series, computed as a tiled matrix product.

The input has one row per series: ``family``, ``member``, and the arrays ``steps`` and ``values``. A self-join
on steps would shuffle one row per pair and step. Instead, each family is partitioned into blocks of
bounded size, and each pair of blocks forms a tile that one task computes by matrix multiplication.
Larger families simply have more tiles, and pairs are only materialised as rows in the output.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import TIE_DECIMALS, TOLERANCE
from gridtally.operators.joins import LookupTable

MEMBERS_PER_BLOCK = 256

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _TileCorrelations(NamedTuple):
    """Pairwise results for a tile. ``lesser`` and ``greater`` index ``members``, which is in code point order."""

    members: pa.ChunkedArray
    lesser: np.ndarray
    greater: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray


def pairwise_correlations(
    series: DataFrame, min_overlap: int, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Correlate each pair in a family over their shared steps, if they share at least ``min_overlap``.

    The correlation is null if either member is constant over those steps.
    """
    schema = "lesser string, greater string, shared bigint, correlation double"
    return _apply_per_tile(series, min_overlap, block_size, _pairs_to_table, schema)


def build_correlation_edges(
    series: DataFrame,
    min_overlap: int,
    least_correlation: float,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return spanning edges (``node``, ``neighbour``) for pairs with a correlation of at least ``least_correlation``.

    Connected components are preserved, but a tile emits at most one edge per member, however many pairs qualify.
    """
    build_edges = partial(_build_spanning_edges, least_correlation)
    return _apply_per_tile(
        series, min_overlap, block_size, build_edges, "node string, neighbour string"
    )


def _apply_per_tile(
    series: DataFrame,
    min_overlap: int,
    block_size: int,
    emit: Callable[[_TileCorrelations], pa.Table],
    schema: str,
) -> DataFrame:
    family_sizes = (
        series.groupBy("family")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    block_count = F.ceil(F.col("members") / block_size)
    tiled_series = (
        LookupTable(family_sizes, ["family"])
        .attach(series)
        .withColumn("block", F.pmod(F.xxhash64("member"), block_count))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumns(
            {
                "tile_row": F.least("block", "partner"),
                "tile_column": F.greatest("block", "partner"),
            }
        )
    )
    tiles = tiled_series.groupBy("family", "tile_row", "tile_column")
    return tiles.applyInArrow(
        lambda tile: emit(_correlate_tile(tile, min_overlap)), schema
    )


def _correlate_tile(tile: pa.Table, min_overlap: int) -> _TileCorrelations:
    tile = tile.sort_by("member").combine_chunks()
    steps, step_index = np.unique(
        pc.list_flatten(tile["steps"]).to_numpy(), return_inverse=True
    )
    values = np.full((len(tile), len(steps)), np.nan)
    values[pc.list_parent_indices(tile["steps"]).to_numpy(), step_index] = (
        pc.list_flatten(tile["values"]).to_numpy()
    )
    observed = 1.0 - np.isnan(values)
    means = np.nansum(values, axis=1) / np.maximum(observed.sum(axis=1), 1)
    centred = np.nan_to_num(values - means[:, None])

    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("tile_row", "tile_column")
    )
    overlap = observed[left] @ observed[right].T
    pair_mask = overlap >= max(min_overlap, 1)
    if np.array_equal(left, right):
        pair_mask = np.triu(pair_mask, 1)
    rows, columns = np.nonzero(pair_mask)
    first = left[rows]
    second = right[columns]
    count = overlap[pair_mask]

    def pairwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x[left] @ y[right].T)[pair_mask]

    sums = np.array([pairwise_dot(centred, observed), pairwise_dot(observed, centred)])
    sum_squares = np.array(
        [pairwise_dot(centred**2, observed), pairwise_dot(observed, centred**2)]
    )
    variation = sum_squares - sums**2 / count
    is_unstable = (
        variation <= _CANCELLATION_THRESHOLD * sum_squares + count * TOLERANCE**2
    ).any(axis=0)
    covariation = pairwise_dot(centred, centred) - sums.prod(axis=0) / count
    correlation = covariation / np.sqrt(
        np.where(is_unstable, 1.0, variation.prod(axis=0))
    )
    for member in np.unique(first[is_unstable]):
        pairs = np.flatnonzero(is_unstable & (first == member))
        correlation[pairs] = _stable_correlations(values[member], values[second[pairs]])
    return _TileCorrelations(
        tile["member"],
        np.minimum(first, second),
        np.maximum(first, second),
        count,
        np.clip(correlation, -1, 1),
    )


def _stable_correlations(reference: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute correlations by centring each pair on its shared steps; NaN if either series is constant there."""
    is_missing = np.isnan(reference) | np.isnan(others)
    paired = np.array(
        [np.where(is_missing, np.nan, reference), np.where(is_missing, np.nan, others)]
    )
    is_constant = (
        np.nanmax(paired, axis=2) - np.nanmin(paired, axis=2) < TOLERANCE
    ).any(axis=0)
    paired -= np.nanmean(paired, axis=2, keepdims=True)
    scale = np.sqrt(np.nansum(paired**2, axis=2).prod(axis=0))
    return np.nansum(paired.prod(axis=0), axis=1) / np.where(is_constant, np.nan, scale)


def _pairs_to_table(pairs: _TileCorrelations) -> pa.Table:
    return pa.table(
        {
            "lesser": pairs.members.take(pairs.lesser),
            "greater": pairs.members.take(pairs.greater),
            "shared": pairs.shared.astype(np.int64),
            "correlation": pa.array(
                pairs.correlation, mask=np.isnan(pairs.correlation)
            ),
        }
    )


def _build_spanning_edges(
    least_correlation: float, pairs: _TileCorrelations
) -> pa.Table:
    """Connect each member to the smallest member of its connected component within the tile."""
    is_correlated = np.round(pairs.correlation, TIE_DECIMALS) >= least_correlation
    endpoints = np.array([pairs.lesser[is_correlated], pairs.greater[is_correlated]])
    nodes = np.arange(len(pairs.members))
    parents = nodes.copy()
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        parents = parents[parents]
    non_roots = np.flatnonzero(parents != nodes)
    return pa.table(
        {
            "node": pairs.members.take(non_roots),
            "neighbour": pairs.members.take(parents[non_roots]),
        }
    )

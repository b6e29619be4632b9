"""Exact top-k inner product search with block-max pruning.

Candidates are split into blocks of consecutive ids. For a given query, summing each dimension's maximum contribution
gives an upper bound on the scores in a block. Blocks are scored from their forward index in descending order of upper
bound, until no remaining block can reach the k-th score (Mallia, Suel and Tonellotto, "Faster Learned Sparse
Retrieval with Block-Max Pruning", 2024).

Neither side is broadcast. Each tile (one candidate shard and one query batch) is searched in a task of bounded size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.ragged import from_lists
from gridtally.workspace import checkpoint

# Target number of vector components per candidate shard and per query batch.
SHARD_COMPONENTS = 4 * 1024 * 1024
BATCH_COMPONENTS = 1024 * 1024

# Queries searched together share block reads. These limits cap the query count and memory use of each search.
_QUERY_BATCH_SIZE = 64
_MAX_SCORES_PER_BATCH = 4 * 1024 * 1024

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


class Hits(NamedTuple):
    """Search hits as parallel arrays: query index, position of the vector in the index, and score."""

    queries: np.ndarray
    positions: np.ndarray
    scores: np.ndarray

    def merged(self, other: "Hits", k: int) -> "Hits":
        """Merge with ``other`` and return the top ``k`` hits per query, sorted by query and descending score."""
        combined = Hits(*map(np.append, self, other))
        order = np.lexsort((combined.positions, -combined.scores, combined.queries))
        ranks = np.arange(len(order)) - np.searchsorted(
            combined.queries[order], combined.queries[order]
        )
        return Hits(*(column[order[ranks < k]] for column in combined))


class BlockIndex(NamedTuple):
    """Blocks of vectors with their per-dimension maxima and minima. The last block is padded with its last vector."""

    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray
    size: int

    @staticmethod
    def build(vectors: np.ndarray, block_size: int) -> "BlockIndex":
        """Build an index over ``vectors``, which must not be empty."""
        padded = np.pad(vectors, ((0, -len(vectors) % block_size), (0, 0)), mode="edge")
        forward = padded.reshape(-1, block_size, vectors.shape[1])
        return BlockIndex(
            forward, forward.max(axis=1), forward.min(axis=1), len(vectors)
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and block. Negative weights use the block minimum."""
        return (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )

    def search(self, queries: np.ndarray, k: int) -> tuple[Hits, np.ndarray]:
        """Return each query's top ``k`` hits and the number of blocks it scored. Ties go to the earlier vector.

        Each query visits blocks in descending order of upper bound, in rounds that double in size, and stops once
        no remaining block can improve its top ``k``. A block requested by any query is read once and scored for
        all active queries.
        """
        block_count, block_size, dim = self.forward.shape
        upper_bounds = self.bounds(queries)
        block_starts = np.arange(block_count) * block_size
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        is_pending = np.ones(upper_bounds.shape, bool)
        cursor = 0
        top_hits = Hits(np.empty(0, int), np.empty(0, int), queries[:0, 0])
        scored_counts = np.zeros(len(queries), int)
        while len(active := np.flatnonzero(is_pending.any(axis=1))):
            requested = block_order[active, cursor : 2 * cursor + k]
            cursor = 2 * cursor + k
            blocks_to_score = np.flatnonzero(
                np.bincount(requested[is_pending[active[:, None], requested]])
            )
            is_pending[:, blocks_to_score] = False
            scored_counts[active] += len(blocks_to_score)

            positions = np.add.outer(
                block_starts[blocks_to_score], np.arange(block_size)
            ).ravel()
            positions = positions[positions < self.size]
            scores = (
                queries[active]
                @ self.forward[blocks_to_score].reshape(-1, dim)[: len(positions)].T
            )
            rows, columns = _top_k_indices(scores, k)
            top_hits = top_hits.merged(
                Hits(active[rows], positions[columns], scores[rows, columns]), k
            )

            kth = np.searchsorted(top_hits.queries, active, side="right")[:, None] - 1
            can_win_tie = (upper_bounds[active] == top_hits.scores[kth]) & (
                block_starts < top_hits.positions[kth]
            )
            is_pending[active] &= (
                upper_bounds[active] > top_hits.scores[kth]
            ) | can_win_tie
        return top_hits, scored_counts


def quantise(vector: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it to a long. Returns null if any is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = 16
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query never matches
    its own id. If there are fewer than ``k`` candidates, all are returned. Rows with a null id, vector or component
    are dropped. Shorter or empty vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Scores are clamped to the range of a long. Extra columns are ignored, and the result is empty if either input is.
    """
    if k < 1 or block_size < 1:
        raise ValueError("Both k and the block size must be at least 1")
    queries, candidates = _deduplicate_vectors(queries), _deduplicate_vectors(
        candidates
    )
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.select(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (queries, candidates)
    )
    dim = max(query_dim, candidate_dim, 1)
    batch_count = max(math.ceil(query_count * dim / BATCH_COMPONENTS), 1)
    # Use idle cores by adding shards rather than batches, since the queries are cheaper to replicate.
    min_tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    shard_count = math.ceil(
        max(candidate_count * dim / SHARD_COMPONENTS, min_tasks / batch_count)
    )

    def search(query_batch: pa.Table, candidate_shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(query_batch, candidate_shard, dim, k, block_size), _HITS_SCHEMA
        )

    hits = (
        _replicate_to_tiles(queries, ("batch", batch_count), ("shard", shard_count))
        .cogroup(
            _replicate_to_tiles(
                candidates, ("shard", shard_count), ("batch", batch_count)
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    non_null = typed.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )
    return checkpoint(non_null.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _replicate_to_tiles(
    vectors: DataFrame,
    partition_axis: tuple[str, int],
    replication_axis: tuple[str, int],
):
    """Hash-partition rows along one axis and replicate them along the other. Each axis is (column name, size)."""
    return vectors.select(
        F.col("vec_id").alias("id"),
        F.col("vector").alias("components"),
        F.pmod(F.xxhash64("vec_id"), partition_axis[1])
        .cast("int")
        .alias(partition_axis[0]),
        F.explode(F.sequence(F.lit(0), F.lit(replication_axis[1] - 1))).alias(
            replication_axis[0]
        ),
    ).groupBy("shard", "batch")


def _search_tile(
    query_batch: pa.Table, candidate_shard: pa.Table, dim: int, k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    if len(query_batch) == 0 or len(candidate_shard) == 0:
        return
    candidate_shard = candidate_shard.sort_by("id")
    candidate_ids = candidate_shard["id"].to_numpy()
    query_ids = query_batch["id"].to_numpy()
    queries, vectors = _to_exact_matrices(
        query_batch["components"], candidate_shard["components"], dim
    )
    index = BlockIndex.build(vectors, block_size)
    limits = np.iinfo(np.int64)
    chunk_size = min(_QUERY_BATCH_SIZE, math.ceil(_MAX_SCORES_PER_BATCH / len(vectors)))
    for start in range(0, len(queries), chunk_size):
        # Fetch one extra hit, since a query may match itself.
        hits, _ = index.search(queries[start : start + chunk_size], k + 1)
        scores = np.array(
            [min(max(int(score), limits.min), limits.max) for score in hits.scores],
            np.int64,
        )
        columns = [
            query_ids[start + hits.queries],
            candidate_ids[hits.positions],
            scores,
        ]
        yield pa.record_batch(columns, schema=_HITS_SCHEMA).filter(
            columns[0] != columns[1]
        )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores. Ties go to the earlier column."""
    remaining = scores.copy()
    rows = np.arange(len(scores))
    columns = np.empty((min(k, scores.shape[1]), len(scores)), int)
    for best_columns in columns:
        best_columns[:] = remaining.argmax(axis=1)
        remaining[rows, best_columns] = -np.inf
    return np.tile(rows, len(columns)), columns.ravel()


def _to_exact_matrices(
    left: pa.ChunkedArray, right: pa.ChunkedArray, dim: int
) -> list[np.ndarray]:
    """Convert both columns to matrices, using the fastest dtype that represents all their inner products exactly."""
    ragged_arrays = [from_lists(left), from_lists(right)]
    score_bound = dim * math.prod(
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in ragged_arrays
    )
    dtype = (
        np.float32
        if score_bound <= 2**24
        else np.float64 if score_bound <= 2**53 else object
    )
    matrices = [
        np.zeros((len(offsets) - 1, dim), dtype) for _, offsets in ragged_arrays
    ]
    for matrix, (values, offsets) in zip(matrices, ragged_arrays):
        matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values.astype(dtype)
    return matrices

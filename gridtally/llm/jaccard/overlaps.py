"""Verify candidate pairs by computing exact overlaps, in bounded-size tiles, between sets that share a signature.

Each signature maps to a bucket keyed by the minimum id of the sets that have it (the ``hub`` column), and a set is
sent once to each of its buckets. Near-duplicates share hundreds of signatures but only a few buckets. Pairs are
never shuffled: for each set, a tile emits a link count and one representative link.

A bucket too large for one tile is partitioned, and every pair of partitions is compared. When only components are
needed, a probe pass first compares each set with one partition, and the sets it connects are not compared with each
other afterwards. This makes the cost linear in the size of a true near-duplicate cluster.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridtally.llm.ragged import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    take_lists,
)
from gridtally.llm.words import CHUNK_BYTES, release_memory
from gridtally.operators.joins import LookupTable
from gridtally.workspace import checkpoint

# Approximate target size of a bucket partition. A tile holds one or two partitions.
PART_SETS = 1024
SHINGLES_PER_PARTITION = 1024 * 1024

# A shingle shared by more than this fraction of a tile's pairs is faster to count by matrix product than by list scan.
_HEAVY_SHARE = 1 / 400
_FREQUENT_SHINGLE_BATCH_SIZE = 2048

_LINKS_SCHEMA = "set_id long, reaches long, links long"


def find_verified_links(
    sets: DataFrame, signatures: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return edges that connect all similar sets: ``set_id``, ``reaches`` (a set in its component) and ``links``.

    If ``count_links`` is set, each set's ``links`` sum to the total ``copies`` of all other sets similar to it.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _process_tile_and_release_memory(_compare_tile, tile, threshold)

    def probe(tile: pa.Table) -> pa.Table:
        return _process_tile_and_release_memory(_probe_tile, tile, threshold)

    assignments = _assign_buckets(sets, signatures)
    oversized_buckets = LookupTable(
        assignments.groupBy("hub")
        .agg(_partition_count(F.lit(True)).alias("parts"))
        .filter("parts > 1"),
        ["hub"],
    )
    partitioned = (
        oversized_buckets.attach(assignments, "left")
        .fillna({"parts": 1})
        .withColumn("part", _hash_partition_id("parts"))
    )
    if count_links or oversized_buckets.row_count == 0:
        return _tiles(partitioned, sets, F.col("parts")).applyInArrow(
            compare, _LINKS_SCHEMA
        )

    probe_tiles = _tiles(partitioned.filter("parts > 1"), sets, F.lit(1))
    resolved = checkpoint(
        probe_tiles.applyInArrow(probe, "hub long, set_id long, reaches long")
    )
    links = _tiles(
        _repartition_unresolved_first(assignments, resolved), sets, F.col("open_parts")
    ).applyInArrow(compare, _LINKS_SCHEMA)
    return links.unionByName(resolved.drop("hub"), allowMissingColumns=True)


def _process_tile_and_release_memory(
    process_tile: Callable[[pa.Table, Fraction], pa.Table],
    tile: pa.Table,
    threshold: Fraction,
) -> pa.Table:
    """Process a tile and release memory if it was large. Most tiles are too small to justify the overhead."""
    result = process_tile(tile, threshold)
    if tile.nbytes > CHUNK_BYTES // 4:
        release_memory()
    return result


def _assign_buckets(sets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return one row per set and bucket (``hub``), with the set's lower-numbered buckets in ``earlier_hubs``."""
    signature_buckets = (
        signatures.groupBy("signature")
        .agg(
            F.min("set_id").alias("hub"),
            ((F.count("*") > 1) & F.bool_or("seeks")).alias("wanted"),
        )
        .filter("wanted")
        .drop("wanted")
    )
    bucketed_signatures = LookupTable(signature_buckets, ["signature"]).attach(
        signatures
    )
    buckets_per_set = bucketed_signatures.groupBy("set_id").agg(
        F.sort_array(F.collect_set("hub")).alias("hubs")
    )
    return (
        checkpoint(buckets_per_set.join(sets.select("set_id", "n_shingles"), "set_id"))
        .select("*", F.posexplode("hubs").alias("visit", "hub"))
        .select(
            "hub",
            "set_id",
            "n_shingles",
            F.slice("hubs", 1, F.col("visit")).alias("earlier_hubs"),
        )
    )


def _partition_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of partitions needed by the sets matching ``condition``."""
    partitions_by_size = F.sum(
        F.when(
            condition, F.least(F.col("n_shingles") / SHINGLES_PER_PARTITION, F.lit(1))
        )
    )
    return F.ceil(F.greatest(F.count_if(condition) / PART_SETS, partitions_by_size))


def _hash_partition_id(parts: Column | str) -> Column:
    return F.pmod(F.xxhash64("set_id"), parts)


def _repartition_unresolved_first(visits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Repartition each bucket so that the sets not in ``resolved`` occupy its first ``open_parts`` partitions."""
    with_probe_results = visits.join(resolved, ["hub", "set_id"], "left")
    is_unresolved = F.isnull("reaches")
    count_exprs = {
        "open_parts": _partition_count(is_unresolved),
        "parts": _partition_count(is_unresolved) + _partition_count(~is_unresolved),
    }
    partition_counts = with_probe_results.groupBy("hub").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    non_default_counts = LookupTable(
        partition_counts.filter("parts > 1 OR open_parts = 0"), ["hub"]
    )
    resolved_partition_id = F.col("open_parts") + _hash_partition_id(
        F.col("parts") - F.col("open_parts")
    )
    return (
        non_default_counts.attach(with_probe_results, "left")
        .fillna(1, list(count_exprs))
        .filter("open_parts > 0")
        .withColumn(
            "part",
            F.when(is_unresolved, _hash_partition_id("open_parts")).otherwise(
                resolved_partition_id
            ),
        )
    )


def _tiles(visits: DataFrame, sets: DataFrame, open_parts: Column) -> GroupedData:
    """Pair each of a bucket's first ``open_parts`` partitions with every partition in it, including itself."""
    num_pairings = F.when(F.col("part") < open_parts, F.col("parts")).otherwise(
        open_parts
    )
    return (
        visits.join(sets.select("set_id", "copies", "shared"), "set_id")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), num_pairings - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "other_part"),
                "high_part": F.greatest("part", "other_part"),
            }
        )
        .groupBy("hub", "low_part", "high_part")
    )


def _sides(tile: pa.Table) -> list[np.ndarray]:
    return [
        np.flatnonzero(tile["part"].to_numpy() == tile[name][0].as_py())
        for name in ("low_part", "high_part")
    ]


def _similarity_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    sizes = tile["n_shingles"].to_numpy()
    overlaps = _intersection_sizes(*from_lists(tile["shared"]), left, right)
    # overlap / (left size + right size - overlap) >= threshold, rearranged to avoid allocating a second matrix.
    overlaps *= threshold.denominator + threshold.numerator
    overlaps -= sizes[left, None] * threshold.numerator
    return (overlaps >= sizes[right] * threshold.numerator) & (left[:, None] != right)


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, copies, (left, right) = (
        tile["set_id"].to_numpy(),
        tile["copies"].to_numpy(),
        _sides(tile),
    )
    # A pair of sets can share several buckets. Count its link only in the first.
    is_first_shared_bucket = (
        _intersection_sizes(*from_lists(tile["earlier_hubs"]), left, right) == 0
    )
    is_linked = _similarity_mask(tile, left, right, threshold) & is_first_shared_bucket

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        is_linked @ copies[right],
        copies[left] @ is_linked,
    )
    rows, columns = np.nonzero(is_linked)
    component_ids = _min_reachable_ids(ids, left[rows], right[columns])
    return pa.table(
        {
            "set_id": ids[link_counts > 0],
            "reaches": component_ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _probe_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the high partition's sets connected, within the tile, to the low partition's highest-degree set."""
    tile = tile.sort_by("set_id")
    ids, (reference_rows, probe_rows) = tile["set_id"].to_numpy(), _sides(tile)
    if len(reference_rows) == 0:
        return pa.table(dict.fromkeys(["hub", "set_id", "reaches"], ids[:0]))
    is_similar = _similarity_mask(tile, reference_rows, np.arange(len(ids)), threshold)
    pivot = reference_rows[is_similar[:, reference_rows].sum(axis=1).argmax()]
    rows, columns = np.nonzero(is_similar)
    component_ids = _min_reachable_ids(ids, reference_rows[rows], columns)
    connected = tile.select(["hub", "set_id"]).take(
        probe_rows[component_ids[probe_rows] == component_ids[pivot]]
    )
    return connected.append_column(
        "reaches", pa.array(np.full(len(connected), ids[pivot]))
    )


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` lists."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if len(values) == 0:
        return counts
    unique_values, codes = np.unique(values, return_inverse=True)
    sides = [take_lists(codes, offsets, side) for side in (left, right)]
    (left_codes, left_offsets), (right_codes, right_offsets) = sides
    posting_counts = np.bincount(right_codes, minlength=len(unique_values))
    pair_counts = np.bincount(left_codes, minlength=len(unique_values)) * posting_counts
    is_frequent = pair_counts > _HEAVY_SHARE * counts.size

    frequent_codes = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent_codes), _FREQUENT_SHINGLE_BATCH_SIZE):
        left_matrix, right_matrix = (
            _indicator_matrix(
                *side,
                frequent_codes[start : start + _FREQUENT_SHINGLE_BATCH_SIZE],
                len(unique_values)
            )
            for side in sides
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)

    is_rare = (pair_counts > 0) & ~is_frequent
    if is_rare.any():
        inverted_index = parent_indices(right_offsets)[
            np.argsort(right_codes)
        ], lengths_to_offsets(posting_counts)
        for row, row_codes in enumerate(np.split(left_codes, left_offsets[1:-1])):
            counts[row] += np.bincount(
                take_lists(*inverted_index, row_codes[is_rare[row_codes]])[0],
                minlength=len(right),
            )
    return counts


def _indicator_matrix(
    codes: np.ndarray, offsets: np.ndarray, selected_codes: np.ndarray, code_count: int
) -> np.ndarray:
    """Return a 0/1 membership matrix with one row per list and one column per code in ``selected_codes``."""
    columns = np.full(code_count, len(selected_codes))
    columns[selected_codes] = np.arange(len(selected_codes))
    matrix = np.zeros((len(offsets) - 1, len(selected_codes) + 1), np.float32)
    matrix[parent_indices(offsets), columns[codes]] = 1
    return matrix[:, :-1]


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component. Edge endpoints are indices into the distinct ``ids``."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = np.arange(len(ids), dtype=np.int32)
    edges = np.stack([ranks[src], ranks[dst]], dtype=np.int32)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return sorted_ids[roots[ranks]]

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtally.llm.jaccard import overlaps, sets
from gridtally.llm.jaccard.join import drop_near_duplicates, jaccard_components
from gridtally.llm.jaccard.signatures import choose_size_boundary, generate_signatures
from gridtally.llm.jobs import near_copy_groups
from gridtally.llm.words import CHUNK_BYTES
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_job_matches_sql,
    make_near_duplicate,
    prose,
)

SHINGLE_SETS_SCHEMA = "set_id long, copies long, n_shingles long, shared array<long>"


def brute_force_jaccard_clusters(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    words = [re.findall(rb"\S+", (text or "").encode().lower()) for _, text in rows]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1) if w}
        for w in words
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    min_similarity = Fraction(str(threshold))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        overlap = len(left & right)
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingles),
            component_ids,
            link_counts,
        )
    )


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    rng, texts = random.Random(0), []
    for length in (1, 2, 3, 5, 8, 12, 20, 33, 64, 130, 400):
        original = prose(rng, length)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(14)
        ]
    texts += [prose(rng, 200)]
    for _ in range(30):
        texts += [make_near_duplicate(rng, texts[-1], 3)]
    boilerplate = prose(rng, 70)
    texts += [boilerplate + [f"filled{index}"] for index in range(20)]
    texts += [
        boilerplate + [f"own{index}-{word}" for word in range(index % 20)]
        for index in range(40)
    ]
    long_text = prose(rng, 30_000)
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 50),
        long_text[:15_000] + prose(rng, 15_000),
    ]

    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One TWO",
        " one\x0b\ttwo\r\n",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a " * 50,
        "a " * 9,
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), 1000), [*map(" ".join, texts), *edge_cases])
    )
    return [
        *rows,
        rows[3],
        (rows[4][0], "same id, other text"),
        (None, "one two"),
        (None, "alone"),
        (None, "alone"),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(3, 0.9, None), (5, 0.8, 0), (3, 0.9, 64), (1, 0.5, 30), (2, 1.0, 1000)],
)
def test_components_and_links_match_brute_force_for_any_size_boundary(
    spark, awkward_rows, width, threshold, boundary
):
    result_df = jaccard_components(
        make_dataframe(spark, DOCS_SCHEMA, awkward_rows),
        width,
        threshold,
        boundary,
        count_links=True,
    )
    assert_rows_equal(
        result_df, brute_force_jaccard_clusters(awkward_rows, width, threshold)
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_tiled_groups_match_brute_force(
    spark, awkward_rows, as_if_large, monkeypatch, count_links
):
    monkeypatch.setattr(overlaps, "PART_SETS", 3)
    monkeypatch.setattr(overlaps, "_HEAVY_SHARE", 0.6)
    result_df = jaccard_components(
        make_dataframe(spark, DOCS_SCHEMA, awkward_rows), count_links=count_links
    )
    assert_rows_equal(
        result_df,
        [
            row[: len(result_df.columns)]
            for row in brute_force_jaccard_clusters(awkward_rows, 5, 0.8)
        ],
    )


def test_job_matches_reference_sql(spark, medium_data):
    assert_job_matches_sql(spark, near_copy_groups, medium_data, "documents")


def test_tile_rows_scale_linearly_with_near_duplicate_group_size(spark, monkeypatch):
    original_tiles, tile_sizes = overlaps._tiles, []

    def record_tile_sizes(*args):
        tile_sizes.extend(
            row["count"] for row in original_tiles(*args).count().collect()
        )
        return original_tiles(*args)

    monkeypatch.setattr(overlaps, "_tiles", record_tile_sizes)
    monkeypatch.setattr(overlaps, "PART_SETS", 10)
    threshold = Fraction(99, 100)
    sets_df = make_dataframe(
        spark,
        SHINGLE_SETS_SCHEMA,
        [(i, 1, 399, [*range(i), *range(i + 1, 400)]) for i in range(400)],
    )
    links = overlaps.find_verified_links(
        sets_df,
        generate_signatures(sets_df, threshold, 0),
        threshold,
        count_links=False,
    ).collect()
    assert len({row.set_id for row in links}) == 400
    assert sum(tile_sizes) < 8 * 400 and max(tile_sizes) < 50


def test_small_sets_use_subset_signatures_only_when_shingles_are_frequent(spark):
    def make_sets_df(frequency_bucket: int):
        return make_dataframe(
            spark,
            SHINGLE_SETS_SCHEMA,
            [
                (n, 1, n, [frequency_bucket << 52 | i for i in range(n)])
                for n in (20, 100_000)
            ],
        )

    assert choose_size_boundary(make_sets_df(60), Fraction(9, 10)) == 32
    assert choose_size_boundary(make_sets_df(4), Fraction(9, 10)) == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = prose(random.Random(1), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    rows = [
        (5, text),
        (3, near_duplicate),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "text_hash", "component", "rows"], F.lit("mine")
    )
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, DOCS_SCHEMA, rows).withColumns(conflicting_columns)
    )
    assert_rows_equal(
        deduplicated_df, [(*row, *["mine"] * 4) for row in [rows[1], *rows[4:]]]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_input_without_shingles(spark, rows):
    assert_rows_equal(
        jaccard_components(make_dataframe(spark, DOCS_SCHEMA, rows), count_links=True),
        brute_force_jaccard_clusters(rows, 5, 0.8),
    )


def test_multi_chunk_block_maps_shingles_to_their_source_documents():
    entries = sets._entries(pa.array(["a b", "c " * CHUNK_BYTES, "", "b c d"]), 1)
    assert entries.dtype == "uint64" and entries.tolist() == sorted(entries.tolist())
    assert sorted(sets._owner_indices(entries)) == [0, 0, 1, 3, 3, 3]


def test_raises_on_inconsistent_reads_of_a_block():
    def build_requests(text: str) -> list[pa.RecordBatch]:
        block = pa.record_batch(
            {"doc_id": [1], "text_hash": [1], "row_id": [0], "text": [text]}
        )
        return list(sets._build_frequency_requests(block, 1, 4))

    with pytest.raises(RuntimeError, match="another order"):
        sets._assemble_shingle_sets(
            pa.Table.from_batches([build_requests("a b")[0], build_requests("a c")[1]]),
            Fraction(1),
        )

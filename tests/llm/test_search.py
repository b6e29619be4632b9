import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from gridtally.llm import search
from gridtally.llm.jobs import nearest_embeddings
from gridtally.llm.search import BlockIndex, quantise, top_k_search
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_job_matches_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


@given(
    arrays(
        float, st.tuples(st.integers(1, 80), st.just(3)), elements=st.integers(-2, 2)
    ),
    arrays(
        float, st.tuples(st.integers(1, 4), st.just(3)), elements=st.integers(-2, 2)
    ),
    st.integers(1, 7),
    st.integers(1, 6),
)
def test_pruning_preserves_top_k_and_tie_order(vectors, queries, block_size, k):
    hits, _ = BlockIndex.build(vectors, block_size).search(queries, k)
    for query_index, query in enumerate(queries):
        positions = hits.positions[hits.queries == query_index]
        scores = hits.scores[hits.queries == query_index]
        assert (
            positions.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:k].tolist()
        )
        assert scores.tolist() == (vectors @ query)[positions].tolist()


@pytest.mark.parametrize("noise", [0, 3], ids=["equal vectors", "neighbours alike"])
def test_most_blocks_are_pruned_when_adjacent_vectors_are_similar(noise):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-50, 50, (4, 16)), 4000, axis=0) + rng.integers(
        0, noise + 1, (16_000, 16)
    )
    index = BlockIndex.build(vectors.astype(float), 16)
    assert index.search(vectors[[5000]].astype(float), 5)[1] <= (250 if noise else 5)


def test_sharded_and_batched_search_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_COMPONENTS", 400)
    monkeypatch.setattr(search, "BATCH_COMPONENTS", 40)
    vectors = [
        *np.random.default_rng(0).integers(-3, 4, (200, 6)).tolist(),
        *[[3] * 6] * 100,
    ]
    rows = list(enumerate(vectors, -20))
    actual = top_k_search(
        make_dataframe(spark, VECTORS_SCHEMA, rows[::10]),
        make_dataframe(spark, VECTORS_SCHEMA, rows),
        5,
        block_size=4,
    )
    assert_rows_equal(actual, brute_force_top_k(rows[::10], rows, 5))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**31 - 1, 5]),
        (2, [2**31 - 3, -7]),
        (3, []),
        (4, [1]),
        (5, [0, 0, 9]),
        (6, [4097, 1]),
    ]
    rows = [
        *valid_rows,
        (6, [4097, 1]),
        (6, [2, 2]),
        (7, None),
        (8, [1, None]),
        (None, [1, 1]),
    ]
    df = make_dataframe(spark, VECTORS_SCHEMA, rows).withColumns(
        {"score": F.lit("mine"), "shard": F.lit("mine")}
    )
    assert_rows_equal(
        top_k_search(df, df, 9), brute_force_top_k(valid_rows, valid_rows, 9)
    )


def test_overflowing_score_is_clamped_to_long_range(spark):
    df = make_dataframe(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [-(2**62)])])
    assert_rows_equal(
        top_k_search(df, df, 1), [(1, 1, 2, -(2**63)), (2, 1, 1, -(2**63))]
    )


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_hits_without_candidates(spark, queries, candidates):
    assert (
        top_k_search(
            make_dataframe(spark, VECTORS_SCHEMA, queries),
            make_dataframe(spark, VECTORS_SCHEMA, candidates),
            5,
        ).collect()
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.999],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None],),
        (None,),
        ([],),
    ]
    actual = (
        make_dataframe(spark, "vector array<float>", rows)
        .select(quantise("vector", 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 255], None, None, None, None, []]


def test_job_matches_reference_sql(spark, medium_data):
    assert_job_matches_sql(spark, nearest_embeddings, medium_data, "embeddings")

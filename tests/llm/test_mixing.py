import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridtally.llm.jobs import source_mix, build_training_mix
from gridtally.llm.mixing import assign_cyclic_weights, mix_sources, resample_documents
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import read_sample_rows

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                name for name, share in shares.items() if share > 2 * sizes[name]
            ]
        ):
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


def assert_matches_training_mix(actual: list, rows: list[tuple]) -> None:
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.source, row.size) for row in actual], expected_sizes
    )
    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        assert row.size * (row.target >= row.source_size) <= row.taken <= 2 * row.size


def test_source_mix_meets_word_count_targets(spark, small_data):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_sample_rows(small_data, "documents")
    ]
    assert_matches_training_mix(source_mix(spark, small_data).collect(), rows)


def test_mix_is_order_independent_with_edge_cases_and_skew(spark, as_if_large):
    rows = [(index, "hot", "w " * (index % 40)) for index in range(300)]
    rows += [
        (1, None, "a\u00a0b\x0bc"),
        (None, "é", "x y"),
        (2, "Z", "w " * 20_000),
        (3, "", None),
        (4, "blank", " "),
    ]
    rows += [(5, "twice", "one two three")] * 2
    conflicting_columns = dict.fromkeys(
        ["size", "weight", "row_id", "taken"], F.lit("mine")
    )
    actual, actual_reversed = (
        build_training_mix(
            make_dataframe(spark, DOCS_SCHEMA, ordered).withColumns(conflicting_columns)
        ).documents.collect()
        for ordered in (rows, rows[::-1])
    )
    assert_matches_training_mix(actual, rows)
    assert_rows_equal(actual, actual_reversed)


def test_blocks_are_full_and_sources_are_interleaved_by_weight(spark):
    rng = random.Random(0)
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    rows = [
        (index, "abcd"[index % 4], "w " * rng.randint(1, 90)) for index in range(800)
    ]
    weights = make_dataframe(
        spark, WEIGHTS_SCHEMA, [*shares.items(), ("absent", 5.0), ("d", None)]
    )
    spans = mix_sources(
        make_dataframe(spark, DOCS_SCHEMA, rows),
        weights,
        total_share=0.3,
        block_words=10,
    ).spans.collect()

    words_by_slot = defaultdict(int)
    source_by_slot = {}
    words_by_doc = Counter()
    for span in sorted(spans):
        assert (
            span.offset == words_by_slot[span.slot]
            and source_by_slot.setdefault(span.slot, span.source) == span.source
        )
        assert span.first_word == words_by_doc[span.doc_id]
        words_by_slot[span.slot] += span.words
        words_by_doc[span.doc_id] += span.words
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert sum(words != 10 for words in words_by_slot.values()) <= len(shares)
    slot_counts = Counter()
    for slot, source in source_by_slot.items():
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - share * (slot + 1)) < 4
            for name, share in shares.items()
        )
    assert list(words_by_doc) != sorted(words_by_doc)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_dataframe(
        spark, "source string", [("a",), (None,), ("😀",), ("\uffee",), ("B",), ("a",)]
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (3, 1, 2)),
        [("B", 3), ("a", 1), ("\uffee", 2), ("😀", 3), (None, 1)],
    )


def test_resampling_repeats_whole_documents_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", "never"),
        (4, None, "w " * 9),
    ]
    docs = make_dataframe(spark, DOCS_SCHEMA, rows).withColumn("times", F.lit("mine"))
    mix = mix_sources(
        docs,
        make_dataframe(spark, WEIGHTS_SCHEMA, [("a", 9.0), (None, 1.0)]),
        total_share=1.2,
        max_repeats=2,
    )
    assert_rows_equal(
        resample_documents(docs, mix),
        [(*row, "mine") for row in [*rows[:3], *rows[:3], rows[5]]],
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no words"])
def test_handles_corpus_without_words(spark, rows):
    assert_matches_training_mix(
        build_training_mix(
            make_dataframe(spark, DOCS_SCHEMA, rows)
        ).documents.collect(),
        rows,
    )

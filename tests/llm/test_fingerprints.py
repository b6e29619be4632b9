import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm.fingerprints import (
    aggregate_fingerprints,
    subtract_fingerprint,
    fingerprint,
    fingerprint_documents,
    add_fingerprint,
    estimate_similarity,
)
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import DOCS_SCHEMA, assert_no_shuffle_or_python_udf


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    long_text = "\n".join(map(str, range(5000)))
    texts = [None, "", "\n\n", " ", "a", "A", "a\na", "a\nb", "b\n\na\n", "ab", "é😀"]
    texts += [long_text, f"{long_text}0", "a\n" * 4096]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(
            make_dataframe(spark, DOCS_SCHEMA, enumerate(texts))
        ).collect()
    ]
    paragraph_counts = [
        Counter(filter(None, (text or "").split("\n"))) for text in texts
    ]
    for (left, left_counts), (right, right_counts) in combinations(
        zip(fingerprints, paragraph_counts), 2
    ):
        assert (left == right) == (left_counts == right_counts)
    assert set(fingerprints[0]) == {"0"} and len(set(map(len, fingerprints))) == 1


def test_incremental_update_matches_full_recompute(spark):
    rng, rows = random.Random(0), []
    for _ in range(30):
        unchanged, removed, added = (
            rng.choices("abcdefg", k=rng.randint(0, 6)) for _ in range(3)
        )
        rows.append(
            tuple(
                map("\n".join, (unchanged + removed, removed, added, added + unchanged))
            )
        )
    edits_df = make_dataframe(
        spark, "before string, removed string, added string, after string", rows
    )
    updated = add_fingerprint(
        subtract_fingerprint(fingerprint("before"), fingerprint("removed")),
        fingerprint("added"),
    )
    assert all(
        row[0] for row in edits_df.select(updated == fingerprint("after")).collect()
    )


def test_lanes_wrap_around_on_overflow(spark):
    int_max, one, int_min = (
        F.lit(lane * 64) for lane in ("7fffffff", "00000001", "80000000")
    )
    assert tuple(
        spark.range(1)
        .select(
            add_fingerprint(int_max, one) == int_min,
            subtract_fingerprint(int_min, one) == int_max,
        )
        .first()
    ) == (True, True)


@pytest.mark.parametrize("shared", [0, 10, 18, 20])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    def make_text(pair_id: int, start: int) -> str:
        return "\n".join(f"{pair_id} {line}" for line in range(start, start + 20))

    pairs_df = make_dataframe(
        spark,
        "one string, other string",
        [(make_text(i, 0), make_text(i, 20 - shared)) for i in range(60)],
    )
    similarities = np.array(
        pairs_df.select(
            estimate_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    )
    assert similarities.mean() == pytest.approx(shared / 20, abs=0.08)
    assert similarities.min() >= 0 and (
        (similarities == 1).all() if shared == 20 else (similarities < 1).all()
    )


def test_similarity_of_empty_and_null_fingerprints(spark):
    empty = fingerprint(F.lit(""))
    non_empty = fingerprint(F.lit("a"))
    null = F.lit(None).cast("string")
    result_df = spark.range(1).select(
        estimate_similarity(empty, empty),
        estimate_similarity(empty, non_empty),
        estimate_similarity(non_empty, null),
    )
    assert_rows_equal(result_df, [(1.0, 0.0, None)])


def test_aggregated_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    docs_df = make_dataframe(
        spark,
        "source string, text string",
        [("x", "a\nb"), ("x", "a"), ("x", None), (None, "c")],
    )
    concatenated_df = make_dataframe(
        spark, "source string, text string", [("x", "a\na\nb"), (None, "c")]
    )
    expected = fingerprint_documents(concatenated_df).drop("text").collect()
    assert_rows_equal(
        aggregate_fingerprints(fingerprint_documents(docs_df), "source"), expected
    )


def test_rows_and_columns_pass_through_without_a_shuffle(spark):
    docs_df = make_dataframe(
        spark,
        "doc_id long, text string, fingerprint int",
        [(None, "a", 1), (1, "a", None), (1, "a", None)],
    )
    result_df = fingerprint_documents(docs_df)
    assert [(row.doc_id, len(row.fingerprint)) for row in result_df.collect()] == [
        (None, 512),
        (1, 512),
        (1, 512),
    ]
    assert fingerprint_documents(docs_df.limit(0)).collect() == []
    assert_no_shuffle_or_python_udf(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )

"""Test the pipeline on a synthetic corpus seeded with low-quality, toxic and duplicate documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from gridtally.llm.tables import read_corpus_table, materialise_to_parquet
from tests.llm.corpus import (
    INSULTS,
    write_corpus_tables,
    junk,
    prose,
    insert_abusive_terms,
)

CLEAN = range(200)
JUNK = range(200, 260)
ABUSIVE = range(260, 330)
COPIES = range(330, 360)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng = random.Random(0)
    texts = [prose(rng, 80) for _ in CLEAN] + [junk(rng, 80) for _ in JUNK]
    texts += [insert_abusive_terms(rng, prose(rng, 80), INSULTS) for _ in ABUSIVE]
    texts += [texts[doc_id % 10] + prose(rng, doc_id % 3) for doc_id in COPIES]
    documents = [
        (i, " ".join(words), None, [None, "a", "b"][i % 3], None)
        for i, words in enumerate(texts)
    ]
    labels = [
        (i, int(i not in JUNK), int(i in ABUSIVE)) for i in range(len(texts)) if i % 5
    ]
    return write_corpus_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[*documents, documents[50]],
        labels=labels,
    )


def test_each_stage_drops_only_the_expected_documents(spark, planted):
    conflicting_columns = dict.fromkeys(
        ["score", "toxicity", "document", "row", "size"], F.lit("mine")
    )
    docs, ids = (
        read_corpus_table(spark, planted, "documents").withColumns(conflicting_columns),
        {},
    )
    input_rows = set(docs.collect())
    for name, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, planted))
        ids[name] = Counter(row.doc_id for row in docs.collect())
        assert name == "packing" or set(docs.collect()) <= input_rows

    assert ids["quality"] == Counter([*CLEAN, *ABUSIVE, *COPIES, 50])
    assert ids["toxicity"] == Counter([*CLEAN, *COPIES, 50])
    assert ids["near_duplicates"] == Counter(CLEAN)
    assert (
        ids["mixing"].total() == pytest.approx(1.5 * len(CLEAN), abs=2)
        and max(ids["mixing"].values()) == 2
    )
    assert ids["packing"] == ids["mixing"]


@pytest.mark.parametrize(
    ("name", "kept"),
    [("toxicity", 4), ("near_duplicates", 4), ("mixing", 0), ("packing", 4)],
)
def test_stage_handles_corpus_of_null_and_blank_texts(spark, tmp_path, name, kept):
    documents = [(None, None), (1, ""), (2, " "), (2, " ")]
    data_dir = write_corpus_tables(
        tmp_path, documents=documents, labels=[(1, 1, 0), (2, 1, 0), (None, None, None)]
    )
    assert (
        len(
            dict(STAGES)[name](
                spark, read_corpus_table(spark, data_dir, "documents"), data_dir
            ).collect()
        )
        == kept
    )


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    packed = run(spark, write_corpus_tables(tmp_path))
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed.collect() == []

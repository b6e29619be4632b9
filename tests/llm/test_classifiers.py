"""Tests for the quality and toxicity classifiers on unseen text."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtally.llm import toxicity
from gridtally.llm.jobs import document_quality, document_toxicity
from gridtally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from gridtally.llm.quality import fit_quality_model, score_quality
from gridtally.llm.toxicity import fit_toxicity_model, score_toxicity
from gridtally.llm.training import SampleLimits, fit_on_sample
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INSULTS,
    THREATS,
    write_corpus_tables,
    junk,
    get_executed_plan,
    prose,
    read_sample_rows,
    insert_abusive_terms,
)

EDGE_CASE_ROWS = [(1, None), (2, ""), (None, " \n"), (3, "twice é😀"), (3, "twice é😀")]


def documents(spark, texts):
    return make_dataframe(spark, DOCS_SCHEMA, enumerate(map(" ".join, texts)))


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(0)
    labels = [int(index % 4 > 0) for index in range(200)]
    docs_df = documents(
        spark, [(prose if is_good else junk)(rng, 60) for is_good in labels]
    )
    return fit_quality_model(
        docs_df,
        make_dataframe(spark, "doc_id long, quality int", enumerate(labels)),
        steps=3000,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, texts, labels = random.Random(0), [], []
    for index in range(400):
        has_insult = index % 4 == 0
        has_threat = index % 5 == 0
        words = (
            insert_abusive_terms(rng, prose(rng, 40), INSULTS)
            if has_insult
            else prose(rng, 40)
        )
        texts.append(insert_abusive_terms(rng, words, THREATS) if has_threat else words)
        labels.append((index, has_insult, has_threat, has_insult or has_threat))
    labels_df = make_dataframe(
        spark, "doc_id long, insult boolean, threat boolean, toxic boolean", labels
    )
    return fit_toxicity_model(
        documents(spark, texts), labels_df, ["insult", "threat", "toxic"]
    )


def test_quality_model_separates_unseen_junk_from_prose_using_full_text(
    spark, quality_model
):
    rng = random.Random(1)
    high_quality = [prose(rng, 50) for _ in range(20)] + [
        junk(rng, 300) + prose(rng, 250_000)
    ]
    low_quality = [junk(rng, 50) for _ in range(20)] + [
        ["unheard"] * 50,
        prose(rng, 300) + junk(rng, 250_000),
    ]
    scores = [
        row.score
        for row in score_quality(
            documents(spark, high_quality + low_quality), quality_model
        )
        .drop("text")
        .collect()
    ]
    assert min(scores[: len(high_quality)]) > 0.7 > max(scores[len(high_quality) :])


def test_quality_scoring_handles_edge_case_rows(spark, quality_model):
    scored_rows = score_quality(
        make_dataframe(spark, DOCS_SCHEMA, EDGE_CASE_ROWS).withColumn(
            "score", F.lit("replaced")
        ),
        quality_model,
    ).collect()
    assert [row[:2] for row in scored_rows] == EDGE_CASE_ROWS and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert (
        scored_rows[0].score
        == scored_rows[1].score
        == scored_rows[2].score
        != scored_rows[3].score
        == scored_rows[4].score
    )


def test_detects_toxicity_categories_in_spelling_variants_and_at_end_of_long_text(
    spark, toxicity_model
):
    rng = random.Random(1)
    long_text = prose(rng, 100_000)
    texts = [
        long_text,
        [*long_text, *THREATS],
        ["“ZWURK,", "Xnarf!”"],
        ["zwurkest", "xnarfs"],
        [*INSULTS, *THREATS],
    ]
    scored_rows = (
        score_toxicity(documents(spark, texts), toxicity_model)
        .select("toxicity.*")
        .collect()
    )
    assert [[round(p) for p in row] for row in scored_rows] == [
        [0, 0, 0],
        [0, 1, 1],
        [1, 0, 1],
        [1, 0, 1],
        [1, 1, 1],
    ]


def test_distinct_words_sharing_a_stem_score_higher_than_a_repeated_word(spark):
    rng = random.Random(2)

    def make_text(stem_count: int) -> list[str]:
        return prose(rng, 30) + [f"zwurkz{suffix}" for suffix in prose(rng, stem_count)]

    stem_counts = [(0, 0, 0, 0, 0, 0, 1, 1, 2)[index % 9] for index in range(450)]
    labels_df = make_dataframe(
        spark,
        "doc_id long, toxic int",
        [(index, count // 2) for index, count in enumerate(stem_counts)],
    )
    model = fit_toxicity_model(documents(spark, map(make_text, stem_counts)), labels_df)
    scored_df = score_toxicity(
        documents(spark, [make_text(1), make_text(1) * 2, make_text(2), make_text(5)]),
        model,
    )
    assert [round(row.toxicity.toxic) for row in scored_df.collect()] == [0, 0, 1, 1]


def test_classifier_chain_uses_earlier_categories_as_features(spark, toxicity_model):
    assert not np.tril(toxicity_model.chain_weights).any()
    chain_only_model = replace(
        toxicity_model, term_weights=toxicity_model.term_weights * [1, 1, 0]
    )
    clean_row, insult_row = score_toxicity(
        documents(spark, [["baba"], INSULTS]), chain_only_model
    ).collect()
    assert insult_row.toxicity.toxic > 2 * clean_row.toxicity.toxic


def test_classifier_chain_trains_on_out_of_fold_predictions(monkeypatch):
    original_fit_link = toxicity._fit_link
    captured_predictions = []

    def fit_and_flag_training_rows(features, upstream_predictions, target, train_mask):
        captured_predictions.append(upstream_predictions.copy())
        return original_fit_link(
            features, upstream_predictions, target, train_mask
        )._replace(predicted=np.where(train_mask, 1.0, 0.25))

    monkeypatch.setattr(toxicity, "_fit_link", fit_and_flag_training_rows)
    texts = pa.array([f"zwurk {index}" for index in range(40)])
    labels = np.arange(40).reshape(-1, 1) % 2
    assert toxicity._fit_chain(
        texts, labels, ["toxic"], {"insult": ["Zwurk"]}, 4
    ).categories == ("insult", "toxic")
    assert captured_predictions[-1].tolist() == [[0.25]] * 40


def test_toxicity_scoring_handles_edge_case_rows(spark, toxicity_model):
    docs_df = make_dataframe(spark, DOCS_SCHEMA, EDGE_CASE_ROWS).withColumn(
        "toxicity", F.lit("replaced")
    )
    scored_rows = score_toxicity(docs_df, toxicity_model).collect()
    assert [row[:2] for row in scored_rows] == EDGE_CASE_ROWS
    assert (
        len({row.toxicity for row in scored_rows}) == 1
        and max(scored_rows[0].toxicity) < 0.1
    )


def test_scoring_is_single_pass_and_tolerates_invalid_utf8(
    spark, quality_model, toxicity_model
):
    docs_df = spark.range(2).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    for scored_df in (
        score_quality(docs_df, quality_model).filter("score >= 0"),
        score_toxicity(docs_df, toxicity_model).filter("toxicity.toxic >= 0"),
    ):
        assert get_executed_plan(scored_df).count(
            "ArrowEvalPython"
        ) == 1 and "Exchange" not in get_executed_plan(scored_df)
        assert len(scored_df.drop("text").collect()) == 2


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no rows", "odd rows"])
def test_scores_are_neutral_without_labels(spark, rows):
    docs_df = make_dataframe(spark, DOCS_SCHEMA, rows)
    labels_df = make_dataframe(
        spark, "doc_id long, quality int, toxic int", [(1, None, None)]
    )
    scored_df = score_toxicity(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)),
        fit_toxicity_model(docs_df, labels_df),
    )
    assert_rows_equal(
        scored_df.select("score", "toxicity.toxic"), [(0.5, 0.5)] * len(rows)
    )


def test_training_sample_deduplicates_texts_and_respects_limits(spark):
    rows = [
        *((i, "copied") for i in range(3)),
        (3, None),
        (4, "x" * 900),
        (5, "unmarked"),
        (None, "no id"),
    ]
    labels = [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, 1),
        (5, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    docs_df = make_dataframe(spark, DOCS_SCHEMA, rows)
    labels_df = make_dataframe(spark, "doc_id long, mark int", labels)

    def sample_to_dict(texts, targets) -> dict:
        return dict(zip(texts.to_pylist(), targets[:, 0], strict=True))

    assert fit_on_sample(
        docs_df, labels_df, ["mark"], SampleLimits(10, 1000), sample_to_dict
    ) == {"copied": 0, "": 1}
    imbalanced_df = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 50) AS mark"
    )
    assert (
        sorted(
            fit_on_sample(
                imbalanced_df,
                imbalanced_df,
                ["mark"],
                SampleLimits(20, 1000),
                sample_to_dict,
            ).values()
        )
        == [0] * 10 + [1] * 10
    )


def test_logistic_fit_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    dense = (rng.random((300, 12)) < 0.3).astype(float)
    targets = (rng.random(300) < sigmoid(dense @ rng.normal(0, 3, 12))).astype(int)
    weights = fit_logistic(
        SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape),
        targets,
        np.full(12, 0.1),
    )
    assert (
        np.abs(dense.T @ (sigmoid(dense @ weights) - targets) + 0.1 * weights).max()
        < 0.1
    )


@pytest.mark.parametrize(
    ("job", "decision", "label", "least_accuracy"),
    [
        (document_quality, "predicted", "quality", 0.99),
        (document_toxicity, "toxic", "toxic", 0.98),
    ],
)
def test_accuracy_on_held_out_sample_documents(
    spark, data_root, job, decision, label, least_accuracy
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_sample_rows(data_root / "sf0.1", "labels")
    }
    predictions = job(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row[decision] == true_labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= least_accuracy


def test_held_out_labels_and_other_columns_have_no_effect_on_quality_scores(
    spark, small_data, tmp_path
):
    baseline = document_quality(spark, small_data).collect()
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    original_labels = read_sample_rows(small_data, "labels")
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in original_labels
    ]
    minimal_docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(small_data, "documents")
    ]
    assert_rows_equal(
        document_quality(
            spark,
            write_corpus_tables(
                tmp_path, documents=minimal_docs[::-1], labels=flipped_labels
            ),
        ),
        baseline,
    )

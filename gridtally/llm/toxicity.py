"""Multi-label toxicity classification with a classifier chain.

Each category has a logistic regression model whose features are the words and word stems in a text, plus the
probabilities of the preceding categories (Read et al., "Classifier Chains for Multi-label Classification", 2011).
Training uses out-of-fold probabilities, so later models learn how reliable they are on unseen texts.
Fitting uses a bounded sample; scoring is a single pass without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import sanitise_utf8
from gridtally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from gridtally.llm.ragged import is_run_start
from gridtally.llm.training import SampleLimits, fit_on_sample
from gridtally.llm.words import (
    Words,
    hash_strings,
    limit_arrow_batch_size,
    iter_chunk_slices,
    release_memory,
    split_words,
)

DEFAULT_SAMPLE = SampleLimits(texts=8000, text_bytes=32 * 1024 * 1024)

# Common English words for each category of abuse. Only used to categorise texts that are already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "profanity": ("asshole", "bastard", "bitch", "crap", "damn", "fuck", "shit"),
    "threat": ("die", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_STEM_LENGTHS = (4, 6)
_L2_PENALTY = 0.05

# One word can match a predictive stem by chance, but two rarely do, so a second matching word is a separate term.
_WORDS_PER_STEM = 2

# Feature selection: a term must be this many times as frequent in the category's texts as in the others, and the
# difference must be statistically significant. A G statistic of 10.8 corresponds to the 0.1% level.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 10.8

# Terms with a G statistic below this are heavily regularised to avoid overitting to rare words.
_STRONG_G_STATISTIC = 15


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the sorted term hashes and for the preceding categories, with one column per category.

    Each hash has two rows in ``term_weights``: one for a text's first matching word, one for a second distinct word.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray
    biases: np.ndarray


class _DocumentTermMatrix(NamedTuple):
    """A sparse binary document-term matrix, stored as parallel arrays of text and term indices."""

    texts: np.ndarray
    terms: np.ndarray
    term_count: int


class _ChainStage(NamedTuple):
    """One category's fitted model and its predicted probabilities for every text in the sample."""

    terms: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float
    predicted: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    sample: SampleLimits = DEFAULT_SAMPLE,
    folds: int = 4,
) -> ToxicityModel:
    """Fit a chain that predicts the 0/1 ``categories`` columns of ``labels``, in order, from ``text`` in ``docs``.

    The last category should be the overall label. If finer-grained labels are unavailable, ``seed_words`` prepends
    one weakly labelled category per entry: texts that have the last label and contain one of the entry's words.

    ``sample`` limits the training sample; see ``fit_on_sample`` for how it is drawn and how null, duplicate and
    conflicting labels are handled. A category with no examples is predicted near 0; with no labels, all are 0.5.
    """
    if folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds")

    def fit(texts: pa.Array, label_matrix: np.ndarray) -> dict:
        return vars(
            _fit_chain(texts, label_matrix, categories, seed_words or {}, folds)
        )

    return ToxicityModel(**fit_on_sample(docs, labels, categories, sample, fit))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct with each category's probability, computed only from the full ``text``.

    A term counts once regardless of text length, so surrounding text doesn't dilute abuse. Null and empty texts
    score like any text with no known terms. Identical texts get identical scores, and duplicate rows are kept.
    Other columns pass through unchanged; an existing ``toxicity`` is replaced. Empty input gives empty output.
    """

    def score(texts: pa.Array) -> pa.Array:
        log_odds = np.tile(model.biases, (len(texts), 1))
        for chunk in iter_chunk_slices(texts):
            doc_terms = _build_document_term_matrix(
                *_extract_terms(texts[chunk]), model.terms
            )
            np.add.at(
                log_odds[chunk], doc_terms.texts, model.term_weights[doc_terms.terms]
            )
        release_memory()
        probabilities = np.zeros(log_odds.shape)
        for position, weights in enumerate(model.chain_weights.T):
            probabilities[:, position] = sigmoid(
                log_odds[:, position] + (probabilities * weights).sum(axis=1)
            )
        return pa.StructArray.from_arrays(list(probabilities.T), model.categories)

    fields = ", ".join(f"`{category}`: double" for category in model.categories)
    # Mark the UDF as nondeterministic so that filtering on the scores doesn't evaluate it twice.
    score_udf = F.arrow_udf(score, f"struct<{fields}>").asNondeterministic()
    return limit_arrow_batch_size(docs).withColumn(
        "toxicity", score_udf(sanitise_utf8("text"))
    )


def _fit_chain(
    texts: pa.Array,
    label_matrix: np.ndarray,
    categories: Sequence[str],
    seed_words: Mapping,
    folds: int,
) -> ToxicityModel:
    hashes, presence = _index_sample(texts)
    weak_labels = [
        label_matrix[:, -1] * _contains_any(words, hashes, presence, len(texts))
        for words in seed_words.values()
    ]
    targets = np.column_stack([*weak_labels, label_matrix])

    fold_ids = np.arange(len(texts)) % folds
    out_of_fold, links = np.zeros(targets.shape), []
    for position, target in enumerate(targets.T):
        earlier = out_of_fold[:, :position]
        links.append(_fit_link(presence, earlier, target, np.ones(len(texts), bool)))
        for fold in range(folds if position + 1 < targets.shape[1] else 0):
            held_out = fold_ids == fold
            out_of_fold[held_out, position] = _fit_link(
                presence, earlier, target, ~held_out
            ).predicted[held_out]
    return _build_model((*seed_words, *categories), hashes, links)


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenise into lowercase words without punctuation, and hash each distinct word and its stems."""
    words = split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN \n]+", " "))
    )
    hashes = hash_strings(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    stems = (
        np.where(
            lengths >= length,
            ~hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, length)),
            hashes,
        )
        for length in _STEM_LENGTHS
    )
    return words, np.stack([hashes, *stems])


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[is_run_start(sorted_values)]


def _build_document_term_matrix(
    words: Words, hashes: np.ndarray, known_hashes: np.ndarray
) -> _DocumentTermMatrix:
    """Build the matrix with two terms per known hash: a text's first matching word, and a second distinct one."""
    hash_indices = np.searchsorted(known_hashes, hashes)
    is_known = hash_indices < len(known_hashes)
    is_known[is_known] = known_hashes[hash_indices[is_known]] == hashes[is_known]
    # A word too short for a stem reuses its own hash, which must not count as a second match.
    is_known[1:] &= hashes[1:] != hashes[0]
    has_known_hash = is_known.any(axis=0)[words.codes]
    text_ids, codes = _unpack_pairs(
        _distinct(words.owners[has_known_hash] << 32 | words.codes[has_known_hash])
    )
    variants, positions = np.nonzero(is_known[:, codes])
    pairs = np.sort(
        text_ids[positions].astype(np.int64) << 32
        | hash_indices[variants, codes[positions]] * _WORDS_PER_STEM
    )
    pairs += ~is_run_start(pairs)
    return _DocumentTermMatrix(
        *_unpack_pairs(pairs[is_run_start(pairs)]), len(known_hashes) * _WORDS_PER_STEM
    )


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _index_sample(texts: pa.Array) -> tuple[np.ndarray, list[_DocumentTermMatrix]]:
    """Return the sample's sorted term hashes and its document-term matrices, one per chunk to save memory."""
    chunks = list(iter_chunk_slices(texts)) or [slice(0, 0)]
    known_hashes = np.empty(0, np.uint64)
    presence = []
    for chunk in chunks:
        known_hashes = _distinct(
            np.append(known_hashes, _extract_terms(texts[chunk])[1])
        )
    for chunk in chunks:
        doc_terms = _build_document_term_matrix(
            *_extract_terms(texts[chunk]), known_hashes
        )
        presence.append(doc_terms._replace(texts=doc_terms.texts + chunk.start))
        release_memory()
    return known_hashes, presence


def _find_occurrences(
    presence: list[_DocumentTermMatrix], term_mask: np.ndarray
) -> np.ndarray:
    """Return all occurrences of the terms in ``term_mask`` as two rows: text indices and term indices."""
    return np.hstack(
        [
            np.stack([chunk.texts, chunk.terms])[:, term_mask[chunk.terms]]
            for chunk in presence
        ]
    )


def _contains_any(
    words: Sequence[str],
    hashes: np.ndarray,
    presence: list[_DocumentTermMatrix],
    text_count: int,
) -> np.ndarray:
    is_seed = np.isin(hashes, hash_strings(pc.utf8_lower(pa.array(words, pa.string()))))
    return (
        np.bincount(
            _find_occurrences(presence, is_seed.repeat(_WORDS_PER_STEM))[0],
            minlength=text_count,
        )
        > 0
    )


def _compute_g_statistics(
    presence: list[_DocumentTermMatrix], positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Return each term's G statistic, or 0 unless its lift in the ``positive`` texts exceeds ``_MIN_LIFT``."""
    doc_freqs = np.zeros((2, presence[0].term_count), np.int32)
    for counts, class_mask in zip(doc_freqs, (positive, negative)):
        for chunk in presence:
            np.add.at(counts, chunk.terms[class_mask[chunk.texts]], np.int32(1))
    g_statistics = np.zeros(doc_freqs.shape[1])
    class_sizes = np.array([[positive.sum()], [negative.sum()]])
    seen = np.flatnonzero(doc_freqs[0])
    high_lift = seen[
        doc_freqs[0, seen] * class_sizes[1]
        > _MIN_LIFT * doc_freqs[1, seen] * class_sizes[0]
    ]
    observed = np.stack(
        [doc_freqs[:, high_lift], class_sizes - doc_freqs[:, high_lift]]
    )
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics[high_lift] = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    return g_statistics


def _fit_link(
    presence: list[_DocumentTermMatrix],
    earlier: np.ndarray,
    target: np.ndarray,
    trains: np.ndarray,
) -> _ChainStage:
    """Select terms and fit weights on the texts in the ``trains`` mask, then predict for all texts."""
    g_statistics = _compute_g_statistics(
        presence, trains & (target == 1), trains & (target == 0)
    )
    is_significant = g_statistics >= _MIN_G_STATISTIC
    terms, (rows, term_ids) = np.flatnonzero(is_significant), _find_occurrences(
        presence, is_significant
    )
    dense = np.column_stack([earlier, np.ones(len(target))])
    dense_rows, dense_columns = np.nonzero(dense)
    features = SparseMatrix(
        rows=np.concatenate([rows, dense_rows]),
        columns=np.concatenate(
            [np.searchsorted(terms, term_ids), len(terms) + dense_columns]
        ),
        values=np.concatenate([np.ones(len(rows)), dense[dense_rows, dense_columns]]),
        shape=(len(target), len(terms) + dense.shape[1]),
    )
    penalties = _L2_PENALTY + np.pad(
        (_STRONG_G_STATISTIC / g_statistics[terms]) ** 3, (0, dense.shape[1])
    )
    weights = fit_logistic(
        features._replace(values=features.values * trains[features.rows]),
        target,
        penalties,
    )
    return _ChainStage(
        terms,
        weights[: len(terms)],
        weights[len(terms) : -1],
        weights[-1],
        sigmoid(features.times(weights)),
    )


def _build_model(
    categories: tuple[str, ...], hashes: np.ndarray, links: Sequence[_ChainStage]
) -> ToxicityModel:
    hash_indices = _distinct(
        np.concatenate([link.terms for link in links]) // _WORDS_PER_STEM
    )
    terms = np.add.outer(
        hash_indices * _WORDS_PER_STEM, np.arange(_WORDS_PER_STEM)
    ).ravel()
    term_weights = np.zeros((len(terms), len(links)))
    chain_weights = np.zeros((len(links), len(links)))
    for position, link in enumerate(links):
        term_weights[np.searchsorted(terms, link.terms), position] = link.term_weights
        chain_weights[:position, position] = link.chain_weights
    biases = np.array([link.bias for link in links])
    return ToxicityModel(
        categories, hashes[hash_indices], term_weights, chain_weights, biases
    )

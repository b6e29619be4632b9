"""A fastText-style quality classifier based on supervised subword embeddings.

Every word, word bigram and character n-gram is hashed to a learned embedding. A word is represented by the mean of
its own embedding and those of its n-grams, and a text by the mean of its words and bigrams. A softmax layer maps
the result to probabilities of low and high quality (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). Training uses a bounded sample; scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import sanitise_utf8
from gridtally.llm.logistic import sigmoid
from gridtally.llm.ragged import lengths_to_offsets, take_lists
from gridtally.llm.training import SampleLimits, fit_on_sample
from gridtally.llm.words import (
    Words,
    extend_hashes,
    hash_strings,
    limit_arrow_batch_size,
    iter_chunk_slices,
    release_memory,
    split_words,
)

DEFAULT_SAMPLE = SampleLimits(texts=6000, text_bytes=24 * 1024 * 1024)

_BUCKET_BITS = 20
_LONGEST_GRAM = 4

# Bigrams of the same word twice share one embedding, so repetition is detected even for out-of-vocabulary words.
_DOUBLED_WORD_BUCKET = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained network, stored as per-bucket log-odds effects and a bias since it is linear up to the softmax."""

    effects: np.ndarray
    bias: float


class _Network(NamedTuple):
    """An embedding per hash bucket, and the softmax layer that maps a mean embedding to labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _NgramBuckets(NamedTuple):
    """Hashed features of a batch of texts: subword buckets per distinct word, and bigram buckets with text indices."""

    words: Words
    subwords: np.ndarray
    subword_bounds: np.ndarray
    pairs: np.ndarray
    pair_owners: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE,
    embedding_dim: int = 8,
    steps: int = 12_000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs.text`` using stochastic gradient descent.

    ``sample_limits`` caps the training sample. See ``fit_on_sample`` for how it is drawn and how null, duplicate
    and conflicting labels are handled. Each of the ``steps`` trains on one text. If the labelled texts contain no
    words, the model scores every text 0.5.
    """

    def fit(texts: pa.Array, targets: np.ndarray) -> tuple[np.ndarray, float]:
        examples = [
            (*bag, target)
            for bag, target in zip(_iter_feature_bags(texts), targets[:, 0])
            if len(bag[0])
        ]
        release_memory()
        rng = np.random.default_rng(seed)
        network = _Network(
            vectors=np.zeros((2**_BUCKET_BITS, embedding_dim), np.float32),
            output=rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
                np.float32
            ),
            bias=np.zeros(2, np.float32),
        )
        for step, sample_index in enumerate(rng.permutation(steps) if examples else ()):
            _sgd_step(
                network,
                *examples[sample_index % len(examples)],
                learning_rate * (1 - step / steps),
            )
        return network.vectors @ np.diff(network.output)[:, 0], float(
            np.diff(network.bias)[0]
        )

    return QualityModel(*fit_on_sample(docs, labels, ["quality"], sample_limits, fit))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the document is high quality, based only on its full ``text``.

    Null, empty or whitespace-only text has a zero embedding, so its score depends only on the model's bias.
    Identical texts get the same score, and all rows are kept, including duplicates. Other columns pass through
    unchanged, nulls included, but an existing ``score`` is overwritten. Empty input produces an empty result.
    """

    def score(texts: pa.Array) -> pa.Array:
        log_odds = np.full(len(texts), model.bias)
        for chunk in iter_chunk_slices(texts):
            log_odds[chunk] += _mean_effects(texts[chunk], model.effects)
        release_memory()
        return pa.array(sigmoid(log_odds))

    # Mark the UDF as nondeterministic so that a filter on the score doesn't evaluate it twice.
    score_udf = F.arrow_udf(score, "double").asNondeterministic()
    return limit_arrow_batch_size(docs).withColumn(
        "score", score_udf(sanitise_utf8("text"))
    )


def _sgd_step(
    network: _Network,
    buckets: np.ndarray,
    weights: np.ndarray,
    target: int,
    learning_rate: float,
) -> None:
    """Apply an SGD step on one text's cross-entropy, scaled so the mean embedding's update is length-independent."""
    embeddings = network.vectors.take(buckets, axis=0)
    mean = weights @ embeddings
    logits = mean @ network.output + network.bias
    error = np.exp(logits - np.logaddexp(*logits))
    error[target] -= 1
    network.vectors[buckets] = embeddings - np.outer(
        weights * (learning_rate / (weights @ weights)), network.output @ error
    )
    output_step = error * (0.1 * learning_rate / (1 + mean @ mean))
    network.output[:] -= np.outer(mean, output_step)
    network.bias[:] -= output_step


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def _extract_ngrams(texts: pa.Array) -> _NgramBuckets:
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary)
    first, second = words.codes[:-1], words.codes[1:]
    bigrams = np.where(
        first == second,
        _DOUBLED_WORD_BUCKET,
        _hash_to_bucket(extend_hashes(hashes[first], hashes[second])),
    )
    in_same_text = words.owners[:-1] == words.owners[1:]
    return _NgramBuckets(
        words,
        *_subword_buckets(words.vocabulary, hashes),
        bigrams[in_same_text],
        words.owners[1:][in_same_text],
    )


def _subword_buckets(
    vocabulary: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word and its character n-grams, with offsets. Spaces mark the word boundaries."""
    padded_text = " ".join(
        ["", *vocabulary.to_numpy(zero_copy_only=False), " " * _LONGEST_GRAM]
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    is_word_char = code_points != ord(" ")
    word_starts = np.flatnonzero(~is_word_char)[: len(vocabulary) + 1]
    char_count = word_starts[-1]

    # One row per start position. Column 0 holds whole words, and column n holds n-grams of n + 1 characters.
    buckets = np.empty((char_count, _LONGEST_GRAM), np.int32)
    is_valid = np.zeros((char_count, _LONGEST_GRAM), bool)
    buckets[word_starts[:-1], 0], is_valid[word_starts[:-1], 0] = (
        _hash_to_bucket(hashes),
        True,
    )
    ngram_hashes = code_points[:char_count]
    in_word = np.ones(char_count, bool)
    for shift in range(1, _LONGEST_GRAM):
        ngram_hashes = extend_hashes(
            ngram_hashes, code_points[shift : shift + char_count]
        )
        buckets[:, shift], is_valid[:, shift] = _hash_to_bucket(ngram_hashes), in_word
        in_word = in_word & is_word_char[shift : shift + char_count]
    return (
        buckets[is_valid],
        lengths_to_offsets(is_valid.ravel())[word_starts * _LONGEST_GRAM],
    )


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their weights in its mean embedding."""
    for chunk in iter_chunk_slices(texts):
        ngrams = _extract_ngrams(texts[chunk])
        text_indices = np.arange(1, chunk.stop - chunk.start)
        codes_by_text = np.split(
            ngrams.words.codes, np.searchsorted(ngrams.words.owners, text_indices)
        )
        bigrams_by_text = np.split(
            ngrams.pairs, np.searchsorted(ngrams.pair_owners, text_indices)
        )
        for codes, bigrams in zip(codes_by_text, bigrams_by_text):
            subwords, offsets = take_lists(
                ngrams.subwords, ngrams.subword_bounds, codes
            )
            weights = np.concatenate(
                [
                    np.repeat(1 / np.diff(offsets), np.diff(offsets)),
                    np.ones(len(bigrams)),
                ]
            )
            buckets, inverse = np.unique(
                np.concatenate([subwords, bigrams]), return_inverse=True
            )
            yield buckets, np.bincount(inverse, weights / weights.sum()).astype(
                np.float32
            )


def _mean_effects(texts: pa.Array, effects: np.ndarray) -> np.ndarray:
    ngrams = _extract_ngrams(texts)
    codes = ngrams.words.codes
    text_indices = ngrams.words.owners
    text_count = len(texts)
    subword_sums = np.add.reduceat(
        effects[ngrams.subwords], ngrams.subword_bounds[:-1], dtype=np.float64
    )
    word_effects = subword_sums / np.diff(ngrams.subword_bounds)
    totals = np.bincount(text_indices, word_effects[codes], text_count) + np.bincount(
        ngrams.pair_owners, effects[ngrams.pairs], text_count
    )
    return totals / np.maximum(
        2 * np.bincount(text_indices, minlength=text_count) - 1, 1
    )

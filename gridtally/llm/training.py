"""Single-task classifier training on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridtally.llm.expressions import sanitise_utf8, text_or_empty
from gridtally.llm.words import limit_arrow_batch_size, release_memory
from gridtally.workspace import checkpoint_and_measure

T = TypeVar("T")


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of texts and bytes of text in a training sample. Each class gets half."""

    texts: int
    text_bytes: int


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    limits: SampleLimits,
    fit: Callable[[pa.Array, np.ndarray], T],
) -> T:
    """Return the result of calling ``fit`` on a sample of full texts and their 0/1 label matrix.

    The sample is stratified by the last of ``label_columns``. Labels are joined to texts on ``doc_id``; rows with
    a null or non-binary label are ignored. Identical texts are deduplicated and labelled by majority vote, with
    ties resolved to 1. Texts are sampled in hash order, so the sample doesn't depend on row order, and only the
    sampled texts are shuffled. ``fit`` runs on an executor and must return plain values or arrays.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.concat_batches(list(batches))
        label_matrix = (
            sample["marks"]
            .flatten()
            .cast(pa.int64())
            .to_numpy()
            .reshape(-1, len(label_columns))
        )
        yield pa.record_batch(
            {"fitted": [pickle.dumps(fit(sample["text"], label_matrix))]}
        )
        release_memory()

    labels_by_key = _draw_sample(docs, labels, label_columns, limits)
    if not labels_by_key:
        return fit(
            pa.array([], pa.string()), np.empty((0, len(label_columns)), np.int64)
        )
    sample_labels = docs.sparkSession.createDataFrame(
        pa.table({"ticket": list(labels_by_key), "marks": list(labels_by_key.values())})
    )
    training_data = (
        docs.select(_sample_key(), "text")
        .join(F.broadcast(sample_labels), "ticket")
        .groupBy("ticket", "marks")
        .agg(F.min(sanitise_utf8("text")).alias("text"))
        .repartition(1)
        .sortWithinPartitions("ticket")
    )
    return pickle.loads(
        limit_arrow_batch_size(training_data)
        .mapInArrow(fit_partition, "fitted binary")
        .toArrow()["fitted"][0]
        .as_buffer()
    )


def _sample_key() -> Column:
    return F.xxhash64(text_or_empty("text")).alias("ticket")


def _draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    limits: SampleLimits,
) -> dict[int, list[bool]]:
    """Draw a stratified sample and return its labels, keyed by text hash."""
    aliases = [f"label_{index}" for index in range(len(label_columns))]
    numeric_labels = labels.select(
        "doc_id", *(F.col(column).cast("double") for column in label_columns)
    ).toDF("doc_id", *aliases)
    votes = (
        numeric_labels.filter(
            F.forall(F.array(*aliases), lambda label: label.isin(0, 1))
        )
        .groupBy("doc_id")
        .agg(*(F.sum(2 * F.col(name) - 1).alias(name) for name in aliases))
    )
    is_positive = F.element_at("marks", -1)
    class_filters = {"negative": ~is_positive, "positive": is_positive}
    candidates, class_sizes = checkpoint_and_measure(
        docs.select(
            "doc_id",
            _sample_key(),
            F.octet_length(text_or_empty("text")).alias("bytes"),
        )
        .distinct()
        .join(votes, "doc_id")
        .groupBy("ticket")
        .agg(
            F.max("bytes").alias("bytes"),
            F.array(*(F.sum(name) >= 0 for name in aliases)).alias("marks"),
        ),
        **{name: F.count_if(condition) for name, condition in class_filters.items()},
    )

    labels_by_key = {}
    for name, condition in class_filters.items():
        remaining_bytes = limits.text_bytes // 2
        for row in _take_smallest_keys(
            candidates.filter(condition), class_sizes[name], limits.texts // 2
        ):
            if row.bytes <= remaining_bytes:
                labels_by_key[row.ticket] = row.marks
                remaining_bytes -= row.bytes
    return labels_by_key


def _take_smallest_keys(
    candidates: DataFrame, candidate_count: int, limit: int
) -> list[Row]:
    """Collect the ``limit`` rows with the smallest sample keys.

    Keys are uniformly distributed, so those far above the expected cutoff are filtered out first. Otherwise every
    task would send ``limit`` rows.
    """
    fraction = (2 * limit + 100) / max(candidate_count, 1)
    return (
        candidates.filter(F.col("ticket") / 2.0**64 + 0.5 <= fraction)
        .orderBy("ticket")
        .take(limit)
    )

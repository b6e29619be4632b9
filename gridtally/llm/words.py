"""Vectorised tokenisation and word hashing within a task."""

import ctypes
import platform
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gridtally.llm.ragged import lengths_to_offsets

# Bytes of text a task processes at a time. The intermediate arrays use about thirty times as much memory.
CHUNK_BYTES = 1024 * 1024

# Bytes of text per Arrow batch that Spark sends to Python.
BATCH_BYTES = 3 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in order: ``codes`` indexes ``vocabulary``, and ``owners`` holds text indices."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless it is already configured, and return ``docs``.

    Spark's default batches hold tens of megabytes of text in off-heap buffers that are rarely released to the
    operating system. The setting must persist after this call because it is read when a job runs.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return docs


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices that cover ``texts`` within the limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_in_budget = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right"))
            - 1
            - start
        )
        stop = start + max(1, min(rows_in_budget, max_rows or rows_in_budget))
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_word)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_ids.to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def extend_hashes(hashes: np.ndarray, next_items: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending one item. The high bits are the best mixed."""
    return (
        (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER + next_items
    ) * _ODD_MULTIPLIER

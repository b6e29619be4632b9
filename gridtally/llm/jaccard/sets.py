"""Build each document's shingle set, keeping only the shingles shared with another document, rarest first.

A shingle unique to one document contributes to no intersection, so the join needs only each set's size and its
shared shingles. Most documents share too few shingles to match any other and are pruned here.

Document frequencies are exact. Each task pre-aggregates a block of documents and requests the frequency of each
distinct shingle once, sending its local count. Even a shingle found in a third of the corpus therefore costs only
one entry per block. Entries are bit-packed: the high 52 bits hold the shingle hash, and the low 12 bits hold the
document's index within its block.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import sanitise_utf8, text_or_empty
from gridtally.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    is_run_start,
    to_binary,
)
from gridtally.llm.tables import get_shuffle_partitions
from gridtally.llm.words import (
    extend_hashes,
    hash_strings,
    limit_arrow_batch_size,
    iter_chunk_slices,
    release_memory,
    split_words,
)

_OWNER_BITS = 12
_OWNER_MASK = np.uint64(2**_OWNER_BITS - 1)
_HASH_BITS = 64 - _OWNER_BITS

# Shared shingles store their log-quantised frequency in the bits above the hash, with this many steps per doubling.
_STEPS_PER_DOUBLING = 4

_TEXT_BYTES_PER_BLOCK = 4 * 1024 * 1024
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024

_DOCUMENT_SCHEMA = "doc_id: long, text_hash: long, row_id: long, n_shingles: long"
_MESSAGE_SCHEMA = f"bucket long, block long, balance long, entries binary, counts binary, documents array<struct<{_DOCUMENT_SCHEMA}>>"
_MESSAGE_COLUMNS = ["bucket", "block", "balance", "entries", "counts", "documents"]


def find_shared_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with the shingles it shares with other documents.

    The columns are ``doc_id``, ``text_hash``, a unique ``row_id``, ``n_shingles``, ``shared`` and ``profile``, a
    digest of the set size and the shared shingles. If a document shares too few shingles to reach ``threshold``
    with any other, ``profile`` is null and ``shared`` is empty.
    """
    text_bytes = docs.select(
        F.zeroifnull(F.sum(F.octet_length(text_or_empty("text"))))
    ).first()[0]
    num_buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        text_bytes // _TEXT_BYTES_PER_BUCKET,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_chunk_slices(
                batch["text"], _TEXT_BYTES_PER_BLOCK, max_rows=2**_OWNER_BITS
            ):
                yield from _build_frequency_requests(
                    batch[block_slice], width, num_buckets
                )
        release_memory()

    def assemble_sets(messages: pa.Table) -> pa.Table:
        documents = _assemble_shingle_sets(messages, threshold)
        release_memory()
        return documents

    return (
        limit_arrow_batch_size(docs)
        .select(
            F.col("doc_id").cast("long"),
            text_hash().alias("text_hash"),
            F.monotonically_increasing_id().alias("row_id"),
            sanitise_utf8("text").alias("text"),
        )
        .mapInArrow(build_requests, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_resolve_frequency_requests, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            assemble_sets, f"{_DOCUMENT_SCHEMA}, shared: array<long>, profile: string"
        )
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id``."""
    return F.xxhash64(text_or_empty("text"))


def document_frequency(shingle: Column) -> Column:
    """Decode the approximate document frequency of a shared shingle."""
    return F.pow(2, F.shiftright(shingle, _HASH_BITS) / _STEPS_PER_DOUBLING)


def _entries(texts: pa.Array, width: int) -> np.ndarray:
    """Return the sorted, distinct packed entries for a block."""
    return np.sort(
        np.concatenate(
            [
                _build_chunk_entries(texts[chunk], width) + chunk.start
                for chunk in iter_chunk_slices(texts)
            ]
        )
    )


def _build_chunk_entries(texts: pa.Array, width: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.pad(hash_strings(words.vocabulary)[words.codes], (0, width))
    num_words = len(words.codes)
    words_remaining = np.cumsum(np.bincount(words.owners))[words.owners] - np.arange(
        num_words
    )
    shingles = word_hashes[:num_words]
    for offset in range(1, width):
        shingles = extend_hashes(
            shingles,
            word_hashes[offset : offset + num_words] * (words_remaining > offset),
        )
    entries = shingles & ~_OWNER_MASK | words.owners.astype(np.uint64)
    entries = np.sort(entries[(words_remaining >= width) | is_run_start(words.owners)])
    return entries[is_run_start(entries)]


def _owner_indices(entries: np.ndarray) -> np.ndarray:
    return (entries & _OWNER_MASK).astype(np.int64)


def _build_frequency_requests(
    documents: pa.RecordBatch, width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's header and one frequency request per hash bucket.

    Requests hold the first entry of each shingle, and the header holds the remaining entries. ``balance`` is a
    checksum that sums to zero over a block's messages, used later to verify that they come from the same read.
    """
    entries = _entries(documents["text"], width)
    block_id = documents["row_id"][0].as_py()
    is_first = is_run_start(entries >> _OWNER_BITS)
    first_entries = entries[is_first]
    counts = np.diff(np.flatnonzero(is_first), append=len(entries)).astype(np.uint16)
    bucket_ids = ((first_entries >> 32) * num_buckets >> 32).astype(np.int64)
    starts = np.flatnonzero(is_run_start(bucket_ids))
    offsets = np.append(starts, len(first_entries))
    checksums = np.add.reduceat((first_entries >> 36).astype(np.int64), starts)

    sizes = np.bincount(_owner_indices(entries), minlength=len(documents))
    doc_metadata = (
        documents.drop_columns("text")
        .append_column("n_shingles", pa.array(sizes))
        .to_struct_array()
    )
    metadata_list = pa.ListArray.from_arrays([0, len(documents)], doc_metadata)
    header = [
        [~block_id],
        [block_id],
        [-checksums.sum()],
        [entries[~is_first].tobytes()],
        [b""],
        metadata_list,
    ]
    yield pa.record_batch(header, _MESSAGE_COLUMNS)
    payload = [
        to_binary(first_entries, offsets),
        to_binary(counts, offsets),
        pa.nulls(len(starts), metadata_list.type),
    ]
    yield pa.record_batch(
        [bucket_ids[starts], np.full(len(starts), block_id), checksums, *payload],
        _MESSAGE_COLUMNS,
    )


def _resolve_frequency_requests(messages: pa.Table) -> pa.Table:
    """Filter each request to its shared shingles and attach their frequencies. Headers pass through unchanged."""
    if messages["documents"].null_count == 0:
        return messages
    entries, offsets = from_binary(messages["entries"], np.uint64)
    counts, _ = from_binary(messages["counts"], np.uint16)
    _, shingle_codes = np.unique(entries >> _OWNER_BITS, return_inverse=True)
    frequencies = np.bincount(shingle_codes, counts)[shingle_codes]
    is_shared = frequencies > 1
    log_frequencies = np.rint(
        np.log2(frequencies[is_shared]) * _STEPS_PER_DOUBLING
    ).astype(np.uint8)
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    response_cols = {
        "entries": to_binary(entries[is_shared], shared_offsets),
        "counts": to_binary(log_frequencies, shared_offsets),
    }
    return pa.table(
        {name: response_cols.get(name, messages[name]) for name in _MESSAGE_COLUMNS}
    )


def _assemble_shingle_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Rebuild the per-document shingle sets from a block's header and frequency responses."""
    messages = messages.sort_by("bucket")
    header, responses = messages[:1], messages[1:]
    if header["documents"].null_count or pc.sum(messages["balance"]).as_py():
        raise RuntimeError(
            "The documents came in another order when a task was repeated; store them first"
        )
    documents = pa.Table.from_struct_array(pc.list_flatten(header["documents"]))
    sizes = documents["n_shingles"].to_numpy()

    first_entries = from_binary(responses["entries"], np.uint64)[0]
    log_frequencies = from_binary(responses["counts"], np.uint8)[0]
    remaining_entries = from_binary(header["entries"], np.uint64)[0]
    entries = np.append(first_entries, remaining_entries)
    log_frequencies = np.append(
        log_frequencies,
        log_frequencies[np.searchsorted(first_entries, remaining_entries) - 1],
    )
    doc_indices = _owner_indices(entries)
    shared_sizes = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (sizes > 0) & (
        shared_sizes * threshold.denominator >= sizes * threshold.numerator
    )

    entry_mask = is_candidate[doc_indices]
    shingles = (
        log_frequencies[entry_mask].astype(np.uint64) << _HASH_BITS
        | entries[entry_mask] >> _OWNER_BITS
    ).astype(np.int64)
    shingles, offsets = shingles[
        np.lexsort((shingles, doc_indices[entry_mask]))
    ], lengths_to_offsets(shared_sizes * is_candidate)
    profiles = [
        (
            hashlib.blake2b(
                np.append(size, shingles[start:stop]), digest_size=16
            ).hexdigest()
            if stop > start
            else None
        )
        for size, start, stop in zip(sizes, offsets, offsets[1:])
    ]
    shared = pa.ListArray.from_arrays(offsets.astype(np.int32), shingles)
    return documents.append_column("shared", shared).append_column(
        "profile", pa.array(profiles, pa.string())
    )

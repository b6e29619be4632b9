"""Pack tokenized documents into fixed-length training sequences.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan is built from the length histogram alone, so its size depends on the sequence
length rather than the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import sanitise_utf8
from gridtally.llm.offsets import shuffle_position, with_offsets
from gridtally.llm.ragged import lengths_to_offsets, parent_indices, to_binary
from gridtally.llm.tables import materialise_to_parquet
from gridtally.llm.tokens import TOKEN_ID, WordwiseTokenizer, word_start_mask
from gridtally.llm.words import (
    limit_arrow_batch_size,
    iter_chunk_slices,
    release_memory,
)

# The lengths of a sequence's pieces, longest first.
Pattern = tuple[int, ...]

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, stop_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of up to ``sequence_length`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` JSON file. Returns ``doc_id``, ``start`` (the piece's token
    offset in the document), ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian 32-bit integers).

    Null or empty text produces one piece containing only ``end_id``. Text is never truncated. Every row counts as a
    document, even if its ``doc_id`` is null or duplicated. Extra columns are ignored, and empty input produces no
    pieces. As in ``tokenizers`` itself, a special token's string within a text is encoded as that token.
    """
    is_word_start = word_start_mask(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordwiseTokenizer(tokenizer_json, is_word_start)
            for chunk in iter_chunk_slices(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _build_pieces_batch(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    sequence_length,
                )
            release_memory()
        del tokenizer
        release_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``. Other columns pass
    through, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are
    assigned in a deterministic pseudo-random order. Duplicate rows each get their own slot, and empty input
    produces an empty result.
    """
    pieces = materialise_to_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {sequence_length}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, sequence_length)),
        _SLOTS_SCHEMA,
    )

    keyed = pieces.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    ranked = with_offsets(
        keyed,
        "rank",
        ["length"],
        shuffle_position("doc_id", "start"),
        ["doc_id", "start"],
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("per_sequence")
    )
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("stop_rank")))
        .select(
            F.col("piece")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("piece")
        )
        .select("piece.*")
    )


def assemble_sequences(
    packed: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces in order.

    A sequence is padded to ``sequence_length`` unless its length is a power of two, which already batches well.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    pad_length = F.when(F.bit_count("used") == 1, 0).otherwise(
        sequence_length - F.col("used")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_ID).tobytes().hex()), pad_length.cast("int")
        )
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_bytes, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], sequence_length: int
) -> dict[Pattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Lengths are processed longest first and always added to the shortest packs. Each length splits at most one
    pattern and creates at most two, so there are no more than ``3 * sequence_length`` patterns.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= sequence_length:
                pack_length, pattern, count = heapq.heappop(packs)
                extended_count = min(count, remaining)
                if extended_count < count:
                    heapq.heappush(
                        packs, (pack_length, pattern, count - extended_count)
                    )
                heapq.heappush(
                    packs, (pack_length + length, (*pattern, length), extended_count)
                )
                remaining -= extended_count
            else:
                pieces_per_pack = min(sequence_length // length, remaining)
                new_pack_count, remaining = divmod(remaining, pieces_per_pack)
                heapq.heappush(
                    packs,
                    (
                        pieces_per_pack * length,
                        (length,) * pieces_per_pack,
                        new_pack_count,
                    ),
                )
    plan = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        plan[pattern] += count
    return dict(plan)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // sequence_length))
    doc_indices = parent_indices(piece_offsets)
    starts = (
        np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ) * sequence_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        to_binary(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each length in each pattern."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, count in plan.items():
        offset = 0
        for length, repeats in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * count,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += repeats * count
            offset += repeats * length
        first_sequence += count
    column_names = [field.split()[0] for field in _SLOTS_SCHEMA.split(", ")]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridtally.llm import tokens
from gridtally.llm.jobs import packed_pieces
from gridtally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from tests.building import make_dataframe
from tests.llm.corpus import DOCS_SCHEMA, read_sample_rows

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000ab1'é字😀<!\x00",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [*".,\nZÿ×ßλЖ\u0301", " the", "..."]


@cache
def definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def both_tokenizers(name: str) -> tuple[Tokenizer, tokens.WordwiseTokenizer]:
    tokenizer_json = definition(name)
    return Tokenizer.from_str(tokenizer_json), tokens.WordwiseTokenizer(
        tokenizer_json, tokens.word_start_mask(tokenizer_json)
    )


def plain_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return both_tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_wordwise_tokenizer_matches_reference_on_common_alphabets():
    texts = [
        f"{char} a{char}b {char}{char}.\n{char}," for char in map(chr, range(0x530))
    ]
    ids, offsets = both_tokenizers("byte_bpe_50k.json")[1].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


@pytest.mark.parametrize("added", ["ello", "o.w", "d\nh"])
def test_added_token_matches_within_words_and_across_word_boundaries(added):
    tokenizer = Tokenizer.from_str(definition())
    text = "say hello.world\nhello, again"
    tokenizer.add_tokens([added])
    wordwise = tokens.WordwiseTokenizer(
        tokenizer.to_str(), tokens.word_start_mask(tokenizer.to_str())
    )
    assert (
        wordwise.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoding_is_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    for text in ("one two one", "two three"):
        assert both_tokenizers("byte_bpe_50k.json")[1].encode(pa.array([text]))[
            0
        ].tolist() == plain_ids(text)


@given(st.lists(st.integers(1, 24), max_size=200))
def test_histogram_packing_matches_sequential_packing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs = sorted(
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 24
            else [length, *packs]
        )
    patterns = list(Counter(shortest_pack_first(Counter(lengths), 24)).elements())
    assert sorted(map(sum, patterns)) == packs
    assert sorted(length for pattern in patterns for length in pattern) == sorted(
        lengths
    )


def test_packing_plan_size_is_bounded_regardless_of_piece_count():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**12, 1024).tolist(), 1)
    )
    assert len(shortest_pack_first(histogram, 1024)) <= 3 * 1024


def test_job_packs_every_token_once_with_little_padding(spark, medium_data):
    ids = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in read_sample_rows(medium_data, "documents")
    }
    pieces = packed_pieces(spark, medium_data).collect()
    token_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)


def test_edge_case_documents_round_trip_through_packing(spark, as_if_large):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long é😀 " * 700),
        (5, " a" * 11),
    ]
    pieces = tokenize_and_split(
        make_dataframe(spark, DOCS_SCHEMA, rows).withColumn("length", F.lit("mine")),
        definition(),
        12,
        end_id=0,
    )
    packed = pack_pieces(
        pieces.withColumns({"offset": F.lit("replaced"), "rank": F.lit("mine")}), 12
    )
    sorted_pieces = sorted(packed.collect(), key=lambda piece: piece.start)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed, 12, 7).collect()
    }

    unpacked_ids = defaultdict(list)
    for piece in sorted_pieces:
        assert piece.rank == "mine"
        unpacked_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert unpacked_ids == {
        doc_id: [*plain_ids(text), 0] * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    for sequence_id, length in enumerate(get_sequence_lengths(sorted_pieces)):
        assert sequences[sequence_id][length:].tolist() == [7] * (
            0 if length.bit_count() == 1 else 12 - length
        )


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                make_dataframe(spark, DOCS_SCHEMA, []), definition(), 8, 0
            ),
            8,
        ).collect()
        == []
    )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_dataframe(
                spark,
                "doc_id long, start long, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )

"""Token ids for many texts at once, inside a task, from a ``tokenizers`` definition."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from gridtally.llm.ragged import lengths_to_offsets, from_binary, take_lists, to_binary
from gridtally.llm.words import iter_chunk_slices, release_memory

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_BYTES = 16 * 1024 * 1024
_BYTES_PER_CALL = 16 * 1024
_PLAIN_WORDS_PER_CALL = 64

# The first bytes of the UTF-8 forms of all white space and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Latin, Greek or Cyrillic letters, perhaps after a space. The standard split leaves such a word in one piece.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"

# A byte-level vocabulary writes each visible byte as itself, and the others as the code points from 256 on.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_CODE_POINT = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")

# No UTF-8 text has this byte.
_SEPARATOR_BYTE = 0xFF


def word_start_mask(definition: str) -> np.ndarray:
    """For each byte, whether the tokenizer is sure to start a new token at a space or line feed that it follows.

    That is known only of the standard byte-level split. Other tokenizers get their texts uncut.
    """
    settings = json.loads(definition)
    split = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    standard = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split["add_prefix_space"]
    )
    spans_cuts = any(
        token["lstrip"] or token["rstrip"] or set(" \n.,") & set(token["content"])
        for token in added
    )
    leads = np.full(256, standard and settings["normalizer"] is None and not spans_cuts)
    leads[
        _WHITESPACE_LEAD_BYTES + [token["content"].encode()[0] for token in added]
    ] = False
    return leads


class WordwiseTokenizer:
    """Gives the ids that the tokenizer gives for whole texts, but asks it only once about each distinct word."""

    def __init__(self, definition: str, leads: np.ndarray):
        # A task has one core, so a pool of threads would only add waiting.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _without_pre_tokenizer(self._tokenizer) if leads.any() else None
        self._leads = leads
        self._forget()
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without special tokens added, and the bounds between the texts."""
        content, text_bounds = from_binary(texts, np.uint8)
        cuts = self._cuts(content, text_bounds)
        words = to_binary(content, cuts).dictionary_encode()
        entries = self._entries(words.dictionary)[words.indices.to_numpy()]
        ids, word_bounds = take_lists(self._ids, self._bounds, entries)
        return ids, word_bounds[np.searchsorted(cuts, text_bounds)]

    def _cuts(self, content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Places that no token spans: before a word's space, around its line feed, and before its comma or point."""
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[text_bounds] = True
        if self._leads.any():
            spaces, feeds = (np.flatnonzero(content[:-1] == ord(gap)) for gap in " \n")
            spaces, feeds = (
                gaps[self._leads[content[gaps + 1]]] for gaps in (spaces, feeds)
            )
            before_marks = np.flatnonzero(
                (content[1:] == ord(",")) | (content[1:] == ord("."))
            )
            for places in (
                spaces,
                feeds,
                feeds + 1,
                before_marks[_IS_LETTER[content[before_marks]]] + 1,
            ):
                is_cut[places] = True
        return np.flatnonzero(is_cut)

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.empty(0, TOKEN_ID),
            np.zeros(1, np.int64),
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words is remembered, once the new ones have been added."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        found = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[found[found >= 0]] = np.flatnonzero(found >= 0)

        new = np.flatnonzero(entries < 0)
        looks_plain = pc.match_substring_regex(
            words.take(new).cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = looks_plain.to_numpy(zero_copy_only=False) & (
            self._merger is not None
        )
        for chosen, encode in (
            (new[is_plain], self._encode_plain),
            (new[~is_plain], self._encode_any),
        ):
            entries[chosen] = len(self._words) + np.arange(len(chosen))
            self._remember(words.take(chosen), *encode(words.take(chosen)))
        return entries

    def _remember(self, words: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(self._bounds, len(self._ids) + bounds[1:])
        self._ids = np.append(self._ids, ids)

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, TOKEN_ID)]
        lengths = [np.empty(0, np.int64)]
        for part in iter_chunk_slices(words, _BYTES_PER_CALL):
            strings = (
                words[part].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words that need no splitting are merged many in a row, each followed by a symbol that merges with none."""
        content, bounds = from_binary(words, np.uint8)
        symbols = (
            _BYTE_TO_CODE_POINT[np.insert(content, bounds[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (bounds[:-1] + np.arange(len(words)))[::_PLAIN_WORDS_PER_CALL].tolist()
        parts = [np.empty(0, TOKEN_ID)]
        for start, stop in zip(starts, [*starts[1:], None]):
            parts.append(
                np.array(
                    self._merger.encode_batch_fast([symbols[start:stop]])[0].ids,
                    TOKEN_ID,
                )
            )
        divided = np.concatenate(parts)
        ends = np.flatnonzero(
            divided == self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))
        )
        return np.delete(divided, ends), np.append(0, ends - np.arange(len(ends)))


def _without_pre_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """The tokenizer without its splitting, which takes most of its time; None if plain words could need that."""
    model = tokenizer.model
    divider = chr(_SEPARATOR_BYTE)
    if not isinstance(model, BPE) or model.dropout or model.ignore_merges:
        return None
    marks_edges = model.continuing_subword_prefix or model.end_of_word_suffix
    adds_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    divides = [
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if divider in token
    ] == [divider]
    return Tokenizer(model) if divides and not marks_edges and not adds_words else None

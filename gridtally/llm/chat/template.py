"""Chat templates for rendering turns as training text with a loss mask, and parsing both back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import evaluate_once, text_or_empty

_PAGE_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    The three markers and the ``reserved`` strings are escaped in roles and text by inserting a backslash after their
    first character. Existing backslashes are doubled. This prevents turn injection and keeps escaping reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    # Special tokens used by other common templates and tokenizers.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "A control string needs at least two characters, and no backslash"
            )
        suffixes = [
            marker[start:] for marker in markers for start in range(len(marker))
        ]
        overlaps = sum(
            suffix.startswith(marker) or marker.startswith(suffix)
            for suffix in suffixes
            for marker in markers
        )
        if overlaps > len(markers):
            raise ValueError("The markers of a turn must not be able to overlap")

    def escape(self, text: Column) -> Column:
        """Escape all special tokens and backslashes in ``text``."""
        tokens = (self.opening, self.separator, self.closing, *self.reserved)
        first_chars = re.escape("".join(sorted({token[0] for token in tokens})))
        lookarounds = "|".join(
            f"(?<={re.escape(token[0])})(?={re.escape(token[1:])})" for token in tokens
        )
        return F.regexp_replace(
            text, rf"[\\{first_chars}](?:(?<=\\)|{lookarounds})", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted``, the rendered text of each row's ``turns``, and ``loss_spans``, the ranges to train on.

    Each turn of the trained role gets one span (zero-based ``start`` and ``length``, in code points) covering its
    text, excluding markers. A null role or text is treated as an empty string. Empty ``turns`` produce an empty
    string, and null ``turns`` produce nulls. Text is not truncated, and rows and turns are not filtered or
    deduplicated. Other columns pass through unchanged, including nulls, unless they share a name with an output
    column. Empty input returns an empty DataFrame.
    """

    def escape_turn(turn: Column) -> Column:
        role = text_or_empty(turn["role"])
        text = text_or_empty(turn["text"])
        header = F.concat(
            F.lit(template.opening), template.escape(role), F.lit(template.separator)
        )
        is_trained_role = role == template.trained_role
        return F.struct(
            header.alias("head"),
            template.escape(text).alias("body"),
            is_trained_role.alias("trained"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], with_span).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(template.closing)).alias("end"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    spans = F.aggregate(
        "escaped", F.struct(F.lit(0).alias("end"), empty_spans.alias("spans")), add_span
    )["spans"]
    rendered = F.transform(
        "escaped",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.closing)),
    )
    row = (
        F.col("row")
        .withField("formatted", F.array_join(rendered, ""))
        .withField("loss_spans", spans)
    )
    escaped_chats = chats.select(
        F.transform("turns", escape_turn).alias("escaped"), F.struct("*").alias("row")
    )
    return escaped_chats.select(row.alias("row")).select("row.*")


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text back into turns (``role``, ``text``)."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substr(
            F.substring_index(rendered, template.separator, 1),
            F.lit(len(template.opening) + 1),
        )
        text = F.substring_index(rendered, template.separator, -1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.closing)), ""), parse_turn
    )


def extract_loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """Extract the text covered by ``spans``, unescaped and concatenated without a separator."""

    # Indexing by code point scans from the start of the string, so split the text into fixed-size pages first.
    def extract_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span["start"] / _PAGE_SIZE) + 1
        page_count = F.floor(span["length"] / _PAGE_SIZE) + 2
        page_text = F.array_join(
            F.slice(pages, first_page.cast("int"), page_count.cast("int")), ""
        )
        return ChatTemplate.unescape(
            F.substr(page_text, span["start"] % _PAGE_SIZE + 1, span["length"])
        )

    paged = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    return evaluate_once(
        paged,
        lambda pages: F.array_join(
            F.transform(spans, lambda span: extract_span(pages, span)), ""
        ),
    )

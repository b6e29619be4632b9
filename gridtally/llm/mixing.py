"""Mix sources to target weights, interleaved so that any contiguous range of the mix stays close to those weights.

Each source's documents are reshuffled every epoch to form a word stream, which is split into fixed-size blocks.
The van der Corput sequence, mapped through the sources' cumulative shares, assigns a source to each slot.
Sources, slots and documents all stay in DataFrames, so none of them is limited by driver memory.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import is_finite
from gridtally.llm.expressions import text_or_empty, word_count
from gridtally.llm.offsets import shuffle_position, with_offsets
from gridtally.llm.tables import materialise_to_parquet
from gridtally.operators.joins import LookupTable
from gridtally.operators.ordering import with_positions
from gridtally.workspace import checkpoint

_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


class MixPlan(NamedTuple):
    """The plan for a source mix. Neither DataFrame contains document text.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``text_hash``, its ``size`` in words, its
    source's ``source_size`` and ``target``, and the number of words ``taken`` from it, including repeats.

    ``spans`` describes the layout of the mix. Each row places ``words`` words of a document, starting at
    ``first_word``, at ``offset`` in the block assigned to ``slot``. ``epoch`` is the pass over the source that the
    span comes from. All indices are zero-based.
    """

    documents: DataFrame
    spans: DataFrame


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = with_positions(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.asc_nulls_last("source")],
    )
    return sources.select(
        "source",
        F.lit(list(weight_cycle))[
            (F.col("position") % len(weight_cycle)).cast("int")
        ].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_share`` of the corpus word count across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed to the other
    sources. Each source contributes exactly its target, rounded to a whole word, so its last block may be partial
    and its last document truncated.

    Null or empty text has size 0, and long text spans multiple blocks. A null source is treated as its own source,
    and a source without a positive weight contributes nothing. Every row counts as a document, including duplicates
    and rows with a null ``doc_id``. The mix is deterministic for the same rows and ``seed``, regardless of row
    order. Extra columns are ignored, and empty input produces an empty plan.
    """
    if total_share < 0 or max_repeats < 1 or block_words < 1:
        raise ValueError(
            "The share can't be negative, and the repeats and the block size must be at least 1"
        )
    row_id = F.monotonically_increasing_id().alias("row_id")
    doc_sizes = materialise_to_parquet(
        docs.select(*_document_key(), word_count("text").alias("size"), row_id)
    )

    quotas = (
        _compute_source_targets(doc_sizes, weights, total_share, max_repeats)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", _integer_divide(F.col("quota") + block_words - 1, block_words)
        )
    )
    block_ranges = with_offsets(
        quotas, "first_block", [], shuffle_position("source"), ["source"], "blocks"
    )
    sources = LookupTable(
        block_ranges, ["source"], blocks=F.zeroifnull(F.sum("blocks"))
    )
    documents = sources.attach(doc_sizes)

    spans = _compute_block_spans(documents, max_repeats, block_words, seed).join(
        _schedule_blocks(sources), "block"
    )
    words_taken = spans.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return MixPlan(
        documents.join(words_taken, "row_id", "left").select(
            *_DOCUMENT_KEY,
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        ),
        spans.select("slot", "offset", *_DOCUMENT_KEY, "epoch", "first_word", "words"),
    )


def resample_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the mix uses it, rounded to a whole document.

    Documents with no words are dropped. Usage is averaged across duplicate rows.
    """
    repeat_count = (
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times")
    )
    repeats_by_doc = (
        mix.documents.groupBy(*_DOCUMENT_KEY)
        .agg(repeat_count)
        .filter(F.col("times") > 0)
    )
    joined = LookupTable(repeats_by_doc, _DOCUMENT_KEY).attach(
        docs.select(*_document_key(), F.struct("*").alias("row"))
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )


def _document_key() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source").cast("string"),
        F.xxhash64(text_or_empty("text")).alias("text_hash"),
    ]


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source`` by water-filling until no more sources hit their cap."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_repeats)
    typed_weights = weights.select(
        F.col("source").cast("string"), weight.cast("double")
    )
    sources = checkpoint(
        doc_sizes.select("source", "size")
        .unionByName(
            typed_weights.filter(is_finite(weight) & (weight > 0)),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.zeroifnull(F.sum("size")).alias("source_size"),
            F.zeroifnull(F.max("weight")).alias("weight"),
        )
    )
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_count, remaining_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * total_share
            - F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, capacity).alias("target"),
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_capped_count = capped_count


def _schedule_blocks(sources: LookupTable) -> DataFrame:
    """Assign a ``block`` to each ``slot``.

    Scaled by 2^k, the first 2^k van der Corput points are the bit-reversal permutation of the integers below 2^k,
    so each source gets exactly one slot per block. Points beyond the last source's range are skipped.
    """
    total_blocks = sources.measures["blocks"]
    bits = max(total_blocks - 1, 1).bit_length()
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = (
        sources.table.sparkSession.range(2**bits)
        .withColumn("point", point)
        .filter(F.col("point") < total_blocks)
    )
    sort_key = F.col("id") / 2**bits

    # Binned range join: replicate each source to every bin it overlaps, so that large sources don't cause skew.
    bin_size = math.isqrt(total_blocks) + 1
    slots = with_offsets(points, "slot", [], sort_key).withColumn(
        "cell", _integer_divide(F.col("point"), bin_size)
    )
    first_block = F.col("first_block")
    last_block = F.col("first_block") + F.col("blocks") - 1
    bins = F.sequence(
        _integer_divide(first_block, bin_size), _integer_divide(last_block, bin_size)
    )
    source_bins = sources.table.filter(F.col("blocks") > 0).select(
        "first_block", "blocks", F.explode(bins).alias("cell")
    )
    assigned = (
        slots.join(source_bins, "cell")
        .filter(F.col("point").between(first_block, last_block))
        .select("id", "slot", "first_block")
    )
    ranked = with_offsets(checkpoint(assigned), "rank", ["first_block"], sort_key)
    return ranked.select("slot", (first_block + F.col("rank")).alias("block"))


def _compute_block_spans(
    documents: DataFrame, max_repeats: int, block_words: int, seed: int
) -> DataFrame:
    """Split each document into spans at the block boundaries of its source's word stream."""
    epoch_start = F.col("epoch") * F.col("source_size")
    doc_epochs = (
        documents.drop("target", "blocks")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .filter((F.col("size") > 0) & (epoch_start < F.col("quota")))
    )
    sort_key = shuffle_position(F.lit(seed), "epoch", *_DOCUMENT_KEY)
    doc_offsets = with_offsets(
        doc_epochs,
        "before",
        ["source", "epoch"],
        sort_key,
        [*_DOCUMENT_KEY, "row_id"],
        "size",
    )

    start = epoch_start + F.col("before")
    stop = F.least(start + F.col("size"), "quota")
    block_ranks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(stop - 1, block_words)
    )
    block_start = F.col("rank") * block_words
    span_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < stop)
        .withColumn("rank", F.explode(block_ranks))
        .select(
            *("row_id", *_DOCUMENT_KEY, "epoch"),
            (F.col("first_block") + F.col("rank")).alias("block"),
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (F.least(stop, block_start + block_words) - span_start).alias("words"),
        )
    )

"""Incremental multiset hashing of a text's paragraphs, producing fingerprints that can be added and subtracted.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo 2^32 (Bellare and
Micciancio, "A New Paradigm for Collision-free Hashing: Incrementality at Reduced Cost", 1997). Fingerprints are
therefore independent of paragraph order, and an edit only requires rehashing the changed paragraphs.

Vector values are small and centred on zero, so the sum is also a random projection of the paragraph counts, which
``estimate_similarity`` uses to compare two texts. Fingerprints detect accidental changes but are not tamper-proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import evaluate_once, text_or_empty

LANES = 64

_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4
_VALUE_BITS = 12


def fingerprint(text: Column | str, separator: str = r"\n") -> Column:
    """Compute the hex-encoded fingerprint of a text, split on ``separator`` into non-empty paragraphs.

    Null or empty text produces all zeros. Duplicate paragraphs count each time, and long texts are not truncated.
    """
    digests = F.transform(
        F.array_remove(F.split(text_or_empty(text), separator), ""), _digest
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(digests, zeros, _add_paragraph, _encode_lanes)


def add_fingerprint(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint ``base`` after inserting the paragraphs with fingerprint ``delta`` at any position."""
    return _encode_lanes(
        F.zip_with(_decode_lanes(base), _decode_lanes(delta), lambda x, y: x + y)
    )


def subtract_fingerprint(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint ``base`` after removing the paragraphs with fingerprint ``delta``."""
    return _encode_lanes(
        F.zip_with(_decode_lanes(base), _decode_lanes(delta), lambda x, y: x - y)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the paragraph overlap of two texts from their fingerprints, on a scale from 0 to 1.

    Approximates the Dice coefficient to within about 1/8, and is exactly 1 only for equal fingerprints.
    Returns null if either input is null.
    """

    def squared_norm(lanes: Column) -> Column:
        return F.aggregate(
            lanes, F.lit(0.0), lambda acc, lane: acc + lane.cast("double") * lane
        )

    def dice_coefficient(pair: Column) -> Column:
        squared_distance = squared_norm(
            F.zip_with(pair[0], pair[1], lambda x, y: x - y)
        )
        sum_squares = squared_norm(F.flatten(pair))
        return F.when(
            sum_squares.isNotNull(),
            F.greatest(
                1 - squared_distance / F.greatest(sum_squares, F.lit(1)), F.lit(0.0)
            ),
        )

    return evaluate_once(
        F.array(_decode_lanes(left), _decode_lanes(right)), dice_coefficient
    )


def fingerprint_documents(docs: DataFrame, separator: str = r"\n") -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    Identical texts get identical fingerprints, and rows are not filtered or deduplicated. Other columns pass through
    unchanged, including nulls; an existing ``fingerprint`` is overwritten. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("fingerprint", fingerprint("text", separator))


def aggregate_fingerprints(fingerprinted: DataFrame, by: str) -> DataFrame:
    """Aggregate documents into one ``fingerprint`` per value of ``by``, regardless of their order and layout.

    Two copies of a corpus contain the same paragraphs if these match. Sums are partially aggregated before the shuffle.
    """
    lanes = fingerprinted.select(
        F.col(by).alias("collection"), _decode_lanes("fingerprint").alias("lanes")
    )
    sums = (
        F.sum(F.col("lanes")[lane].cast("decimal(10)")) % 2**_LANE_BITS
        for lane in range(LANES)
    )
    totals = lanes.groupBy("collection").agg(
        F.array(*sums).cast("array<long>").alias("lanes")
    )
    return totals.select(
        F.col("collection").alias(by),
        _encode_lanes(F.col("lanes")).alias("fingerprint"),
    )


def _digest(paragraph: Column) -> Column:
    return F.unhex(F.sha2(paragraph, 256))


def _add_paragraph(sums: Column, digest: Column) -> Column:
    """Add a paragraph's hash vector to ``sums``.

    Values are odd so that they have zero mean and no duplicate count below the modulus cancels out.
    """
    shift_bits = 64 - _VALUE_BITS
    return F.transform(
        sums,
        lambda total, lane: total
        + F.shiftright(F.xxhash64(lane, digest), shift_bits).bitwiseOR(1),
    )


def _encode_lanes(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(F.pmod(lane, 2**_LANE_BITS)), _LANE_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _decode_lanes(encoded: Column | str) -> Column:
    """Decode a fingerprint's lanes as signed two's complement integers."""
    hex_lanes = F.regexp_extract_all(encoded, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    sign_bit = 2 ** (_LANE_BITS - 1)
    return F.transform(
        hex_lanes,
        lambda lane: F.conv(lane, 16, 10).cast("long").bitwiseXOR(sign_bit) - sign_bit,
    )

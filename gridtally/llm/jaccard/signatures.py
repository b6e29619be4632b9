"""Generate candidates for the similarity join: fixed-size subsets for small sets, inverted lists for large ones.

Implements the size-aware join of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
with prefix filtering on each set's rarest shingles. If a set requires an overlap of ``t``, the first ``c`` shingles
it shares with a match must precede its last ``t - c``. Small sets enumerate every ``c``-subset of that prefix, so a
single frequent shingle cannot produce a candidate pair. Large sets have too many subsets and scan the inverted lists.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.jaccard.sets import document_frequency

SUBSET_SIZE = 2

# Approximate cost of scanning one inverted list entry in memory, relative to generating and shuffling one signature.
_SCAN_COST = 1 / 256


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the size at which sets count as large: the power of two, or 0, with the lowest estimated total cost."""
    subset_cost = math.prod(
        (_prefix_size(threshold, SUBSET_SIZE) - i) / (i + 1) for i in range(SUBSET_SIZE)
    )
    inverted_list_cost = F.aggregate(
        _prefix(threshold, 1),
        F.lit(0.0),
        lambda acc, shingle: acc + 1 + document_frequency(shingle) * _SCAN_COST,
    )
    size_bits = F.length(F.bin("n_shingles"))
    cost_deltas = sorted(
        sets.groupBy(size_bits.alias("bits"))
        .agg(F.sum(subset_cost - inverted_list_cost).alias("extra"))
        .collect()
    )
    cumulative_costs = accumulate((row.extra for row in cost_deltas), initial=0)
    return min(zip(cumulative_costs, [0, *(2**row.bits for row in cost_deltas)]))[1]


def generate_signatures(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return rows of ``set_id``, ``signature`` and ``seeks`` (whether the set probes for that signature).

    Any two similar sets share a signature that at least one of them probes for.
    """
    size = F.col("n_shingles")
    # Sets whose minimum overlap is below the subset size must also use the inverted lists.
    uses_inverted_lists = (size >= boundary) | (_min_overlap(threshold) < SUBSET_SIZE)
    may_match_large = size * threshold.denominator >= boundary * threshold.numerator
    postings = sets.filter(uses_inverted_lists | may_match_large).select(
        "set_id",
        F.explode(_prefix(threshold, 1)).alias("signature"),
        uses_inverted_lists.alias("seeks"),
    )

    subsets = sets.filter(size < boundary).select(
        "set_id",
        F.lit(0).alias("signature"),
        _prefix(threshold, SUBSET_SIZE).alias("rest"),
    )
    for _ in range(SUBSET_SIZE):
        subsets = subsets.select("*", F.posexplode("rest")).select(
            "set_id",
            F.xxhash64("signature", "col").alias("signature"),
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
        )
    return postings.unionByName(
        subsets.select("set_id", "signature", F.lit(True).alias("seeks"))
    )


def _min_overlap(threshold: Fraction) -> Column:
    ceil_numerator = (
        F.col("n_shingles") * threshold.numerator + threshold.denominator - 1
    )
    return F.call_function("div", ceil_numerator, F.lit(threshold.denominator))


def _prefix_size(threshold: Fraction, num_common: int) -> Column:
    return F.least(
        F.size("shared") - _min_overlap(threshold) + num_common, F.size("shared")
    ).cast("int")


def _prefix(threshold: Fraction, num_common: int) -> Column:
    """Return the rarest-first prefix that contains the first ``num_common`` shingles shared with any similar set."""
    return F.slice("shared", 1, _prefix_size(threshold, num_common))

"""Detect licences in text by sentence matching.

Sentences containing a legal keyword are normalised and mapped to the ids of known licence sentences. Rules are then
applied in order to the id sequence, each consuming what it matches (German, Manabe and Inoue, "A Sentence-Matching
Method for Automatic License Identification of Source Code Files", 2010). No shuffle is required.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import evaluate_once, text_or_empty
from gridtally.llm.licence_catalogue import (
    COMMON_LICENCES,
    USAGE_CATEGORIES,
    Catalogue,
    Rule,
)

UNKNOWN = "Unknown"

# Line breaks are not sentence boundaries, because notices are hard-wrapped. Neither is the dot in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s"


def scan_licences(docs: DataFrame, catalogue: Catalogue = COMMON_LICENCES) -> DataFrame:
    """Scan the full ``text`` of each row and add a ``licence_scan`` struct column.

    - ``licences``: the distinct licences detected, in order of appearance.
    - ``usage``: the most restrictive of their ``USAGE_CATEGORIES``. If no licence is detected, it is
      ``unrecognised`` when a sentence contains a legal keyword (to allow manual review), and ``none`` otherwise.
    - ``sentences``: the ids of the licence-related sentences, in order, as supporting evidence.

    Null or empty text has no licences. If several rules match a sentence, the earliest takes precedence. All rows
    are kept, including duplicates. Other columns pass through unchanged, including nulls, but an existing
    ``licence_scan`` column is replaced. Empty input gives empty output.
    """

    def build_scan_result(sentence_ids: Column) -> Column:
        return evaluate_once(
            _apply_rules(sentence_ids, catalogue.rules),
            lambda licences: F.struct(
                licences.alias("licences"),
                _classify_usage(licences, sentence_ids, catalogue.rules).alias("usage"),
                sentence_ids.alias("sentences"),
            ),
        )

    sentence_ids = evaluate_once(
        F.lower(text_or_empty("text")), lambda text: _sentence_ids(text, catalogue)
    )
    return docs.withColumn(
        "licence_scan", evaluate_once(sentence_ids, build_scan_result)
    )


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    return F.exists(F.lit(list(substrings)), lambda substring: text.contains(substring))


def _sentence_ids(text: Column, catalogue: Catalogue) -> Column:
    def identify_sentence(sentence: Column) -> Column:
        fallback_ids = F.when(
            _contains_any(sentence, catalogue.keywords), F.array(F.lit(UNKNOWN))
        ).otherwise(_empty_string_array())
        matched_ids = evaluate_once(
            _normalise_sentence(sentence, catalogue.spellings),
            lambda normalised: _match_known_sentences(normalised, catalogue.sentences),
        )
        return evaluate_once(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids),
        )

    filter_terms = catalogue.keywords + catalogue.hints
    candidates = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: _contains_any(sentence, filter_terms),
    )
    return F.when(
        _contains_any(text, filter_terms),
        F.flatten(F.transform(candidates, identify_sentence)),
    ).otherwise(_empty_string_array())


def _normalise_sentence(sentence: Column, spellings: dict[str, str]) -> Column:
    """Strip comment markers and punctuation except version dots, collapse whitespace and standardise spellings."""
    without_dots = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    cleaned = F.trim(F.regexp_replace(without_dots, r"[^\p{L}\d.]+", " "))
    return reduce(
        lambda acc, substitution: F.regexp_replace(acc, *substitution),
        spellings.items(),
        cleaned,
    )


def _match_known_sentences(sentence: Column, patterns: dict[str, str]) -> Column:
    """Return the ids of the matching patterns, ordered by position. Several can match if full stops are missing."""
    matches = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("position"),
            F.lit(order).alias("order"),
            F.lit(name).alias("name"),
        )
        for order, (name, pattern) in enumerate(patterns.items())
    )
    return F.sort_array(
        F.filter(F.array(*matches), lambda match: match["position"] > 0)
    )["name"]


def _apply_rules(sentence_ids: Column, rules: tuple[Rule, ...]) -> Column:
    """Encode the ids as ``<A><B>``, replace each rule's matches in turn with ``[licence]`` and extract the licences."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    patterns = F.lit([_rule_pattern(rule) for rule in rules])
    replacements = F.lit([f"[{rule.licence}]" for rule in rules])
    rewritten = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(rules) - 1)),
        sequence,
        lambda acc, rule_index: F.regexp_replace(
            acc, patterns[rule_index], replacements[rule_index]
        ),
    )
    licences = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]")))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(_empty_string_array())


def _rule_pattern(rule: Rule) -> str:
    subpatterns = (
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )
    return r"^(?!.*\[).*?" * rule.fallback + "".join(subpatterns)


def _classify_usage(
    licences: Column, sentence_ids: Column, rules: tuple[Rule, ...]
) -> Column:
    usage_cases = (
        F.when(F.arrays_overlap(licences, F.lit(licence_ids)), usage)
        for usage in reversed(USAGE_CATEGORIES)
        if (licence_ids := [rule.licence for rule in rules if rule.usage == usage])
    )
    return F.when(F.size(sentence_ids) == 0, "none").otherwise(
        F.coalesce(*usage_cases, F.lit("unrecognised"))
    )

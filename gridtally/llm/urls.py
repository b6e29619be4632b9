"""URL filtering with allow and block rules on hosts and paths.

Each URL is expanded into the expressions a rule could match: every host suffix combined with every path prefix.
These are joined to the rules on the first four bytes of their SHA-256 digests, which keeps the lookup table
small even for millions of rules. Only the few prefix matches are then verified against the full digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.expressions import ascii_lower, text_or_empty
from gridtally.operators.joins import LookupTable

VERDICTS = ("allow", "block")

PREFIX_HEX_DIGITS = 8


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest matching rule applies; ties go to ``block``, then to the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A null rule path matches every path. A rule with no
    host, a path without a leading slash, or an unknown verdict raises ``ValueError``.

    A URL that is null, empty or missing ``://`` has an empty host and path. The number of expressions per URL is
    bounded by the longest rule, however long the URL is. All rows are kept, including duplicates. Other columns
    pass through unchanged unless they share a name with a new column. Empty ``pages`` gives empty output, and
    empty ``rules`` gives every page the default verdict.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}")
    digest_lookup = _index_rules(rules)
    prefix_lookup = LookupTable(
        digest_lookup.table.select(_hash_prefix()).distinct(), ["prefix"]
    )

    parsed = pages.select(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.struct("*").alias("page"),
    )
    expressions = (
        parsed.select(
            "host",
            "path",
            F.explode(_host_suffixes(digest_lookup.measures["labels"])).alias("suffix"),
        )
        .withColumn(
            "start", F.explode(_path_prefixes(digest_lookup.measures["path_ends"]))
        )
        .select(
            "host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("digest")
        )
    )
    matches = digest_lookup.attach(
        prefix_lookup.matching(expressions.select("*", _hash_prefix()))
    )
    best_rule = F.max(
        F.struct(F.length("rule"), "verdict", "host_length", "rule")
    ).alias("strongest")
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    verdicts = best_matches.select(
        "host", "path", "strongest.rule", "strongest.verdict"
    )

    with_verdicts = (
        LookupTable(verdicts, ["host", "path"])
        .attach(parsed, "left")
        .fillna({"verdict": default})
    )
    page = F.col("page")
    for name in ("host", "path", "rule", "verdict"):
        page = page.withField(name, F.col(name))
    return with_verdicts.select(page.alias("page")).select("page.*")


def _index_rules(rules: DataFrame) -> LookupTable:
    """Validate and index rules by digest, recording the maximum host depth, path lengths and trailing slashes."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = (
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & text_or_empty("verdict").isin(*VERDICTS)
    )
    if invalid := rules.filter(~is_valid).take(1):
        raise ValueError(f"Not a valid rule: {invalid[0]}")
    distinct_rules = rules.groupBy(
        F.concat(host, path).alias("rule"), F.length(host).alias("host_length")
    ).agg(F.max("verdict").alias("verdict"))
    rule_path = F.substr("rule", F.col("host_length") + 1)
    path_end = F.struct(
        F.length(rule_path).alias("length"), rule_path.endswith("/").alias("slash")
    )
    return LookupTable(
        distinct_rules.withColumn("digest", F.sha2("rule", 256)),
        ["digest"],
        labels=F.zeroifnull(
            F.max(F.regexp_count(F.left("rule", "host_length"), F.lit(r"\.")))
        )
        + 1,
        path_ends=F.to_json(F.collect_set(path_end)),
    )


def _hash_prefix() -> Column:
    return (
        F.conv(F.substring("digest", 1, PREFIX_HEX_DIGITS), 16, 10)
        .cast("long")
        .alias("prefix")
    )


def _host_suffixes(max_labels: int) -> Column:
    return F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -count)
                for count in range(1, max_labels + 1)
            )
        )
    )


def _path_prefixes(path_ends: str) -> Column:
    """Return the path prefixes that match some rule's path in both length and presence of a trailing slash."""
    ends = F.from_json(F.lit(path_ends), "array<struct<length: int, slash: boolean>>")
    ends_in_range = F.filter(ends, lambda end: end["length"] <= F.length("path"))
    matching_ends = F.filter(
        ends_in_range,
        lambda end: F.left("path", end["length"]).endswith("/") == end["slash"],
    )
    return F.transform(matching_ends, lambda end: F.left("path", end["length"]))

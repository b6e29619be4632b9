"""Cluster and deduplicate documents by the Jaccard similarity of their word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.jaccard.overlaps import find_verified_links
from gridtally.llm.jaccard.sets import find_shared_shingles, text_hash
from gridtally.llm.jaccard.signatures import choose_size_boundary, generate_signatures
from gridtally.llm.tables import materialise_to_parquet
from gridtally.operators.components import connected_components
from gridtally.operators.joins import LookupTable
from gridtally.workspace import checkpoint


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set holds the distinct n-grams of ``width``
    words; a shorter text forms a single shingle. Two documents are linked if the Jaccard similarity of their sets
    is at least ``threshold``, and ``component_id`` is the minimum ``doc_id`` in the component. Shingles are compared
    by 52-bit hashes, with no false negatives. ``boundary`` is the set size at which the join switches from subset
    enumeration to inverted lists. It defaults to a cost-based choice and never affects the result. Counting links
    requires comparing all pairs of distinct texts in a cluster, which finding the components alone does not.

    Null, empty and blank texts have no shingles or links. Long texts are not truncated. Every row counts as a
    document, so duplicate rows are linked to each other. ``component_id`` is null only if every ``doc_id`` in the
    component is null. Other columns are ignored, and empty input gives empty output. ``docs`` must have a
    deterministic row order, as a scan or checkpoint does. If a retried task sees a different order, the job fails
    rather than miss links.
    """
    clustered = _assign_components(docs, width, threshold, boundary, count_links)
    link_count_cols = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
    return clustered.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *link_count_cols,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component of ``jaccard_components``, with all its columns.

    If several rows share that id, only one is kept. Texts without words never match, so they are all kept.
    """
    key_cols = ["doc_id", "text_hash"]
    linked_docs = _assign_components(
        docs, width, threshold, boundary=None, count_links=False
    ).dropna(subset="component")
    key_counts = checkpoint(
        linked_docs.groupBy(*key_cols, "component").agg(F.count("*").alias("rows"))
    )
    min_key = F.min(F.struct(F.isnull("doc_id"), *key_cols, "rows")).alias("first")
    canonical_keys = checkpoint(
        key_counts.groupBy("component")
        .agg(min_key)
        .select("first.*")
        .select(*key_cols, "rows")
    )

    # Shuffle the text only for canonical rows that have exact duplicates and so need dropDuplicates.
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        F.struct("*").alias("row"),
    )
    duplicate_keys = key_counts.select(*key_cols).subtract(
        canonical_keys.filter(F.col("rows") == 1).select(*key_cols)
    )
    _, deduplicated = LookupTable(duplicate_keys, key_cols).split(keyed_docs)
    repeated_canonical_keys = LookupTable(
        canonical_keys.filter(F.col("rows") > 1).select(*key_cols), key_cols
    )
    if repeated_canonical_keys.row_count:
        deduplicated = deduplicated.unionByName(
            repeated_canonical_keys.matching(keyed_docs).dropDuplicates(key_cols)
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    boundary: int | None,
    count_links: bool,
) -> DataFrame:
    """Return every document with its profile's component labels, which are null for unlinked documents."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be at least 1, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    shingled_docs = materialise_to_parquet(
        find_shared_shingles(docs, width, min_similarity)
    )

    # Documents with the same profile (e.g. exact duplicates or templated text) have identical links to others.
    sets = materialise_to_parquet(
        shingled_docs.filter(F.col("profile").isNotNull())
        .groupBy("profile", "n_shingles")
        .agg(
            F.min("row_id").alias("set_id"),
            F.min("doc_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("shared").alias("shared"),
        )
    )
    boundary = (
        choose_size_boundary(sets, min_similarity) if boundary is None else boundary
    )
    links = checkpoint(
        find_verified_links(
            sets,
            generate_signatures(sets, min_similarity, boundary),
            min_similarity,
            count_links,
        )
    )
    return LookupTable(
        _label_profiles(sets, links, min_similarity), ["profile"]
    ).attach(shingled_docs.drop("shared"), "left")


def _label_profiles(
    sets: DataFrame, links: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``component``, ``component_id`` and ``n_links`` for each profile whose documents have a link."""
    components = connected_components(
        links.select("set_id", "reaches").toDF("node", "neighbour")
    )
    overlap = F.size("shared").cast("long")
    is_similar_within_profile = (
        overlap * min_similarity.denominator
        >= (2 * F.col("n_shingles") - overlap) * min_similarity.numerator
    )
    linked_profiles = checkpoint(
        sets.select(
            "set_id",
            "profile",
            "least_id",
            F.when(is_similar_within_profile, F.col("copies") - 1).alias("inner_links"),
        )
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("outer_links")),
            "set_id",
            "left",
        )
        .join(components.toDF("set_id", "component"), "set_id", "left")
        .filter(F.col("component").isNotNull() | (F.col("inner_links") > 0))
        .select(
            "profile",
            "least_id",
            F.coalesce("component", "set_id").alias("component"),
            (F.zeroifnull("inner_links") + F.zeroifnull("outer_links")).alias(
                "n_links"
            ),
        )
    )
    component_ids = linked_profiles.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return (
        LookupTable(component_ids, ["component"])
        .attach(linked_profiles)
        .drop("least_id")
    )

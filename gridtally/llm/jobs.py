"""Jobs that run the corpus operators with production settings. Each job takes ``(spark, data_dir)``."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.jaccard.join import jaccard_components
from gridtally.llm.licences import scan_licences
from gridtally.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from gridtally.llm.packing import tokenize_and_split, pack_pieces
from gridtally.llm.quality import fit_quality_model, score_quality
from gridtally.llm.search import quantise, top_k_search
from gridtally.llm.tables import read_corpus_table
from gridtally.llm.toxicity import SEED_WORDS, fit_toxicity_model, score_toxicity
from gridtally.llm.urls import apply_url_rules
from gridtally.sources import files

MIN_QUALITY = 0.7
MAX_TOXICITY = 0.5

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 0

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set, whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality ``score`` column, using a model fitted on the labelled ``docs`` outside the holdout set."""
    return score_quality(
        docs, fit_quality_model(docs, _read_training_labels(spark, data_dir))
    )


def with_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a ``toxicity`` column, using a classifier chain fitted on the labelled ``docs`` outside the holdout set."""
    return score_toxicity(
        docs,
        fit_toxicity_model(
            docs, _read_training_labels(spark, data_dir), seed_words=SEED_WORDS
        ),
    )


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling source weights 3, 1, 2 and using each source at most twice."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), total_share=1.5, max_repeats=2
    )


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces of token ids, by default with the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    path = (
        tokenizer_file
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"
    )
    return tokenize_and_split(
        docs,
        files.read_text(docs.sparkSession, path),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and usage category."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "licence_scan.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    mix = build_training_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those that meet ``MIN_QUALITY``."""
    scored = with_quality(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    meets_threshold = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        meets_threshold.alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, overall and by category, and flag those above ``MAX_TOXICITY``."""
    scored = with_toxicity(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select(
        "doc_id",
        (F.col("toxicity.toxic") > MAX_TOXICITY).alias("toxic"),
        F.col("toxicity.toxic").alias("score"),
        *(f"toxicity.{category}" for category in SEED_WORDS),
        is_held_out().alias("held_out"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product, excluding itself, of each embedding with an id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(with_checksums, SEQUENCE_LENGTH)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    classified_pages = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())

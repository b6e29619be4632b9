"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. It takes the previous stage's output and reads only the
labels from the data directory ``sf_dir``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import jobs
from gridtally.llm.jaccard.join import drop_near_duplicates
from gridtally.llm.mixing import resample_documents
from gridtally.llm.packing import pack_pieces
from gridtally.llm.tables import read_corpus_table, materialise_to_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold.

    Null and empty texts get the same score, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are dropped.
    """
    scored = jobs.with_quality(spark, _nest_document(docs), sf_dir)
    return scored.filter(F.col("score") >= jobs.MIN_QUALITY).select("document.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is above the threshold.

    Null and empty texts get the same score, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    scored = jobs.with_toxicity(spark, _nest_document(docs), sf_dir)
    return scored.filter(F.col("toxicity.toxic") <= jobs.MAX_TOXICITY).select(
        "document.*"
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's target share. Documents with no words are dropped."""
    return resample_documents(docs, jobs.build_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and pack them into sequences. Null text is treated as empty."""
    return pack_pieces(jobs.tokenize_documents(docs), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so score columns can't overwrite input columns of the same name."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))

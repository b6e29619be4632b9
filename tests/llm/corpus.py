"""Helpers for small test corpora. All words, texts and labels are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparing import assert_rows_equal, sql_path

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = ["ba", "ce", "di", "fo", "gu", "hé", "ki", "lo", "mu", "nä", "po", "ri"]

# Made-up abusive terms.
INSULTS = ["zwurk", "zwurkish", "xnarf"]
THREATS = ["qwopp", "vryxx"]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}


def prose(rng: random.Random, length: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(length)
    ]


def junk(rng: random.Random, length: int) -> list[str]:
    """Generate low-quality text in one of three styles: all caps, symbol-heavy or repetitive."""
    words = prose(rng, length)
    all_caps = [f"{word.upper()}!!" for word in words]
    symbol_heavy = [f"{word}$$$" for word in words]
    return rng.choice([all_caps, symbol_heavy, sorted(words[:3] * (length // 3))])


def insert_abusive_terms(
    rng: random.Random, words: list[str], terms: list[str]
) -> list[str]:
    result = list(words)
    for term in rng.sample(terms, 2):
        result.insert(rng.randrange(len(result)), term)
    return result


def make_near_duplicate(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a near-duplicate of ``words`` with random substitutions, insertions and deletions."""
    edited_words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(edited_words) + 1)
        edited_words[start : start + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return edited_words


def write_corpus_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write ``documents`` and ``labels`` to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_job_matches_sql(spark, job, data_dir: str, table_name: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    result = job(spark, data_dir)
    expected = connection.sql(sql_path(job).read_text(encoding="utf-8"))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_shuffle_or_python_udf(df: DataFrame) -> None:
    assert not [
        node
        for node in ("Exchange", "Python", "Arrow", "Pandas")
        if node in get_executed_plan(df)
    ]

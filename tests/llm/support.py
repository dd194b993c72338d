"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.equivalents import read_equivalent_sql
from tests.support.data import assert_same_rows, to_tuples

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "One two",
    "...!!! ???",
    "\x00nul\x00 and \x1c\x1f controls\x7f",
    "İstanbul STRASSE ǅ ß Ünïcödé   wide　space  \x85next",
    "日本語のテキスト、句読点。 русский текст 🙂🙂 é",
    "it's they'll I'VE 'tis  12345 3.14   x\n\n\n y  \n",
    "<|endoftext|> is ordinary text",
    "z" * 3000,
    "tick tock " * 400,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row words start stop bucket read spans score ids overlap levels shard slot key count hash fingerprint "
    "component_id node value weight digest toxic signature kept template license _slice _group"
).split()

SYLLABLES = (
    "an ble ed en er es ha he in ing ly nd nt on or ou re sh st th ti tion wh".split()
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences from synthetic words and common stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 or i == num_words - 1 else "")
        for i in range(num_words)
    ).capitalize()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc_id values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(
    corpus_dir: Path, texts: Iterable[str | None] = (), **tables: list[tuple]
) -> str:
    """Write the texts (doc_id starting at 0) and any other table rows as Parquet, and return the directory."""
    document_rows = [
        (
            doc_id,
            text,
            ["en", "de", None][doc_id % 3],
            f"s{doc_id % 5}",
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    corpus_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row))
            for row in {"documents": document_rows, **tables}.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str | None]:
    return dict(
        to_tuples(pq.read_table(f"{corpus_dir}/documents.parquet"), "doc_id text")
    )


def assert_job_matches_sql(spark: SparkSession, job, corpus_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(read_equivalent_sql(job)).to_arrow_table()
    actual = job(spark, corpus_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, to_tuples(expected))

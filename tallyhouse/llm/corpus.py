"""Corpus table loading and helpers shared by all corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet``: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_duplicate_ids(documents: DataFrame) -> bool:
    """Return whether any non-null ``doc_id`` is duplicated. Only that column is scanned."""
    return (
        not documents.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per non-null id, keeping the lexicographically greatest text.

    Texts are shuffled only if an id-only scan finds duplicates.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return (
        texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        if has_duplicate_ids(texts)
        else texts
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds`` deterministic folds. Null ids match none."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)

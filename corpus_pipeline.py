"""Corpus preprocessing: toxicity filtering, fuzzy and substring deduplication, decontamination and tokenisation.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the
labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, simhash, suffix_dedup, toxicity
from tallyhouse.llm.chunks import get_vocabulary_path
from tallyhouse.llm.corpus import is_in_fold, read_table
from tallyhouse.llm.jobs import RANKS_FILE, TOXICITY_THRESHOLD, TOXICITY_HOLDOUT
from tallyhouse.llm.tasks import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop toxic ones. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_in_fold(*TOXICITY_HOLDOUT))
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, labels), TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest ID per cluster.

    Null texts and texts with no words form a single cluster. Rows with a null ID are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of at least 100 bytes that duplicate earlier text. Documents left empty are dropped."""
    return suffix_dedup.remove_repeats(docs, length=100)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document into ``doc_id``, ``n_tokens`` and ``ids``. Null and empty texts yield no tokens."""
    encoded = bpe.encode_documents(
        docs, bpe.read_ranks(get_vocabulary_path(RANKS_FILE))
    )
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

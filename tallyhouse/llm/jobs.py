"""Jobs that run each operator on its full input table with production settings.

When an operator produces texts, ids or files, its job reports their sizes and digests, one row per document,
so that two runs can be compared without diffing the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    hilbert,
    licenses,
    maxscore,
    quality,
    simhash,
    spans,
    suffix_dedup,
    toxicity,
)
from tallyhouse.llm.chunks import get_vocabulary_path
from tallyhouse.llm.corpus import is_in_fold, read_table, text_or_empty
from tallyhouse.llm.decontamination import mark_overlap
from tallyhouse.llm.ragged import pack_token_ids, make_struct_array
from tallyhouse.llm.tasks import map_token_ids
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.sources.scratch import new_scratch_path, write_scratch_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
# The holdout for each classifier as (fold, number of folds). Its labels are excluded from training.
TOXICITY_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (1, 3)


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the standard licence notices found in each document and the containment score of the best match."""
    documents = read_table(spark, input_dir, "documents")
    matches = licenses.find_licenses(
        documents, licenses.create_standard_templates(spark)
    )
    return (
        documents.select("doc_id")
        .distinct()
        .join(matches, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            F.count("license").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_list("license")), ",").alias(
                "licenses"
            ),
            F.max("containment").alias("containment"),
        )
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether its label was held out from training."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = is_in_fold(*TOXICITY_HOLDOUT)
    model = toxicity.train_toxicity(
        documents, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def hilbert_shards(spark: SparkSession, input_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by language, source and length."""
    metadata_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return hilbert.assign_shards(
        metadata_df, ["lang", "source", "n_chars"], shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def nearest_vectors(
    spark: SparkSession, input_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = maxscore.quantise_embeddings(read_table(spark, input_dir, "embeddings"))
    return maxscore.search_top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k, skip_own_id=True
    )


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text (spans of 100+ bytes), and a digest of the remainder."""
    return suffix_dedup.mark_repeats(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        spans.total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.remove_span_bytes(F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = bpe.read_ranks(get_vocabulary_path(RANKS_FILE, tokenizer_dir))
    decode = bpe.make_decoder(spark, vocabulary)
    ids_and_text = map_token_ids(
        F.col("ids"),
        lambda ids: make_struct_array(ids=pack_token_ids(ids), text=decode(ids)),
        "ids binary, text binary",
    )
    encoded_df = bpe.encode_documents(
        read_table(spark, input_dir, "documents"), vocabulary
    )
    return encoded_df.select("doc_id", ids_and_text.alias("bytes")).selectExpr(
        "doc_id",
        "length(bytes.ids) div 4 AS n_tokens",
        "sha2(bytes.ids, 256) AS ids_sha256",
        "sha2(bytes.text, 256) AS decoded_sha256",
    )


def token_file_contents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, terminating each with id 0, and summarise the stored ids per document."""
    documents = read_table(spark, input_dir, "documents")
    tokenizer_path = get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    files = write_token_files(
        documents,
        tokenizer_path,
        output_dir or new_scratch_path(spark, "tokens"),
        end_id=0,
    )
    return files.documents(lambda ids: F.crc32(ids).alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document match ten-word benchmark windows, and a digest of the matched item ids."""
    marked_df = mark_overlap(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return marked_df.select(
        "doc_id",
        "overlap.n_words",
        spans.total_span_length(F.col("overlap.spans")).alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether its label was held out from training."""
    is_held_out = is_in_fold(*QUALITY_HOLDOUT)
    features_df = write_scratch_table(
        quality.add_signal_levels(read_table(spark, input_dir, "documents")).select(
            "doc_id", "levels"
        )
    )
    model = quality.train_quality_model(
        features_df,
        read_table(spark, input_dir, "labels")
        .filter(~is_held_out)
        .filter("quality = 1"),
    )
    scored_df = features_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality.quality_score(model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )

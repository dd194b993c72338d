"""Toxicity scoring for deobfuscated text.

A character n-gram model is fitted on the whole corpus and used to deobfuscate every text (see
``deobfuscation``). No predefined word list is needed: each stem (a word or word prefix) is assigned toxicity
log odds from labelled texts. Features come from a text's highest-scoring words, so a few insults stand out
in a text of any length, and logistic regression converts those features to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.characters import count_char_ngrams
from tallyhouse.llm.deobfuscation import deobfuscate_texts, deobfuscate_column
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.ragged import changes, lengths_to_row_indices, ranges
from tallyhouse.llm.tasks import map_texts, cache_per_worker, rebatch_by_text_size
from tallyhouse.llm.words import Tokens, tokenize_words
from tallyhouse.sources.scratch import write_scratch_table

# Prefix lengths in characters. A space is appended to the word first, so a stem can match a whole word.
STEM_LENGTHS = (4, 5, 6, 7, 9, 24)
# A text gives a stem one vote per distinct word with that stem, up to this cap. Insults often share a stem.
MAX_VOTES = 3
# Stem counts are smoothed with this many pseudo-votes at the base rate. Log odds below the floor are treated as noise.
PRIOR_VOTES = 2.0
EVIDENCE_FLOOR = 1.5
TOP_WORDS = 3
L2_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters needed for scoring. Every field is bounded in size."""

    characters: np.ndarray
    # One row per ``stem``, with its vote counts from ``toxic`` and ``clean`` training texts.
    lexicon: pa.Table
    toxic_share: float
    weights: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 100_000,
) -> ToxicityModel:
    """Count character n-grams over all ``documents``, and train on those with ``toxic`` 0 or 1 in ``labels``.

    At most ``max_examples`` labelled texts are sampled by a hash of their id, and near-duplicates among them
    count once. The model keeps the ``max_stems`` most predictive stems. Other label values are ignored, and an
    id with conflicting labels is treated as toxic. If either class is missing, no text is scored as toxic.
    """
    char_ngram_counts = count_char_ngrams(documents)
    examples = write_scratch_table(
        _sample_training_examples(documents, labels, char_ngram_counts, max_examples)
    )
    num_examples, num_toxic = examples.selectExpr(
        "count(*)", "count_if(toxic = 1)"
    ).first()
    toxic_share = (num_toxic + 1) / (num_examples + 2)
    lexicon = _count_stems(examples, toxic_share, max_stems)
    if num_toxic in (0, num_examples):
        return ToxicityModel(
            char_ngram_counts,
            lexicon,
            toxic_share,
            np.append(-10.0, np.zeros(TOP_WORDS + 2)),
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = _extract_features(
                batch["text"], lexicon, toxic_share, batch["toxic"].to_numpy()
            )
            yield batch.drop_columns("text").append_column(
                "features", pa.array(list(features))
            )

    feature_table = (
        examples.mapInArrow(featurize, "doc_id long, toxic int, features array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = feature_table["toxic"].to_numpy()
    weights = fit_logistic(
        np.stack(feature_table["features"].to_numpy()),
        is_toxic,
        1 - is_toxic,
        L2_PENALTY,
    )
    return ToxicityModel(char_ngram_counts, lexicon, toxic_share, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is toxic. It depends only on the text.

    Null and empty texts are scored as texts with no evidence. Every row is scored, including duplicates. Other
    columns are preserved, but an existing ``score`` is replaced. Empty input produces empty output.
    """
    get_model = cache_per_worker(
        documents.sparkSession, ToxicityModel, *vars(model).values()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = get_model()
        return pa.array(
            sigmoid(
                _extract_features(
                    deobfuscate_texts(texts, local_model.characters),
                    local_model.lexicon,
                    local_model.toxic_share,
                )
                @ local_model.weights
            )
        )

    return documents.withColumn(
        "score", map_texts(F.col("text"), score_batch, "double")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored = score_toxicity(documents.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    char_ngram_counts: np.ndarray,
    max_examples: int,
) -> DataFrame:
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Near-duplicates usually share a word-trigram MinHash. Counted separately, their rare words would look predictive.
    minhash_expr = "array_min(transform(words, (word, at) -> xxhash64(word, get(words, at + 1), get(words, at + 2))))"
    with_signature = texts.withColumn("words", F.split("text", " ")).withColumn(
        "signature", F.expr(minhash_expr)
    )
    deduplicated = with_signature.groupBy("signature", "toxic").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    deobfuscated_text = deobfuscate_column(
        documents.sparkSession, F.col("first.text"), char_ngram_counts
    )
    return deduplicated.select(
        F.col("first.doc_id").cast("long").alias("doc_id"),
        "toxic",
        deobfuscated_text.alias("text"),
    )


def _count_stems(examples: DataFrame, toxic_share: float, max_stems: int) -> pa.Table:
    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = tokenize_words(batch["text"])
            text_ids, word_ids = _deduplicate_words_per_text(
                lengths_to_row_indices(np.diff(words.offsets)), words.numbers
            )
            for stem_length, stems in zip(STEM_LENGTHS, _extract_stems(words)):
                stems = stems.dictionary_encode()
                pairs, votes = _count_stem_votes(
                    text_ids, stems.indices.to_numpy()[word_ids]
                )
                pair_text_ids, stem_ids = np.divmod(pairs, 1 << 32)
                slots = 2 * stem_ids + batch["toxic"].to_numpy()[pair_text_ids]
                clean_votes, toxic_votes = (
                    np.bincount(slots, votes, 2 * len(stems.dictionary))
                    .astype(np.int64)
                    .reshape(-1, 2)
                    .T
                )
                stem_lengths = np.full(len(stems.dictionary), stem_length)
                yield pa.record_batch(
                    {
                        "stem": stems.dictionary,
                        "size": stem_lengths,
                        "toxic": toxic_votes,
                        "clean": clean_votes,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_votes, "stem string, size long, toxic long, clean long"
    )
    # A short word yields the same stem at several lengths, so count it only at the shortest.
    min_stem_length = F.array_min(
        F.filter(
            F.lit(list(STEM_LENGTHS)),
            lambda stem_length: stem_length >= F.length("stem"),
        )
    )
    counts = (
        partial_counts.filter(F.col("size") == min_stem_length)
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    # Keep stems that would be predictive with one fewer clean text, as happens in leave-one-out feature extraction.
    odds = (F.col("toxic") / toxic_share + PRIOR_VOTES) / (
        F.greatest(F.col("clean") - 1, F.lit(0)) / (1 - toxic_share) + PRIOR_VOTES
    )
    predictive_stems = counts.filter(
        (F.col("toxic") > 1) & (F.log(odds) > EVIDENCE_FLOOR)
    )
    return (
        predictive_stems.orderBy(odds.desc(), "stem")
        .limit(max_stems)
        .toArrow()
        .combine_chunks()
    )


def _extract_stems(words: Tokens) -> list[pa.Array]:
    """Return the stems of all distinct words, as one array per length in STEM_LENGTHS."""
    terminated_words = pc.binary_join_element_wise(
        words.distinct.cast(pa.string()), "", " "
    )
    return [
        pc.utf8_slice_codeunits(terminated_words, 0, stem_length)
        for stem_length in STEM_LENGTHS
    ]


def _deduplicate_words_per_text(
    text_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | word_ids)
    return np.divmod(pairs[changes(pairs)], 1 << 32)


def _count_stem_votes(
    text_ids: np.ndarray, stem_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``text_id << 32 | stem_id`` keys and their capped votes, given the stems of each text's distinct words."""
    pairs, word_counts = np.unique(text_ids << 32 | stem_ids, return_counts=True)
    return pairs, np.minimum(word_counts, MAX_VOTES)


def _excess_log_odds(
    toxic_votes: np.ndarray, clean_votes: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return how far each stem's log odds exceed EVIDENCE_FLOOR. Stems with at most one toxic vote get 0."""
    odds = (np.maximum(toxic_votes, 0) / toxic_share + PRIOR_VOTES) / (
        np.maximum(clean_votes, 0) / (1 - toxic_share) + PRIOR_VOTES
    )
    return np.where(toxic_votes > 1, np.maximum(np.log(odds) - EVIDENCE_FLOOR, 0), 0)


def _extract_features(
    texts: pa.Array,
    lexicon: pa.Table,
    toxic_share: float,
    train_labels: np.ndarray | None = None,
) -> np.ndarray:
    """Build a feature matrix with one row per deobfuscated text.

    The columns are an intercept, the evidence of the TOP_WORDS strongest words, the mean evidence of the top 1%
    of words, and log length. If ``train_labels`` is given, each text's own votes are subtracted from the counts
    (leave-one-out), so its features match those of an unseen text.
    """
    words = tokenize_words(texts)
    word_counts = np.diff(words.offsets)
    # Out-of-vocabulary stems map to a trailing sentinel entry with zero votes.
    toxic_votes, clean_votes = (
        np.append(lexicon[name].to_numpy(), 0) for name in ("toxic", "clean")
    )
    matches = pc.index_in(
        pa.concat_arrays(_extract_stems(words)), lexicon["stem"].combine_chunks()
    )
    stem_ids_by_length = (
        matches.fill_null(len(lexicon)).to_numpy().reshape(len(STEM_LENGTHS), -1)
    )
    matched_positions = np.flatnonzero(
        (stem_ids_by_length < len(lexicon)).any(axis=0)[words.numbers]
    )
    text_ids = np.searchsorted(words.offsets, matched_positions, "right") - 1
    word_ids = words.numbers[matched_positions]

    evidence = np.zeros(len(matched_positions))
    own_votes = 0
    is_toxic = 0
    for word_to_stem in stem_ids_by_length:
        stem_ids = word_to_stem[word_ids]
        if train_labels is not None:
            pair_text_ids, pair_word_ids = _deduplicate_words_per_text(
                text_ids, word_ids
            )
            pairs, votes = _count_stem_votes(pair_text_ids, word_to_stem[pair_word_ids])
            own_votes = votes[np.searchsorted(pairs, text_ids << 32 | stem_ids)]
            is_toxic = train_labels[text_ids]
        adjusted_votes = toxic_votes[stem_ids] - own_votes * is_toxic, clean_votes[
            stem_ids
        ] - own_votes * (1 - is_toxic)
        evidence = np.maximum(evidence, _excess_log_odds(*adjusted_votes, toxic_share))

    sorted_evidence = evidence[np.lexsort((-evidence, text_ids))]
    ranks = ranges(0, np.bincount(text_ids, minlength=len(texts)))
    top_k = 2 + word_counts // 100
    top_evidence = [
        np.bincount(text_ids, sorted_evidence * (ranks == rank), len(texts))
        for rank in range(TOP_WORDS)
    ]
    top_mean = (
        np.bincount(text_ids, sorted_evidence * (ranks < top_k[text_ids]), len(texts))
        / top_k
    )
    # The length feature offsets chance matches in long texts. It stays near zero for short texts to avoid biasing them.
    return np.column_stack(
        [np.ones(len(texts)), *top_evidence, top_mean, np.log1p(word_counts / 100)]
    )

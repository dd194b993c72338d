"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

A vector is a set of terms with signed integer weights; a dense vector's terms are its dimensions.
The collection is partitioned into shards and the queries into blocks, both of bounded size, and each
task searches one shard for one block. The task builds the shard's posting lists in segments. The current
k-th best score splits a query's terms into essential and non-essential ones, where the summed upper bounds
of the non-essential terms cannot exceed that score. Only essential posting lists are traversed. The others
are probed for candidates that can still reach the top k. The per-shard results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
)

FIRST_SEGMENT_ROWS = 256
SEGMENT_GROWTH = 8
MAX_SCORE = 2.0**62


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise dense vectors (``vec_id``, ``embedding``) to ``vec_id``, ``terms`` and ``weights``.

    Each weight is floor(scale * x). Vectors that are null or have a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    return embeddings.filter(is_finite).selectExpr(
        "vec_id",
        "transform(embedding, (x, at) -> at) AS terms",
        f"transform(embedding, x -> floor({scale} * double(x))) AS weights",
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, ``terms`` (distinct integers) and ``weights`` (one integer per term). Every
    vector is a candidate, and one that shares no term with the query scores 0. Ties go to the smaller id.

    Rows containing nulls, or with mismatched ``terms`` and ``weights`` lengths, are dropped. Rows are
    deduplicated by id. Other columns are ignored, and empty inputs return no rows. Scores that might
    overflow 64 bits raise an error instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            _deduplicate_and_sort_by_id(block),
            _deduplicate_and_sort_by_id(shard),
            k,
            skip_own_id,
        )

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    vector_groups = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits_df = query_groups.cogroup(vector_groups).applyInArrow(
        search_cogroup, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class Segment:
    """Inverted index over a batch of vectors sorted by ascending id."""

    def __init__(self, vectors: pa.RecordBatch):
        self.ids = vectors["vec_id"].to_numpy()
        terms, offsets = flatten_lists(vectors["terms"])
        term_order = np.argsort(terms, kind="stable")
        self.terms, lengths = np.unique(terms, return_counts=True)
        self.offsets = lengths_to_offsets(lengths)
        self.rows = lengths_to_row_indices(np.diff(offsets))[term_order]
        self.weights = flatten_lists(vectors["weights"])[0][term_order]
        # A missing term has an implicit weight of 0, so each term's weight range must include 0.
        self.lowest = np.minimum(
            np.minimum.reduceat(self.weights, self.offsets[:-1]), 0
        )
        self.highest = np.maximum(
            np.maximum.reduceat(self.weights, self.offsets[:-1]), 0
        )
        self.postings_read = 0

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all vectors whose score for the query exceeds ``threshold``."""
        _, term_indices, query_indices = np.intersect1d(
            self.terms, terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_indices]
        min_weights = self.lowest[term_indices]
        max_weights = self.highest[term_indices]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(max_weights, -min_weights.astype(float))
            >= MAX_SCORE
        ):
            raise OverflowError(
                "scores may not fit 64 bits; quantise with a smaller scale"
            )
        upper_bounds = np.maximum(weights * min_weights, weights * max_weights)
        bound_order = np.argsort(upper_bounds)
        term_indices = term_indices[bound_order]
        weights = weights[bound_order]
        cumulative_bounds = np.cumsum(upper_bounds[bound_order])
        num_non_essential = int(np.searchsorted(cumulative_bounds, threshold, "right"))

        scores = np.zeros(len(self.ids), np.int64)
        for i in range(num_non_essential, len(term_indices)):
            self._traverse(term_indices[i], weights[i], scores)
        rows = np.arange(len(self.ids))
        for i in reversed(range(num_non_essential)):
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive]
            if len(rows) == 0:
                break
            scores += weights[i] * self._probe(term_indices[i], rows)
        return self.ids[rows[scores > threshold]], scores[scores > threshold]

    def _postings(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[term_index], self.offsets[term_index + 1])
        return self.rows[entries], self.weights[entries]

    def _traverse(self, term_index: int, query_weight: int, scores: np.ndarray) -> None:
        rows, weights = self._postings(term_index)
        self.postings_read += len(rows)
        if len(rows) == len(self.ids):
            scores += query_weight * weights
        else:
            scores[rows] += query_weight * weights

    def _probe(self, term_index: int, candidate_rows: np.ndarray) -> np.ndarray:
        rows, weights = self._postings(term_index)
        self.postings_read += len(candidate_rows)
        if len(rows) == len(self.ids):
            return weights[candidate_rows]
        positions = np.minimum(np.searchsorted(rows, candidate_rows), len(rows) - 1)
        return np.where(rows[positions] == candidate_rows, weights[positions], 0)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(terms AS array<long>) AS terms",
        "CAST(weights AS array<long>) AS weights",
    )
    is_valid = "vec_id IS NOT NULL AND size(terms) = size(weights) AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    # The generator blocks predicate pushdown, which would re-evaluate the caller's array expressions.
    inlined_df = typed_df.selectExpr("inline(array(struct(vec_id, terms, weights)))")
    return inlined_df.filter(is_valid).withColumn(
        "content", F.xxhash64("terms", "weights")
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by ``vec_id`` and replicate each row once per partition of the other side."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_partitions})) AS {partition_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )


def _deduplicate_and_sort_by_id(vectors: pa.Table) -> pa.RecordBatch:
    sorted_vectors = vectors.sort_by(
        [("vec_id", "ascending"), ("content", "ascending")]
    )
    deduplicated = sorted_vectors.take(
        np.unique(sorted_vectors["vec_id"].to_numpy(), return_index=True)[1]
    )
    return pa.record_batch(
        {
            name: deduplicated[name].combine_chunks()
            for name in ("vec_id", "terms", "weights")
        }
    )


def _iter_segments(shard: pa.RecordBatch) -> Iterator[Segment]:
    """Yield segments of increasing size, so the small ones cheaply raise the threshold for the large ones."""
    start, size = 0, FIRST_SEGMENT_ROWS
    while start < len(shard):
        yield Segment(shard.slice(start, size))
        start, size = start + size, size * SEGMENT_GROWTH


def _search_shard(
    block: pa.RecordBatch, shard: pa.RecordBatch, k: int, skip_own_id: bool
) -> pa.Table:
    segments = list(_iter_segments(shard))
    (terms, offsets), (weights, _) = flatten_lists(block["terms"]), flatten_lists(
        block["weights"]
    )
    results = [np.zeros((3, 0), np.int64)]
    for query_id, start, stop in zip(block["vec_id"].to_numpy(), offsets, offsets[1:]):
        ids = scores = np.zeros(0, np.int64)
        for segment in segments:
            # Later segments have larger ids and lose ties, so only a strictly higher score matters.
            threshold = scores[-1] if len(ids) == k else np.iinfo(np.int64).min
            new_ids, new_scores = segment.above(
                terms[start:stop], weights[start:stop], threshold
            )
            if skip_own_id:
                new_ids, new_scores = (
                    new_ids[new_ids != query_id],
                    new_scores[new_ids != query_id],
                )
            ids = np.append(ids, new_ids)
            scores = np.append(scores, new_scores)
            top_k_indices = np.argsort(-scores, kind="stable")[:k]
            ids = ids[top_k_indices]
            scores = scores[top_k_indices]
        results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )

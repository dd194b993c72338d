import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.maxscore import Segment, search_top_k
from tests.llm.support import (
    assert_job_matches_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import assert_same_rows, sample_dir

VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def generate_sparse_vectors(count, lowest_weight):
    rng = random.Random(3)
    vectors = []
    for vec_id in range(count):
        terms = sorted(
            {int(rng.paretovariate(0.6)) % 200 for _ in range(rng.randrange(8))}
        )
        vectors.append(
            (
                vec_id,
                terms,
                [rng.randint(lowest_weight, 3) * term.bit_length() for term in terms],
            )
        )
    return vectors


def inner_product(left, right):
    right_weights = dict(zip(*right[1:]))
    return sum(weight * right_weights.get(term, 0) for term, weight in zip(*left[1:]))


def test_job_matches_sql_on_sample_data(spark):
    assert_job_matches_sql(spark, jobs.nearest_vectors, sample_dir("sf0.1"))


def test_job_matches_sql_on_edge_case_vectors_and_ties(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [-0.0001, 0.0],
        [1.0],
        [-1.0, -1.0, 5.0],
    ]
    rows = [(100 * i, vector) for i, vector in enumerate(edge_cases, -2)] + [
        (i, [0.5, -0.25]) for i in range(1, 14)
    ]
    assert_job_matches_sql(
        spark, jobs.nearest_vectors, write_corpus(tmp_path, embeddings=rows)
    )


def test_sharded_top_k_search_matches_brute_force(spark):
    vectors = generate_sparse_vectors(2000, lowest_weight=-3)
    queries = vectors[::50]
    expected = [
        (query[0], rank, vec_id, -neg_score)
        for query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-inner_product(query, vector), vector[0]) for vector in vectors)[
                :7
            ],
            1,
        )
    ]
    invalid_rows = [
        (None, [1], [99]),
        (9000, None, None),
        (9001, [1, 2], [99]),
        (9002, [1], [None]),
    ]
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows + rows[:9] + invalid_rows, VECTOR_SCHEMA)
        )
        for rows in (queries, vectors)
    )
    assert_same_rows(
        search_top_k(*input_dfs, k=7, shard_rows=700, block_rows=20), expected
    )


def test_high_threshold_prunes_most_postings():
    vectors = generate_sparse_vectors(3000, lowest_weight=1)
    segment = Segment(
        pa.record_batch(list(map(list, zip(*vectors))), ["vec_id", "terms", "weights"])
    )
    query = (0, [1, 2, 3, 40, 41], [1, 1, 1, 6, 6])
    ids, scores = segment.above(*map(np.array, query[1:]), threshold=30)
    assert list(zip(ids, scores)) == [
        (vector[0], inner_product(query, vector))
        for vector in vectors
        if inner_product(query, vector) > 30
    ]
    assert (
        0
        < segment.postings_read
        < sum(len(set(vector[1]) & set(query[1])) for vector in vectors) / 10
    )


def test_score_overflow_raises_error():
    segment = Segment(
        pa.record_batch({"vec_id": [1], "terms": [[1]], "weights": [[2**40]]})
    )
    with pytest.raises(OverflowError):
        segment.above(np.array([1]), np.array([2**40]), threshold=0)

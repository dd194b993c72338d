import itertools
import random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import jobs
from tallyhouse.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import assert_same_rows, sample_dir, to_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for (a, hash_a), (b, hash_b) in itertools.combinations(fingerprints.items(), 2)
        if (hash_a ^ hash_b).bit_count() <= max_distance
    ]


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_job_matches_brute_force(spark, tmp_path):
    base_text = generate_text(random.Random(13), 70_000)
    edge_case_dir = write_corpus(
        tmp_path,
        [
            *EDGE_CASE_TEXTS,
            "ONE\x0btwo",
            "É",
            "é",
            base_text,
            base_text.upper(),
            base_text + " more",
        ],
    )
    for corpus_dir in (sample_dir("sf0.01"), edge_case_dir):
        fingerprints = {
            doc_id: fingerprint(text) for doc_id, text in read_texts(corpus_dir).items()
        }
        labels = reference_component_labels(
            fingerprints, brute_force_close_pairs(fingerprints, 3)
        )
        assert len(set(labels.values())) < len(labels)
        assert_same_rows(
            jobs.simhash_groups(spark, corpus_dir),
            [
                (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id])
                for doc_id in fingerprints
            ],
        )


@pytest.mark.parametrize("count", [10, 10**6, 10**11])
def test_fingerprints_within_hamming_distance_match_under_at_least_one_mask(count):
    masks = build_block_masks(count, 3)
    assert min((mask % 2**64).bit_count() for mask in masks) >= count.bit_length() - 2
    for flipped_bits in itertools.combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("distance, bucket_rows", [(3, 48), (3, 1024), (1, 16)])
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_rows):
    rng = random.Random(14)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 21)]
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(9)))
        for _ in range(700)
    }
    fingerprints = dict(enumerate(variants))
    rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()]
    edges = to_tuples(
        find_spanning_edges(
            spark.createDataFrame(rows, "node long, fingerprint long"),
            len(rows),
            distance,
            bucket_rows,
        )
    )
    expected = reference_component_labels(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_component_labels(fingerprints, edges) == expected


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rng = random.Random(15)
    text = generate_text(rng, 3000)
    corpus_df = with_conflicting_columns(
        documents(
            spark, [generate_text(rng, 50), text, None, "", *[text + " again"] * 20]
        )
    )
    deduplicated_df = drop_near_duplicates(corpus_df.union(corpus_df))
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(0, "extra"), (1, "extra"), (2, "extra")],
    )

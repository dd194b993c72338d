import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import drop_contaminated, mark_overlap
from tallyhouse.llm.prefix_index import PrefixIndex, BenchmarkWindows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import assert_same_rows, sample_dir

ITEM_SCHEMA = "item_id long, text string"


def brute_force_matches(text, items, window_size, min_containment):
    words = re.findall("[a-z]+", text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = item.split()
        width = min(window_size, len(item))
        shingle_size = min(3, width)
        for window in (item[i : i + width] for i in range(len(item) - width + 1)):
            for start in range(len(words) - width + 1):
                shingle_matches = [
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in range(width - shingle_size + 1)
                ]
                if sum(shingle_matches) >= math.ceil(
                    min_containment * len(shingle_matches)
                ):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


def test_job_matches_sql_on_sample_data(spark):
    assert_job_matches_sql(spark, jobs.benchmark_overlap, sample_dir("sf0.001"))


def test_job_matches_sql_on_short_items_and_edge_cases(spark, tmp_path):
    item_words = generate_text(random.Random(11), 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:])),
        (10, "tick TOCK"),
        (3, "A"),
        (4, "..."),
        (5, None),
        (6, "ünïcödé"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "-".join(item_words[:10]).upper(),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        " x ".join([" ".join(item_words)] * 2),
    ]
    assert_job_matches_sql(
        spark, jobs.benchmark_overlap, write_corpus(tmp_path, texts, benchmark=items)
    )


@pytest.mark.parametrize(
    "containment, broadcast_bytes", [(1.0, 10**6), (0.5, 10**6), (1.0, 0), (0.5, 0)]
)
def test_mark_overlap_matches_brute_force_on_small_vocabulary(
    spark, containment, broadcast_bytes
):
    rng = random.Random(12)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(4, 14))))
        for item_id in range(5, 14)
    ]
    texts = [
        " ".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randrange(60)))
        for _ in range(60)
    ]
    marked_rows = mark_overlap(
        documents(spark, texts),
        spark.createDataFrame(items, ITEM_SCHEMA),
        7,
        containment,
        broadcast_bytes,
    ).collect()
    assert len(marked_rows) == len(texts)
    for _, text, (n_words, spans, matched_item_ids) in marked_rows:
        matched_positions = [
            position for start, stop in spans for position in range(start, stop)
        ]
        assert (n_words, matched_positions, matched_item_ids) == brute_force_matches(
            text, items, 7, containment
        )


@pytest.mark.parametrize(
    "items", [[*EDGE_CASE_TEXTS, "STRASSE ǅ"], ["..."]], ids=["odd items", "no words"]
)
def test_shuffle_and_broadcast_paths_match_on_edge_cases(spark, items):
    corpus_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    shuffle_df, broadcast_df = (
        mark_overlap(corpus_df, benchmark_df, broadcast_bytes=limit)
        for limit in (0, 10**6)
    )
    assert shuffle_df.dtypes == broadcast_df.dtypes and sorted(
        shuffle_df.collect()
    ) == sorted(broadcast_df.collect())


def test_prefix_index_joins_only_on_rarest_shingle():
    items = pa.table(
        {"item_id": ["1"], "text": ["one of the best known rare birds lives in it"]}
    )
    corpus = pa.array(
        [
            "it is one of the best known of all the things " * 200,
            "x one of the best known rare birds lives in it",
        ]
    )
    windows = BenchmarkWindows(items, 10)
    index = PrefixIndex(
        items, 10, np.bincount(windows.shingle(corpus).shingles), min_containment=1.0
    )
    assert [
        rows.tolist() for rows, _, _ in index.candidates(windows.shingle(corpus))
    ] == [[1]]


def test_drop_contaminated_preserves_clean_rows(spark):
    corpus_df = with_conflicting_columns(
        documents(spark, ["a leaked answer", "clean", None])
    )
    clean_df = drop_contaminated(
        corpus_df.union(corpus_df),
        spark.createDataFrame([(1, "Leaked answer?")], ITEM_SCHEMA),
    )
    assert clean_df.dtypes == corpus_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "overlap"), [(1, "extra"), (2, "extra")] * 2
    )
    assert (
        drop_contaminated(corpus_df, spark.createDataFrame([], ITEM_SCHEMA)).count()
        == 3
    )

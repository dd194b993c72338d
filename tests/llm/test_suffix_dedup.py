import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import anchors, bwt, jobs, suffix_dedup
from tallyhouse.llm.suffix_dedup import mark_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import assert_same_rows, sample_dir, to_tuples


def brute_force_duplicate_spans(texts, length):
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        spans = spans_by_doc.setdefault(doc_id, [])
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
            seen.add(data[start : start + length])
    return spans_by_doc


def expected_report(texts):
    for doc_id, spans in brute_force_duplicate_spans(texts, 100).items():
        data = (texts[doc_id] or "").encode()
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        deduplicated = b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(data), len(data) - len(deduplicated), len(
            spans
        ), hashlib.sha256(deduplicated).hexdigest()


def generate_repetitive_texts():
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 11)
    base = generate_text(rng, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base[:2000] + "edit" + base[2003:],
        passage + line + passage,
    ]
    texts += [
        "é" + passage + "é",
        "ĩ" + passage + "è",
        passage[:99],
        passage[:100],
        passage[:60],
        passage[60:],
        "ab" * 51,
    ]
    texts += [
        generate_text(rng, 25) + rng.choice([passage, line]) + generate_text(rng, 25)
        for _ in range(150)
    ]
    return texts + [generate_text(rng, 30_000) + base[500:800]]


@settings(deadline=None, max_examples=150)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    ),
    cap=st.sampled_from([1, 3, 100, 300]),
    block=st.sampled_from([1, 5, 1000]),
)
def test_bwt_and_lcp_match_sorted_suffixes(tmp_path_factory, strings, cap, block):
    scratch_dir = tmp_path_factory.mktemp("bwt")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bwt, "BLOCK_ENTRIES", block)
        index = bwt.sort_suffixes(pa.array(strings), cap, str(scratch_dir))
    suffixes = [
        (string[pos:], string[pos - 1] if pos else -1)
        for string in strings
        for pos in range(len(string))
    ]
    assert sorted(index.rows) == list(range(len(strings), len(strings) + len(suffixes)))
    assert list(index.bwt[index.rows]) == [prev_byte for _, prev_byte in suffixes]
    row_suffixes = [b""] * len(strings) + [
        suffix for _, (suffix, _) in sorted(zip(index.rows, suffixes))
    ]
    assert row_suffixes == sorted(row_suffixes)
    assert list(index.common) == [
        min(len(os.path.commonprefix(pair)), cap)
        for pair in zip([b"", *row_suffixes], row_suffixes)
    ]
    assert not list(scratch_dir.iterdir())


def test_equal_windows_have_equal_anchors(monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 777)
    texts = [(text or "").encode() for text in generate_repetitive_texts()[:-1]]
    anchor_by_window, starts = {}, []
    for row, start, stop, anchor in to_tuples(
        anchors.find_anchor_runs(pa.array(texts), 100)
    ):
        for pos in range(start, stop):
            starts.append((row, pos))
            assert (
                anchor_by_window.setdefault(texts[row][pos : pos + 100], anchor)
                == anchor
            )
    assert starts == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 99)
    ]


def test_repeated_bytes_job_matches_brute_force(spark, tmp_path):
    for corpus_dir in (
        sample_dir("sf0.01"),
        write_corpus(tmp_path, generate_repetitive_texts()),
    ):
        assert_same_rows(
            jobs.repeated_bytes(spark, corpus_dir),
            expected_report(read_texts(corpus_dir)),
        )


@pytest.mark.parametrize("length, bucket_bytes", [(100, 900), (7, 400), (300, 10**6)])
def test_spans_match_brute_force_across_window_and_bucket_sizes(
    spark, length, bucket_bytes
):
    texts = generate_repetitive_texts()[:-1]
    marked_rows = mark_repeats(
        documents(spark, texts), length, bucket_bytes=bucket_bytes
    ).collect()
    actual = {row.doc_id: list(map(tuple, row.spans)) for row in marked_rows}
    assert actual == brute_force_duplicate_spans(dict(enumerate(texts)), length)


def test_skewed_bucket_is_split_without_materializing_every_window(spark):
    rng = random.Random(8)
    phrase = generate_text(rng, 20)[:40]
    rows = [
        (
            0,
            (
                generate_text(rng, 30)[:60] + phrase + generate_text(rng, 30)[:60]
            ).encode(),
            doc_id,
            0,
        )
        for doc_id in range(500)
    ]
    passages_df = spark.createDataFrame(
        rows, "bucket long, data binary, doc_id long, start int"
    )
    split_df = suffix_dedup._split_oversized_buckets(
        passages_df, 100, bucket_bytes=5000
    )
    sizes = [
        size
        for _, size in split_df.groupBy("bucket").agg(F.sum(F.length("data"))).collect()
    ]
    assert max(sizes) <= 5000 and sum(sizes) < 500 * 61 * 100 / 5


def test_remove_repeats_preserves_character_boundaries_and_other_columns(spark):
    passage = generate_text(random.Random(6), 40)
    rows = [
        (1, f"é{passage}é", 0),
        (1, f"é{passage}é", 0),
        (2, f"äĩ{passage}èö", 0),
        (3, passage, 0),
        (4, None, 7),
        (5, "", 0),
        (None, passage, 0),
    ]
    corpus_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    )
    cleaned_df = remove_repeats(corpus_df)
    assert cleaned_df.dtypes == corpus_df.dtypes
    expected = [rows[0], rows[1], (2, "äö", 2), *rows[4:]]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars", "spans"),
        [(*row, "extra") for row in expected],
    )


def test_spans_are_not_applied_to_other_texts_with_same_doc_id(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 40)
    unrelated = generate_text(rng, 60)
    rows = [(1, passage), (2, f"zz{passage}"), (2, unrelated), (2, "A"), (2, None)]
    cleaned_df = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert_same_rows(cleaned_df, [rows[0], (2, "zz"), *rows[2:]])

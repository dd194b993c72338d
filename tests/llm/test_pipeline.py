"""End-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

import random

import corpus_pipeline
from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.chunks import get_vocabulary_path
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.tasks import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(21)
    clean_texts = [generate_text(rng, rng.randint(40, 120)) for _ in range(200)]
    original = generate_text(rng, 4000)
    shared_passage = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 12)
    unique_prefix = generate_text(rng, 90)
    retained_texts = [
        *clean_texts,
        original,
        f"{generate_text(rng, 80)}|{shared_passage}",
    ]
    toxic_texts = [f"{generate_text(rng, 60)} stupid idiot loser" for _ in range(40)]
    texts = [
        *retained_texts,
        f"{unique_prefix}#{shared_passage}",
        original,
        original + " again",
        f"{generate_text(rng, 50)} {benchmark_item}",
        *toxic_texts,
    ]
    labels = [
        (doc_id, 1, int(text in toxic_texts)) for doc_id, text in enumerate(texts[:-5])
    ]
    corpus_dir = write_corpus(
        tmp_path, texts, labels=labels, benchmark=[(1, benchmark_item)]
    )

    tokens = bpe.read_ranks(get_vocabulary_path(jobs.RANKS_FILE))
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(row.n_tokens == len(row.ids) for row in result)
    decoded = sorted(
        (row.doc_id, b"".join(tokens[token_id] for token_id in row.ids).decode())
        for row in result
    )
    assert decoded == list(enumerate([*retained_texts, f"{unique_prefix}#"]))


def test_stages_preserve_schema_on_edge_case_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, EDGE_CASE_TEXTS, labels=[(1, None, None)], benchmark=[(None, None)]
    )
    docs_df = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    docs_df, expected_dtypes = docs_df.union(docs_df), docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == expected_dtypes
    # The four null, empty or whitespace-only texts form one near-duplicate group.
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.tokenise(spark, docs_df, corpus_dir).collect()
    ) == [0, *range(4, len(EDGE_CASE_TEXTS))]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

"""Tests common to all jobs: output schemas, edge-case rows and empty input tables."""

import random

import pytest

from tallyhouse.cli import group_main
from tallyhouse.llm import jobs
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus

EXPECTED_SCHEMAS = {
    jobs.license_scan: "doc_id:bigint,n_licenses:bigint,licenses:string,containment:double",
    jobs.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.hilbert_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int,curve_index:bigint",
    jobs.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    jobs.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    jobs.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.token_file_contents: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
    "contaminated:boolean",
    jobs.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}
PER_DOCUMENT_JOBS = [job for job in EXPECTED_SCHEMAS if job is not jobs.nearest_vectors]


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_nulls_and_duplicate_rows_do_not_drop_documents(spark, tmp_path, job):
    text = generate_text(random.Random(0), 80)
    rows = [
        (doc_id, edge_case_text, None, None, None)
        for doc_id, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, text, "en", "s", 1),
        (50, text, "en", "s", 1),
        (50, "other", "de", "s", 5),
        (None, text, "en", "s", 1),
    ]
    labels = [
        (0, 1, 0),
        (1, None, None),
        (None, 1, 1),
        (50, 1, 1),
        (50, 1, 1),
        (50, 0, 0),
        (4, 7, 7),
        (5, 1, 0),
        (8, 1, 1),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, None), (None, text), (2, ""), (3, text)],
    )
    assert {row.doc_id for row in job(spark, corpus_dir).collect()} >= {
        *range(len(EDGE_CASE_TEXTS)),
        50,
    }


def test_job_runs_from_cli(spark, tmp_path):
    dir_args = [
        "--input-dir",
        write_corpus(tmp_path / "in", ["Hello world"]),
        "--result-dir",
        f"{tmp_path}/result",
    ]
    group_main("llm", ["bpe_round_trip", *dir_args])
    assert spark.read.parquet(f"{tmp_path}/result").first().n_tokens == 2

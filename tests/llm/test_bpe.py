import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, chunks, jobs
from tallyhouse.llm.chunks import SPLIT_PATTERN, get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import assert_same_rows, sample_dir, to_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0 　'stlredvm.!1é日🙂"), max_size=30
)


def build_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(get_vocabulary_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module", params=[jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    vocabulary = bpe.read_ranks(get_vocabulary_path(request.param))
    return bpe.text_encoder(vocabulary), build_reference_encoder(vocabulary)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.one_of(EDGE_CASE_TEXT_STRATEGY, st.text(max_size=40)), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_code_points(tokens):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    reference_encode = build_reference_encoder(tokens)
    encoded = bpe.text_encoder(tokens).encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if ids != reference_encode(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_on_dense_vocabularies(seed):
    rng = random.Random(seed)
    vocabulary = [bytes([byte]) for byte in range(256)]
    while len(vocabulary) < 290:
        ids = build_reference_encoder(vocabulary)("".join(rng.choices("aab", k=60)))
        i = rng.randrange(len(ids) - 1)
        vocabulary.append(vocabulary[ids[i]] + vocabulary[ids[i + 1]])
    encoder = bpe.BacktrackingEncoder(vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    for piece in (
        "".join(rng.choices("aab", k=rng.randint(1, 50))) for _ in range(200)
    ):
        assert encoder.encode(piece) == reference_encode(piece)


def test_long_piece_is_encoded_in_linear_time(tokens):
    encoder = bpe.BacktrackingEncoder(tokens)
    piece = "".join(random.Random(7).choices("aeinrst", k=200_000))
    assert (
        b"".join(tokens[token_id] for token_id in encoder.encode(piece))
        == piece.encode()
    )
    assert sum(encoder.compatible.cache_info()[:2]) < 3 * len(piece)


def test_chunk_cache_eviction_does_not_change_encoding(tokens, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_MEMO_BYTES", 500)
    rng = random.Random(8)
    encoder = bpe.text_encoder(tokens)
    reference_encode = build_reference_encoder(tokens)
    for text in (generate_text(rng, 200) for _ in range(10)):
        assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


def test_job_matches_tiktoken_and_round_trips_text(spark, tokens, tmp_path):
    reference_encode = build_reference_encoder(tokens)

    def build_expected_row(doc_id, text):
        ids = reference_encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    for corpus_dir in (
        sample_dir("sf0.01"),
        write_corpus(
            tmp_path, [*EDGE_CASE_TEXTS, generate_text(random.Random(9), 100_000)]
        ),
    ):
        expected = [
            build_expected_row(doc_id, text or "")
            for doc_id, text in read_texts(corpus_dir).items()
        ]
        assert_same_rows(jobs.bpe_round_trip(spark, corpus_dir), expected)


def test_encode_preserves_extra_columns_and_decode_skips_null_ids(spark, tokens):
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(documents(spark, ["Hello world", None])), tokens
    )
    assert to_tuples(encoded_df, "ids row") == [([15496, 995], "extra"), ([], "extra")]
    ids_df = spark.createDataFrame([(None,), ([15496, None, 995],)], "ids array<int>")
    assert to_tuples(ids_df.select(bpe.decode_ids(spark, F.col("ids"), tokens))) == [
        (b"",),
        (b"Hello world",),
    ]

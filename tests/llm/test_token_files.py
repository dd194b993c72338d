import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.chunks import get_vocabulary_path
from tallyhouse.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tallyhouse.llm.token_files import TokenFiles, text_tokeniser, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_bpe import EDGE_CASE_TEXT_STRATEGY
from tests.support.data import assert_same_rows, sample_dir, to_tuples


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_eos(texts):
    encodings = load_reference_tokenizer(jobs.TOKENIZER_FILE).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenisers(request):
    tokenizer = load_reference_tokenizer(request.param)
    return text_tokeniser(tokenizer.to_str()), tokenizer


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.one_of(EDGE_CASE_TEXT_STRATEGY, st.text(max_size=40)), min_size=1, max_size=5
    )
)
def test_token_ids_match_reference_tokenizer(tokenisers, texts):
    tokenize, reference = tokenisers
    assert tokenize(pa.array(texts)).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    counts=st.lists(st.integers(1, 200), min_size=1, max_size=6),
    limit=st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, limit):
    lengths = compute_code_lengths(np.array([0, *counts]), limit)[1:].tolist()
    candidates = itertools.product(range(1, limit + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    )
    assert (
        max(lengths) <= limit
        and sum(2.0**-length for length in lengths) <= 1
        and np.dot(lengths, counts) == min_cost
    )


def test_codes_are_canonical():
    bits, _ = CanonicalHuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.arange(4)
    )
    assert f"{int.from_bytes(bits[:2], 'big'):016b}".startswith("10" "0" "110" "111")


@pytest.mark.parametrize("limit", [6, 12, 24])
def test_decodes_arbitrary_ranges_from_checkpoints(limit):
    lengths = compute_code_lengths(2 ** np.arange(40), limit)
    code = CanonicalHuffmanCode(lengths)
    ids = np.random.default_rng(0).integers(0, 40, 3000)
    bits, checkpoints = code.encode(ids)
    assert lengths.max() == limit
    for start, stop in [(0, 3000), (0, 1), (255, 257), (512, 768), (2999, 3000)]:
        assert (
            code.decode(bits, checkpoints, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_rejects_too_many_symbols_for_code_length_limit():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_token_file_job_round_trip_matches_reference_tokenizer(spark, tmp_path):
    for corpus_dir in (
        sample_dir("sf0.01"),
        write_corpus(tmp_path / "odd", EDGE_CASE_TEXTS),
        write_corpus(tmp_path / "null", [None]),
    ):
        doc_ids, texts = zip(*sorted(read_texts(corpus_dir).items()))
        token_ids = encode_with_eos(texts)
        starts = itertools.accumulate(map(len, token_ids), initial=0)
        expected = [
            (doc_id, start, len(tokens), zlib.crc32(tokens))
            for doc_id, start, tokens in zip(doc_ids, starts, token_ids)
        ]
        assert_same_rows(jobs.token_file_contents(spark, corpus_dir), expected)


def test_token_files_are_ordered_compact_and_support_random_access(spark, tmp_path):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.choice([0, 5, 300, 5000])) for _ in range(40)]
    corpus_df = with_conflicting_columns(documents(spark, texts))
    output_dir = tmp_path / "tokens"
    write_token_files(
        corpus_df.union(corpus_df),
        get_vocabulary_path(jobs.TOKENIZER_FILE),
        str(output_dir),
        end_id=0,
        block_ids=2000,
    )
    blocks = [
        block
        for path in sorted(output_dir.glob("blocks/*.parquet"))
        for block in pq.read_table(path).to_pylist()
    ]
    stream = np.concatenate(encode_with_eos(texts))
    assert len(blocks) > 10 and [
        doc_id for block in blocks for doc_id in block["doc_ids"]
    ] == list(range(40))
    token_probs = np.unique(stream, return_counts=True)[1] / len(stream)
    assert (
        8 * sum(len(block["bits"]) for block in blocks) / len(stream)
        < -token_probs @ np.log2(token_probs) + 0.1
    )

    files = TokenFiles(spark, str(output_dir))
    assert (
        b"".join(ids for _, ids in sorted(to_tuples(files.documents(), "start ids")))
        == stream.tobytes()
    )
    for start, stop in [(777, 30_001), (len(stream) - 3, len(stream) + 9), (5, 5)]:
        assert (
            b"".join(ids for _, ids in sorted(to_tuples(files.stream(start, stop))))
            == stream[start:stop].tobytes()
        )

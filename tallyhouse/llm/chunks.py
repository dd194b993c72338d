"""Cached tokenisation that encodes each distinct word once.

Byte-level BPE first splits a text by SPLIT_PATTERN and never merges across the resulting pieces. Some piece
boundaries can be detected from two adjacent bytes alone. Splitting there gives chunks, mostly single words,
whose tokenisation is independent of context, so each worker caches the token ids of the chunks it has seen.
"""

import os
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import (
    iter_bounded_slices,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    lengths_to_offsets,
)

# The pre-tokenisation pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MAX_MEMO_BYTES = 24 << 20
MAX_BATCH_BYTES = 3 << 19
CHUNKS_PER_BATCH = 512


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the vocabularies, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class ChunkEncoder:
    """Encodes full texts, calling ``encode`` only for chunks that are not cached.

    ``encode`` returns the concatenated token ids of a list of texts. ``token_lengths`` is each token's byte length.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[int]], token_lengths: Sequence[int]
    ):
        self._encode = encode
        self._token_bytes = np.array(token_lengths)
        self._boundaries = _build_safe_boundary_table()
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be non-null."""
        batches = iter_bounded_slices(np.diff(flatten_bytes(texts)[1]), MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [
                pa.array([], TOKEN_IDS_TYPE),
                *(self._encode_part(texts[batch]) for batch in batches),
            ]
        )

    def _encode_part(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._boundaries.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        return unflatten_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)]
        )

    def _recall(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            self._chunks, self._ids = (
                self._chunks[: len(self._chunks) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            new_chunks = distinct_chunks.take(cache_misses)
            batches = (
                new_chunks[i : i + CHUNKS_PER_BATCH]
                for i in range(0, len(new_chunks), CHUNKS_PER_BATCH)
            )
            self._ids = pa.concat_arrays([self._ids, *map(self._encode_new, batches)])
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return self._ids.take(cache_indices)

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        """Encode uncached chunks, concatenating those separated by a safe boundary to reduce per-text overhead."""
        data, offsets = flatten_bytes(chunks)
        inner_offsets = offsets[1:-1]
        text_offsets = np.concatenate(
            [
                [0],
                inner_offsets[
                    ~self._boundaries[data[inner_offsets - 1], data[inner_offsets]]
                ],
                [len(data)],
            ]
        )
        ids = np.fromiter(
            self._encode(
                unflatten_bytes(data, text_offsets).cast(pa.large_string()).to_pylist()
            ),
            np.int32,
        )
        return unflatten_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _build_safe_boundary_table() -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs where SPLIT_PATTERN matches each side independently.

    A boundary is safe before whitespace, unless the preceding byte could itself end a whitespace character,
    and between an ASCII letter and a following ASCII non-letter.
    """
    whitespace = [
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
    can_end_whitespace = np.isin(
        np.arange(256), [character[-1] for character in whitespace]
    )
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    boundaries = np.outer(is_letter, ~is_letter & (np.arange(256) < 0x80))
    boundaries[np.ix_(~can_end_whitespace, list(b" \t\r\n"))] = True
    return boundaries

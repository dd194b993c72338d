"""Prefix-filter index over benchmark windows, used as the broadcast side of the join in ``decontamination``."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import (
    iter_bounded_slices,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    make_struct_array,
)

SHINGLE_WORDS = 3
UNKNOWN_ID = -1
MAX_BATCH_CANDIDATES = 1 << 18


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat binary array of words, and return it with each text's offset into it."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


@dataclass(frozen=True)
class ShingledTexts:
    """Texts encoded as benchmark word ids, with the ids (``shingles``) and start positions (``places``) of matches."""

    words: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    shingles: np.ndarray


class BenchmarkWindows:
    """Deduplicated sliding windows over benchmark items, with one row of word ids and shingle ids per window."""

    def __init__(self, items: pa.Table, window_words: int):
        words, offsets = split_words(items["text"].combine_chunks())
        encoded_words = words.dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        window_sizes = np.minimum(np.diff(offsets), window_words)
        window_counts = np.where(
            window_sizes > 0, np.diff(offsets) - window_sizes + 1, 0
        )
        item_rows = lengths_to_row_indices(window_counts)
        columns = np.arange(window_words)
        word_ids = encoded_words.indices.to_numpy().take(
            ranges(offsets[:-1], window_counts)[:, None] + columns, mode="clip"
        )
        word_ids[columns >= window_sizes[item_rows, None]] = UNKNOWN_ID
        self.words, window_ids = np.unique(word_ids, axis=0, return_inverse=True)
        self.sizes = np.count_nonzero(self.words != UNKNOWN_ID, axis=1)

        self.item_ids = pc.unique(items["item_id"]).sort()
        item_indices = pc.index_in(items["item_id"], self.item_ids).to_numpy()
        window_ids, self.items = _deduplicate_pairs(
            window_ids.ravel(), item_indices[item_rows]
        )
        self.item_offsets = np.searchsorted(window_ids, np.arange(len(self.words) + 1))

        self.shingle_sizes = np.minimum(self.sizes, SHINGLE_WORDS)
        self.has_shingle = columns <= (self.sizes - self.shingle_sizes)[:, None]
        shingle_starts = np.flatnonzero(self.has_shingle)
        hashes = _hash_shingles(
            self.words.ravel(),
            shingle_starts,
            self.shingle_sizes[shingle_starts // window_words],
        )
        self.shingles = np.zeros(self.words.shape, np.int32)
        self.keys, self.shingles[self.has_shingle] = np.unique(
            hashes, return_inverse=True
        )

    def shingle(self, texts: pa.Array) -> ShingledTexts:
        """Find all occurrences of the benchmark's shingles in non-null texts."""
        words, offsets = split_words(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(UNKNOWN_ID).to_numpy()
        positions = [np.zeros(0, np.int64)]
        shingles = [np.zeros(0, np.int64)]
        all_in_vocabulary = word_ids != UNKNOWN_ID
        for size in range(1, SHINGLE_WORDS + 1):
            if size in self.shingle_sizes:
                starts = np.flatnonzero(all_in_vocabulary)
                hashes = _hash_shingles(word_ids, starts, size)
                shingle_ids = np.minimum(
                    np.searchsorted(self.keys, hashes), len(self.keys) - 1
                )
                positions.append(starts[self.keys[shingle_ids] == hashes])
                shingles.append(shingle_ids[self.keys[shingle_ids] == hashes])
            all_in_vocabulary = all_in_vocabulary[:-1] & all_in_vocabulary[1:]
        return ShingledTexts(
            word_ids, offsets, np.concatenate(positions), np.concatenate(shingles)
        )


class PrefixIndex:
    """Inverted index from each shingle to the windows whose prefix contains it, with its position in each."""

    def __init__(
        self,
        items: pa.Table,
        window_words: int,
        frequencies: np.ndarray,
        min_containment: float,
    ):
        self.windows = windows = BenchmarkWindows(items, window_words)
        shingle_counts = windows.has_shingle.sum(axis=1)
        self._needed = np.ceil(np.round(min_containment * shingle_counts, 9)).clip(1)
        rarest_first = np.lexsort(
            (
                windows.shingles,
                np.append(frequencies, 0)[windows.shingles],
                ~windows.has_shingle,
            )
        )
        window_ids, ranks = np.nonzero(
            np.arange(window_words) <= (shingle_counts - self._needed)[:, None]
        )
        positions = rarest_first[window_ids, ranks]
        shingle_ids = windows.shingles[window_ids, positions]
        shingle_order = np.argsort(shingle_ids, kind="stable")
        self._window = window_ids[shingle_order]
        self._position = positions[shingle_order]
        self._offsets = lengths_to_offsets(
            np.bincount(shingle_ids, minlength=len(windows.keys))
        )

    def candidates(
        self, shingled: ShingledTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (text rows, window ids, start positions) that pass the prefix and bounds filters."""
        posting_counts = np.diff(self._offsets)[shingled.shingles]
        for batch in iter_bounded_slices(posting_counts, MAX_BATCH_CANDIDATES):
            postings = ranges(
                self._offsets[shingled.shingles[batch]], posting_counts[batch]
            )
            positions = np.repeat(shingled.places[batch], posting_counts[batch])
            rows = np.searchsorted(shingled.offsets, positions, "right") - 1
            window_ids = self._window[postings]
            starts = positions - self._position[postings]
            max_starts = (
                shingled.offsets[rows + 1]
                - shingled.offsets[rows]
                - self.windows.sizes[window_ids]
            )
            relative_starts = starts - shingled.offsets[rows]
            # When aligned on the matching shingle, the window must lie entirely within the text.
            in_bounds = (0 <= relative_starts) & (relative_starts <= max_starts)
            yield rows[in_bounds], window_ids[in_bounds], starts[in_bounds]

    def overlap(self, texts: pa.Array) -> pa.Array:
        """Return each non-null text's ``n_words``, the ``spans`` covered by matching windows, and their ``items``."""
        windows = self.windows
        shingled = self.windows.shingle(texts)
        # Pad each text with one extra position so that spans never merge across text boundaries.
        coverage_deltas = np.zeros(len(shingled.words) + len(texts), np.int32)
        matched_rows = matched_items = np.zeros(0, np.int64)
        for rows, window_ids, starts in self.candidates(shingled):
            is_match = self._verify(shingled.words, window_ids, starts)
            rows = rows[is_match]
            window_ids = window_ids[is_match]
            starts = starts[is_match]
            np.add.at(coverage_deltas, starts + rows, 1)
            np.add.at(coverage_deltas, starts + rows + windows.sizes[window_ids], -1)
            rows, window_ids = _deduplicate_pairs(rows, window_ids)
            item_counts = np.diff(windows.item_offsets)[window_ids]
            batch_items = windows.items[
                ranges(windows.item_offsets[window_ids], item_counts)
            ]
            matched_rows, matched_items = _deduplicate_pairs(
                np.append(matched_rows, np.repeat(rows, item_counts)),
                np.append(matched_items, batch_items),
            )

        padded_offsets = shingled.offsets + np.arange(len(texts) + 1)
        endpoints = np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        )
        endpoint_offsets = np.searchsorted(endpoints, padded_offsets)
        endpoints -= np.repeat(padded_offsets[:-1], np.diff(endpoint_offsets))
        return make_struct_array(
            n_words=np.diff(shingled.offsets),
            spans=unflatten_lists(
                make_struct_array(start=endpoints[::2], stop=endpoints[1::2]),
                endpoint_offsets // 2,
            ),
            items=unflatten_lists(
                windows.item_ids.take(matched_items),
                np.searchsorted(matched_rows, np.arange(len(texts) + 1)),
            ),
        )

    def _verify(
        self, word_ids: np.ndarray, window_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates whose aligned text matches enough of the window's shingles."""
        windows = self.windows
        columns = np.arange(windows.words.shape[1])
        is_mismatch = (
            word_ids.take(starts[:, None] + columns, mode="clip")
            != windows.words[window_ids]
        )
        mismatches_before = np.pad(
            is_mismatch.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0))
        )
        shingle_ends = np.minimum(
            columns + windows.shingle_sizes[window_ids, None], len(columns)
        )
        shingle_matches = (
            np.take_along_axis(mismatches_before, shingle_ends, axis=1)
            == mismatches_before[:, :-1]
        )
        return (
            np.count_nonzero(shingle_matches & windows.has_shingle[window_ids], axis=1)
            >= self._needed[window_ids]
        )


def _hash_shingles(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Hash the shingles at ``starts``. A collision only adds a false positive, which verification rejects."""
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(SHINGLE_WORDS):
        hashes = hashes * 2_000_003 + np.where(
            offset < sizes, word_ids.take(starts + offset, mode="clip"), UNKNOWN_ID
        )
    return hashes


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two arrays of small non-negative integers."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)

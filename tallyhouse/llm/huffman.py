"""Length-limited canonical Huffman coding for token files."""

import numpy as np

from tallyhouse.llm.ragged import changes, lengths_to_offsets

MAX_CODE_BITS = 24
CHECKPOINT_INTERVAL = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` bits. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Each level holds all symbols plus the
    pairwise packages of the previous level, sorted by weight. The 2n - 2 lowest-weight items of the last level
    are expanded, and a symbol's code length is the number of levels in which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit from {max(len(used_ids) - 1, 1).bit_length()} to {MAX_CODE_BITS} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    level_weights = np.zeros(0, np.int64)
    symbol_masks = []
    for _ in range(max_bits):
        weights = np.concatenate(
            [counts[ids_by_count], level_weights[:-1:2] + level_weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        level_weights = weights[order]
        symbol_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_symbol in reversed(symbol_masks):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[ids_by_count[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class CanonicalHuffmanCode:
    """A Huffman code defined entirely by its code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        sorted_ids = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        # The decoding table maps every ``_width``-bit pattern that starts with a code to that code's id and length.
        pattern_counts = 1 << self._width - lengths[sorted_ids].astype(np.int64)
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: pattern_counts.sum()] = np.repeat(
            sorted_ids << 5 | lengths[sorted_ids], pattern_counts
        )
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[sorted_ids] = (
            lengths_to_offsets(pattern_counts)[:-1].astype(np.uint64)
            << 64 - self._width
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning an MSB-first bitstream and the bit offset of every CHECKPOINT_INTERVAL-th id."""
        bit_offsets = lengths_to_offsets(self._lengths[ids])[:-1]
        # A code starts in one 32-bit word and may overflow into the next. At least one code starts in every word.
        shifted_codes = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(changes(bit_offsets >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::CHECKPOINT_INTERVAL]

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, vectorised across all checkpoints covering that range."""
        first_checkpoint = start // CHECKPOINT_INTERVAL
        bit_offsets = checkpoints[
            first_checkpoint : -(-stop // CHECKPOINT_INTERVAL)
        ].astype(np.int64)
        padded = bitstream + bytes(CHECKPOINT_INTERVAL * MAX_CODE_BITS // 8 + 4)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1)
        entries = np.empty((CHECKPOINT_INTERVAL, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = word_at_byte[bit_offsets >> 3] << (bit_offsets & 7).astype(
                np.uint32
            )
            step_entries[:] = self._table[lookahead >> 32 - self._width]
            bit_offsets += step_entries & 31
        num_skipped = first_checkpoint * CHECKPOINT_INTERVAL
        return (entries.T.ravel()[start - num_skipped : stop - num_skipped] >> 5).view(
            np.int32
        )

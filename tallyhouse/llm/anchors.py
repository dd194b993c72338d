"""Anchors (minimisers): keys that are always equal for identical byte windows, and usually for adjacent ones.

A window's anchor is the minimum hash over its substrings of a fixed, shorter length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import changes, flatten_bytes

# Shorter substrings give longer runs per anchor, but more chance matches.
ANCHOR_LENGTH_RATIO = 0.36
BLOCK_WINDOWS = 1 << 15


def find_anchor_runs(
    texts: pa.Array, length: int, substring_ratio: float = ANCHOR_LENGTH_RATIO
) -> pa.RecordBatch:
    """Group the start offsets of all ``length``-byte windows of non-null texts into runs that share an anchor.

    Returns each run's ``row`` in ``texts``, its ``start`` and ``stop`` within that text, and its ``anchor``.
    The anchor of any duplicated window appears in at least two runs.
    """
    data, offsets = flatten_bytes(texts)
    substring_length = max(1, round(substring_ratio * length))
    hash_constants = np.random.PCG64(0).random_raw(256) | np.uint64(1)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True

    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(data) - length + 1, BLOCK_WINDOWS):
        block = hash_constants.take(
            data[block_start : block_start + BLOCK_WINDOWS + length - 1]
        )
        hashes = _rolling_reduce(
            block,
            substring_length,
            lambda left, right, step: left * hash_constants[step] + right,
        )
        min_hashes = _rolling_reduce(
            hashes,
            length - substring_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        is_run_start = (
            changes(min_hashes)
            | is_boundary[block_start : block_start + len(min_hashes)]
        )
        # Duplicate windows within a run imply that its anchor hash recurs. One split there exposes the duplicate.
        recurrences = np.flatnonzero(
            (hashes[-len(min_hashes) :] == min_hashes) & ~is_run_start
        )
        is_run_start[
            recurrences[
                changes(np.searchsorted(np.flatnonzero(is_run_start), recurrences))
            ]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + block_start)
        anchors.append(min_hashes[run_starts])

    start = np.concatenate(starts)
    row = np.searchsorted(offsets, start, "right") - 1
    stop = np.append(start, len(data) - length + 1)[1:]
    runs = {
        "row": row,
        "start": (start - offsets[row]).astype(np.int32),
        "stop": (stop - offsets[row]).astype(np.int32),
        "anchor": np.concatenate(anchors).view(np.int64),
    }
    return pa.record_batch(runs).filter(start < window_ends[row])


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span at each step. The last step may overlap."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:], span.bit_length())
        span += shift
    return values

"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013) with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). Suffixes are never compared directly. From the last column to the first,
each round inserts one symbol per string, at a position derived from the previously inserted symbol.

The transform is stored in a file with one entry per suffix: its preceding symbol and its LCP length with the
previous suffix in sort order. Each round reads that file once sequentially and writes the next version,
keeping only one block and a few integers per string in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tallyhouse.llm.ragged import flatten_bytes

ALPHABET_SIZE = 256
BLOCK_ENTRIES = 1 << 16


@dataclass(frozen=True)
class SortedSuffixes:
    """The sorted suffixes of some strings, one per row. Empty suffixes come first, and equal ones are adjacent."""

    # For each row, the byte preceding its suffix, or -1 if the suffix is a whole string.
    bwt: np.ndarray
    # LCP array: for each row, the common prefix length with the previous row, up to the cap.
    common: np.ndarray
    # Inverse suffix array: for each input byte, the row of the suffix that starts there.
    rows: np.ndarray


@dataclass(frozen=True)
class _RoundUpdates:
    """The insertions and LCP updates for one round. Positions are ascending and refer to the round's output file."""

    inserted: np.ndarray
    corrected: np.ndarray
    common: np.ndarray


def sort_suffixes(strings: pa.Array, cap: int, scratch_dir: str) -> SortedSuffixes:
    """Sort the suffixes of non-empty binary ``strings``, computing LCP lengths up to ``cap`` bytes.

    Temporary files are written to ``scratch_dir`` under unique names and deleted afterwards.
    """
    data, offsets = flatten_bytes(strings)
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    # Active strings per column. A string becomes active, with its empty suffix, at the column equal to its length.
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0) + 2), "right"
    )
    entry_type = np.min_scalar_type(cap << 8)

    empty = np.zeros(0, np.int64)
    active_ids = empty
    next_updates = _RoundUpdates(empty, empty, empty)
    size = 0
    with closing(_VersionedFile(scratch_dir)) as bwt_file:
        for column in reversed(range(len(active_counts) - 1)):
            new_ids = np.arange(active_counts[column + 1], active_counts[column])
            active_ids = np.append(new_ids, active_ids)
            inserted = np.append(new_ids, next_updates.inserted + len(active_ids))
            updates = _RoundUpdates(
                inserted, next_updates.corrected + len(active_ids), next_updates.common
            )
            symbols = data[starts[active_ids] + column - 1]
            size += len(active_ids)
            with bwt_file.rewrite() as (source, target):
                next_updates = _extend(
                    _merge_updates(source, target, size, entry_type, updates, symbols),
                    cap,
                )
            active_ids = (
                active_ids[np.argsort(symbols, kind="stable")] if column else active_ids
            )
        entries = np.frombuffer(bwt_file.read(), entry_type)

    bwt = (entries & 0xFF).astype(np.int16)
    bwt[inserted] = -1
    # A stable sort of the BWT maps each suffix to the next shorter one. Follow that mapping to traverse each string.
    next_row = np.argsort(bwt, kind="stable")
    rows = np.empty(len(data), np.int64)
    current_rows = inserted[np.argsort(active_ids)]
    for column, count in enumerate(active_counts[1:]):
        rows[starts[:count] + column] = current_rows[:count]
        current_rows = next_row[current_rows[:count]]
    return SortedSuffixes(bwt, entries >> 8, rows)


class _VersionedFile:
    """A temporary file that is replaced by a new version in each round."""

    def __init__(self, scratch_dir: str):
        self._system, self._folder = FileSystem.from_uri(scratch_dir)
        self._paths: list[str] = []

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        source = (
            self._system.open_input_stream(self._paths[-1])
            if self._paths
            else pa.BufferReader(b"")
        )
        path = f"{self._folder}/bwt-{uuid.uuid4().hex}"
        with source, self._system.open_output_stream(path) as target:
            self._paths.append(path)
            yield source, target
        self._keep_last(1)

    def read(self) -> bytes:
        with self._system.open_input_stream(self._paths[-1]) as source:
            return source.read()

    def close(self) -> None:
        self._keep_last(0)

    def _keep_last(self, count: int) -> None:
        while len(self._paths) > count:
            self._system.delete_file(self._paths.pop(0))


def _merge_updates(
    source: pa.NativeFile,
    target: pa.NativeFile,
    size: int,
    entry_type: np.dtype,
    updates: _RoundUpdates,
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Copy ``source`` to ``target``, applying ``updates``. Yield each written block with a mask of its new entries."""
    for start in range(0, size, BLOCK_ENTRIES):
        end = min(start + BLOCK_ENTRIES, size)
        insert_slice = slice(*updates.inserted.searchsorted((start, end)))
        inserted = updates.inserted[insert_slice] - start
        is_new = np.zeros(end - start, bool)
        is_new[inserted] = True
        entries = np.empty(end - start, entry_type)
        entries[~is_new] = np.frombuffer(
            source.read((len(entries) - len(inserted)) * entry_type.itemsize),
            entry_type,
        )
        entries[inserted] = symbols[insert_slice]
        lcp_slice = slice(*updates.corrected.searchsorted((start, end)))
        corrected = updates.corrected[lcp_slice] - start
        entries[corrected] = entries[corrected] & 0xFF | updates.common[lcp_slice] << 8
        target.write(entries)
        yield entries, is_new


def _extend(blocks: Iterator[tuple[np.ndarray, np.ndarray]], cap: int) -> _RoundUpdates:
    """Compute the updates that prepend each new entry's symbol to its suffix. Positions exclude empty suffixes.

    Extended suffixes sort by their first symbol, then by the order of the entries they extend. The LCP of two
    adjacent ones with the same first symbol is one plus the minimum LCP between those entries. An LCP value is
    therefore needed for each new entry and for the next entry with the same symbol.
    """
    symbol_counts = np.zeros(ALPHABET_SIZE, np.int64)
    # The minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
    running_min_lcp = np.full(ALPHABET_SIZE, -1)
    results = [np.zeros((4, 0), np.int64)]
    for entries, is_new in blocks:
        bwt, lcp = entries.astype(np.uint8), entries >> 8
        symbol_order = bwt.argsort(kind="stable")
        bounds = np.append(
            bwt.searchsorted(
                np.arange(ALPHABET_SIZE, dtype=np.uint8), sorter=symbol_order
            ),
            len(bwt),
        )
        block_symbols = np.flatnonzero(bounds[1:] > bounds[:-1])
        needs_lcp = is_new.take(symbol_order)
        needs_lcp[1:] |= needs_lcp[:-1]
        # A symbol's first entry in this block may follow a new entry in an earlier block.
        needs_lcp[bounds[block_symbols]] = True
        selected = np.flatnonzero(needs_lcp)
        positions = symbol_order[selected]
        symbols = bwt[positions]
        ranks = selected - bounds[symbols]
        is_first = ranks == 0
        min_lcp = _range_minima(
            lcp,
            np.where(is_first, 0, symbol_order[selected - 1] + 1),
            positions + 1,
            cap,
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], running_min_lcp[block_symbols]
        )
        results.append(
            np.stack(
                [symbols, symbol_counts[symbols] + ranks, min_lcp, is_new[positions]]
            )
        )

        symbol_counts += bounds[1:] - bounds[:-1]
        running_min_lcp = np.minimum(running_min_lcp, lcp.min())
        running_min_lcp[block_symbols] = _range_minima(
            lcp, symbol_order[bounds[block_symbols + 1] - 1] + 1, len(bwt), cap
        )
    results = np.concatenate(results, axis=1)
    symbols, ranks, min_lcp, is_new = results[
        :, results[0].astype(np.uint8).argsort(kind="stable")
    ]
    positions = (np.cumsum(symbol_counts) - symbol_counts)[symbols] + ranks
    return _RoundUpdates(positions[is_new > 0], positions, np.minimum(min_lcp + 1, cap))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int, cap: int
) -> np.ndarray:
    """Return the minimum of each range, or ``cap`` for an empty range at the end of ``values``."""
    # reduceat also reduces from each stop to the next start. Reversing the range order keeps those gaps empty.
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, stops
    return np.minimum.reduceat(
        np.append(values, values.dtype.type(cap)), bounds.ravel()
    )[-2::-2].astype(np.int64)

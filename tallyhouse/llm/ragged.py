"""Task-side helpers for ragged arrays, stored as a flat values array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def compute_run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices covering all rows, each with a total size of at most ``limit``. An oversized row gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and the row offsets."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings, and the row offsets."""
    concatenated = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def unflatten_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from code points and row offsets. Inverse of ``flatten_code_points``."""
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    character_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return unflatten_bytes(data, character_starts[offsets]).cast(pa.string())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements of non-null numeric lists, and the row offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(get_list_lengths(lists))


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and row offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_token_ids(lists: pa.Array) -> pa.Array:
    """Pack non-null lists of token ids as little-endian uint32, the format that training code memory-maps."""
    token_ids, offsets = flatten_lists(lists)
    return unflatten_bytes(token_ids.astype("<u4"), 4 * offsets).cast(pa.binary())


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the lengths of non-null lists."""
    return lists.value_lengths().to_numpy()


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

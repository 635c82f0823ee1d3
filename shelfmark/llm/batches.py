"""Arrow and NumPy helpers for the code that runs inside tasks."""

import functools
import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a function over batches hand its memory back at the end. Its worker lives on beside later stages."""

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            # NumPy and Python use this allocator.
            pa.system_memory_pool().release_unused()

    return run


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive (start, stop) spans whose sizes add up to less than ``limit`` plus their last."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of a text column, which bounds the working memory."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary array, and each value's offset in them. Null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``data``, cut at ``offsets``, which count its items."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list array, and each list's offset in them. Null has no values."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(
    lists: pa.ListArray | pa.ChunkedArray, width: int
) -> np.ndarray:
    """The lists as the rows of a matrix, shorter ones filled up with zeros."""
    values, offsets = flatten_list_array(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix

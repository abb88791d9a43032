"""Helpers for processing Arrow batches in small chunks to keep Python worker memory usage stable."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 3 * 2**20
_SIZE_BYTES = 8


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of `text` each. Oversized values are never split."""
    for batch in batches:
        for start, stop in slice_ranges(batch["text"]):
            yield batch.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, stop) row ranges covering a few megabytes of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(find_run_offsets(np.cumsum(sizes) // _SLICE_BYTES).tolist())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by integer keys into tables of a few megabytes, without splitting a group."""
    pending_batches = []
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            table = pa.Table.from_batches(
                [*pending_batches, batch.slice(start, rows_per_slice)]
            )
            last_group_start = find_run_offsets(
                *[table[key].to_numpy() for key in keys]
            )[-2]
            if last_group_start:
                yield table.slice(0, last_group_start)
            pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
    release_memory()


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and element offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array with zstd, byte-shuffling it first so that similar bytes are adjacent."""
    shuffled = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(shuffled).to_bytes(_SIZE_BYTES, "little") + pa.compress(
        shuffled, "zstd", asbytes=True
    )


def decompress_array(value: pa.BinaryScalar, dtype: str) -> np.ndarray:
    """Decompress the output of `compress_array` into an array of the given dtype."""
    data = value.as_buffer()
    itemsize = np.dtype(dtype).itemsize
    shuffled = pa.decompress(
        data[_SIZE_BYTES:],
        int.from_bytes(data[:_SIZE_BYTES], "little"),
        "zstd",
        asbytes=True,
    )
    return (
        np.stack(np.frombuffer(shuffled, np.uint8).reshape(itemsize, -1), axis=1)
        .ravel()
        .view(dtype)
    )

"""Vectorized helpers that process text batches as flat NumPy arrays, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that chunks of very short texts also stay small.
_ROW_OVERHEAD_BYTES = 256


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`, with nulls as empty strings. A text is never split."""
    texts = texts.cast(pa.string()).fill_null("")
    cumulative_bytes = sizes_to_offsets(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    chunk_ids = (
        cumulative_bytes[:-1]
        * round(cumulative_bytes[-1] / chunk_bytes)
        // cumulative_bytes[-1]
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` as an Arrow UDF. It receives a chunk of non-null texts and returns one value per text."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Marked non-deterministic so the optimizer does not inline the UDF into every filter and field that uses it.
    return F.arrow_udf(apply_to_chunks, result_type).asNondeterministic()(text)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the integer column `key` into one batch per key value."""
    group_slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*np.unique(keys, return_index=True)[1], len(keys)]):
            if group_slices and keys[start] != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:end])
            current_key = keys[start]
    if group_slices:
        yield pa.concat_batches(group_slices)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start : start + size` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. An empty segment sums to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def segment_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment, their new offsets, and their counts within the segment."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return (
        values[first_indices[:-1]],
        np.searchsorted(first_indices, offsets),
        np.diff(first_indices),
    )


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the result of `segment_value_counts` without the counts."""
    return segment_value_counts(values, offsets)[:2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

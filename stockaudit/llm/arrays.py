"""Vectorized NumPy helpers for Arrow text batches, so that tasks avoid Python loops over bytes or words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20 times the size of the input text, so tasks process it in slices of this size.
SLICE_BYTES = 2 * 1024**2


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each. A single text is never split.

    Unused memory is released to the OS after each slice. A reused worker would otherwise stay at its peak usage.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    for start, stop in pairwise(boundaries if len(texts) else []):
        yield slice(start, stop)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def iter_sliced_arrays(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in their original order, chunked by :func:`iter_slices`."""
    return (texts[row_slice] for texts in batches for row_slice in iter_slices(texts))


def iter_rows(batches: Iterable[pa.RecordBatch], large_column: str) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one slice (see :func:`iter_slices`) at a time to limit memory use."""
    return (
        row
        for batch in batches
        for row_slice in iter_slices(batch[large_column])
        for row in batch[row_slice].to_pylist()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive value, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[np.frombuffer(members, np.uint8)] = True
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` is ``codes[offsets[i] : offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_lowercase_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase A-Z and split the texts on the ASCII characters in ``separators``."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_separator = byte_membership_mask(data, separators)
    is_word_byte = ~is_separator
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )

"""NumPy views of Arrow columns for vectorized text processing within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in slices of this size.
SLICE_BYTES = 2_500_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices without splitting values. Each exceeds ``max_bytes`` by at most one value."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    split_points = np.linspace(0, offsets[-1], offsets[-1] // max_bytes + 2)[:-1]
    for start, end in pairwise(
        np.unique([*np.searchsorted(offsets, split_points), len(values)])
    ):
        yield values[start:end]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte of UTF-8 text with its character's class, calling ``classify`` once per distinct character."""
    classes = np.frombuffer(
        bytearray(data).translate(bytes(classify(chr(n)) for n in range(128)) * 2),
        np.uint8,
    )
    multibyte_idx = np.flatnonzero(data >= 0x80)
    codes = code_points(data[multibyte_idx].tobytes().decode())
    distinct_codes = np.flatnonzero(np.bincount(codes))
    class_lookup = np.zeros(0x110000, np.uint8)
    class_lookup[distinct_codes] = [classify(chr(code)) for code in distinct_codes]
    classes[multibyte_idx] = np.repeat(
        class_lookup[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return classes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom unsigned 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15 + seed)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` unsigned integers."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(n_windows, window_size << 32, np.uint64)
    for offset in range(window_size):
        hashes = mix64(hashes + values[offset : offset + n_windows])
    return hashes

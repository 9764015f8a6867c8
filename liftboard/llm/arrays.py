"""NumPy utilities for hashing, finding runs of equal values and accessing Arrow binary buffers."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different, well-distributed bijection."""
    mixed = values + np.uint64(GOLDEN_RATIO_64 * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def scale_hashes(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes to integers in ``[0, size)``, preserving order. ``size`` must be at most 2**32."""
    return ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uint64 hashes. Sorting with the index packed into the low bits is much faster."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    ties = np.flatnonzero(packed[1:] ^ packed[:-1] <= index_mask)
    if (hashes[order[ties]] > hashes[order[ties + 1]]).any():
        return order[np.argsort(hashes[order], kind="stable")]
    return order


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*columns))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`buffers`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def as_list(values: pa.Array) -> list:
    """Convert an Arrow string array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()

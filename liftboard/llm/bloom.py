"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level (its bit length), and the key is inserted once for every level up to that one. A
lookup probes successive levels until the first miss, so a level may be overestimated but never underestimated.

The six bits of an entry share one 64-bit word (Putze, Sanders and Singler, 2007), so a probe is one memory access.
"""

import math
from dataclasses import dataclass

import numpy as np

from liftboard.llm.arrays import mix64, scale_hashes

# Keeps the false positive rate below 1%.
BITS_PER_ENTRY = 13
WORD_DTYPE = np.dtype("<u8")
MAX_LEVEL = 63
# Midpoint of the count range that each level represents.
LEVEL_COUNTS = np.append(0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5)

_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _entries(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = mix64(keys, level)
    mask1, mask2, mask3 = (
        _TWO_BIT_MASKS[(hashes.view(np.int64) >> shift) & 4095] for shift in (0, 12, 24)
    )
    return scale_hashes(hashes, n_words), mask1 | mask2 | mask3


def build_shard(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Build a serialised filter shard from distinct keys and their levels."""
    words = np.zeros(math.ceil((1 + levels.sum()) * BITS_PER_ENTRY / 64), WORD_DTYPE)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_entries(keys, level, len(words)))
    return words.tobytes()


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated filter shards and their byte offsets. Keys are range-partitioned evenly across the shards."""

    data: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        words = self.data.view(WORD_DTYPE)
        word_offsets = self.bounds // WORD_DTYPE.itemsize
        shard_ids = scale_hashes(keys, len(word_offsets) - 1)
        shard_starts = word_offsets[shard_ids]
        n_words = np.diff(word_offsets).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_idx, masks = _entries(keys, level, n_words)
            hits = np.flatnonzero(words[shard_starts + word_idx] & masks == masks)
            if not len(hits):
                break
            keys = keys[hits]
            shard_starts = shard_starts[hits]
            n_words = n_words[hits]
            active_idx = active_idx[hits]
            levels[active_idx] = level
        return levels

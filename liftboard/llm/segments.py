"""Byte-level tokenisation that encodes each distinct word only once.

No match of the split pattern below contains whitespace after non-whitespace, or a non-letter after a letter. Text
can therefore be split at these boundaries, and encoding the segments independently yields the same token ids as
encoding the full text.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from liftboard.llm.arrays import as_list, binary_array, buffers

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 2**20
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_SEGMENT_BYTES = 32


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 text that are guaranteed match boundaries, including the start and end."""
    is_split = np.ones(len(data) + 1, bool)
    # Visible ASCII and two-byte characters from U+00C0 onward are never whitespace.
    follows_non_space = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_split[1:-1] = follows_non_space & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_split


class SegmentEncoder:
    """Encodes texts to packed token ids using a segment-level ``encode`` function, caching short segments."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, segments))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            min(
                len(self._known) + len(cache_misses) - MAX_CACHE_ENTRIES,
                len(self._known),
            )
        ):
            self._known.popitem()
        for i, encoded in zip(
            cache_misses, self._encode([segments[i] for i in cache_misses])
        ):
            ids[i] = encoded
            if len(segments[i]) <= MAX_CACHED_SEGMENT_BYTES:
                self._known[segments[i]] = encoded
        return ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = buffers(texts)
        splits = safe_split_mask(data)
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        segments = binary_array(data, splits).dictionary_encode()
        encoded_segments = pa.array(
            self._ids_of(as_list(segments.dictionary)), pa.large_binary()
        )
        ids, segment_offsets = buffers(encoded_segments.take(segments.indices))
        return binary_array(ids, segment_offsets[splits.searchsorted(offsets)])

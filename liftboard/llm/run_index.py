"""A run-length Burrows-Wheeler transform (BWT) index with suffix array samples at run boundaries.

Based on Gagie, Navarro and Prezza (2018), with streaming matching statistics as in Boucher et al. (2021). Queries
are scanned from right to left. The match is extended while the BWT symbol equals the next query symbol. On a
mismatch, the longest match can only continue from the nearest run of that symbol above or below the current row.
"""

import numpy as np
import pyarrow as pa

from liftboard.llm.arrays import sizes_to_offsets, buffers, find_runs

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_WORD = 9, 7
# The number of these thresholds <= the XOR of two words equals the number of symbols from the first mismatch onward.
_DIFFERENCE_STEPS = 1 << _SYMBOL_BITS * np.arange(_SYMBOLS_PER_WORD)
# Offsets of the packed words compared in each iteration of the longest common prefix (LCP) scan.
_WORD_OFFSETS = _SYMBOLS_PER_WORD * np.arange(8)


def _packed_words(symbols: np.ndarray) -> np.ndarray:
    """Pack the ``_SYMBOLS_PER_WORD`` symbols starting at each position into one int64."""
    padded = np.append(symbols, np.full(_SYMBOLS_PER_WORD, _END, symbols.dtype))
    words = np.zeros(len(symbols), np.int64)
    for offset in range(_SYMBOLS_PER_WORD):
        words <<= _SYMBOL_BITS
        words |= padded[offset : offset + len(symbols)]
    return words


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the suffixes that are still tied in each round."""
    size = len(words)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = words
    depth = _SYMBOLS_PER_WORD
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        starts, sizes = find_runs(keys[order])
        rank[suffixes[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + depth]
        depth *= 2
    return suffixes


class RunLengthIndex:
    """A run-length BWT index over an array of byte strings. Matches never cross string boundaries."""

    def __init__(self, texts: pa.Array):
        data, offsets = buffers(texts)
        symbols = np.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR),
            np.int16(_END),
        )
        self._size = len(symbols)
        self._words = _packed_words(symbols)
        suffixes = _build_suffix_array(self._words)
        bwt = symbols[suffixes - 1]

        # Sort runs by (symbol, row), which is their order in the first column under the LF mapping.
        starts, lengths = find_runs(bwt)
        order = np.argsort(bwt[starts], kind="stable")
        run_ids = np.empty(len(order), np.min_scalar_type(-self._size))
        run_ids[order] = np.arange(len(order))
        self._run_of_row = np.repeat(run_ids, lengths)
        starts = starts[order]
        self._lengths = lengths[order]
        self._keys = np.append(
            bwt[starts].astype(np.int64) * self._size + starts, np.iinfo(np.int64).max
        )
        self._targets = sizes_to_offsets(self._lengths)
        # Pack each run's LF-mapping row offset and its symbol into one integer.
        self._moves = (self._targets[:-1] - starts) << _SYMBOL_BITS | bwt[starts]
        self._first_samples = np.append(suffixes[starts], 0)
        self._last_samples = suffixes[starts + self._lengths - 1]

    @property
    def run_count(self) -> int:
        return len(self._lengths)

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of the suffixes at positions ``left`` and ``right``, capped at ``limit``."""
        diff = self._words[left] ^ self._words[right]
        lcp = _SYMBOLS_PER_WORD - _DIFFERENCE_STEPS.searchsorted(diff, "right")
        active = np.flatnonzero((diff == 0) & (lcp < limit))
        while len(active):
            offsets = lcp[active, None] + _WORD_OFFSETS
            left_words, right_words = (
                self._words.take(pos[active, None] + offsets, mode="clip")
                for pos in (left, right)
            )
            diff = left_words ^ right_words
            differs = diff != 0
            differs[:, -1] = True
            word_index = np.arange(len(active)), differs.argmax(axis=1)
            lcp[active] = (
                offsets[word_index]
                + _SYMBOLS_PER_WORD
                - _DIFFERENCE_STEPS.searchsorted(diff[word_index], "right")
            )
            active = active[(diff[word_index] == 0) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)

    def _prepend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> None:
        """Extend each match (BWT row, text position, length) one symbol to the left, in place."""
        move = self._moves.take(self._run_of_row.take(row))
        mismatched = np.flatnonzero(move & 2**_SYMBOL_BITS - 1 != symbol)
        key = symbol[mismatched] * self._size + row[mismatched]
        row += move >> _SYMBOL_BITS

        if len(mismatched):
            run_below = self._keys.searchsorted(key)
            query_ids = np.concatenate([mismatched, mismatched])
            neighbours = np.concatenate([run_below - 1, run_below])
            samples = np.concatenate(
                [self._last_samples[run_below - 1], self._first_samples[run_below]]
            )
            max_lcp = np.where(
                self._keys[neighbours] // self._size == symbol[query_ids],
                length[query_ids],
                -1,
            )
            lcp_above, lcp_below = self._agreement(
                samples, position[query_ids], max_lcp
            ).reshape(2, -1)
            row[mismatched] = self._targets[run_below] - (lcp_above >= lcp_below)
            position[mismatched] = np.where(
                lcp_above >= lcp_below, *samples.reshape(2, -1)
            )
            length[mismatched] = np.maximum(lcp_above, lcp_below)
        position -= 1
        length += 1

    def matching_statistics(self, queries: pa.Array, limit: int) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each query byte, capped at ``limit``.

        The scan is vectorised across queries, advancing each by one byte per step.
        """
        data, offsets = buffers(queries)
        longest_first = np.argsort(-np.diff(offsets))
        sizes = np.diff(offsets)[longest_first]
        ends = offsets[1:][longest_first]
        state = np.zeros((3, len(sizes)), np.int64)
        statistics = np.empty(len(data), np.int32)
        for step, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            row, position, length = state[:, :n_active]
            byte_indices = ends[:n_active] - step - 1
            self._prepend(
                data[byte_indices].astype(np.int64) + _FIRST_BYTE, row, position, length
            )
            statistics[byte_indices] = np.minimum(length, limit, out=length)
        return statistics

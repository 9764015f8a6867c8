"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that the pair's bytes
encode to that same pair. So of all tokens that end a prefix, exactly one is compatible with the last token of the
preceding prefix. The prefix table stores these last tokens. Backtracking through it yields the encoding of any
prefix, and appending bytes only appends entries.
"""

import base64
import math
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from tokenizers import Regex, pre_tokenizers

from liftboard.llm.segments import SPLIT_PATTERN, safe_split_mask

# `regex` is faster but has newer Unicode tables than tiktoken, so it only handles ASCII. `tokenizers` matches tiktoken.
_ASCII_SPLITTER = regex.compile(SPLIT_PATTERN.encode())
_UNICODE_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
_PAIR_CACHE_SIZE = 2**18


def _pre_tokenize(data: bytes) -> list[bytes]:
    if data.isascii():
        return _ASCII_SPLITTER.findall(data)
    return [
        piece.encode() for piece, _ in _UNICODE_SPLITTER.pre_tokenize_str(data.decode())
    ]


class Vocabulary:
    """A BPE vocabulary parsed from the "base64 rank" lines of a rank file. Lower ranks merge first."""

    def __init__(self, rank_file: bytes):
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._endings = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            self.tokens[rank] = token
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
            if len(token) > 1:
                self._halves[rank] = pair = self._last_merge(token, ranks)
                self._merged[pair] = rank
        self._endings.make_automaton()
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _last_merge(self, token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
        """Return the pair of token ids that ``token`` encodes to under the merges loaded so far."""
        for split_index in range(1, len(token)):
            parts = token[:split_index], token[split_index:]
            if all(len(part) == 1 or ranks.get(part) in self._halves for part in parts):
                if self._stay_apart(*(pair := (ranks[parts[0]], ranks[parts[1]]))):
                    return pair
        raise ValueError(f"token {token!r} is not a merge of two tokens of lower rank")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. their concatenated bytes encode to the same pair.

        Merges next to the token boundary are undone in reverse order. The pair is incompatible if, at any step, a
        merge across the boundary would take priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend ``table``, which covers a prefix of ``piece``, in place to cover the whole piece."""
        is_compatible, n_filled = self._fits, len(table)
        for end, (token, length) in self._endings.iter(piece.decode("latin-1")):
            if end == n_filled and (
                length > end or is_compatible(table[end - length], token)
            ):
                table.append(token)
                n_filled += 1
        return table

    def table(self, data: bytes) -> list[int]:
        """Build the prefix table: for each byte, the last token of its pre-tokenised piece up to that byte."""
        return [
            token for piece in _pre_tokenize(data) for token in self.extend([], piece)
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def edited(
        self, table: list[int], start: int, stop: int, replacement: bytes
    ) -> list[int]:
        """Return the prefix table after replacing the byte range ``[start, stop)`` with ``replacement``.

        Only the words around the edit are pre-tokenised again. Pieces whose start offset is unchanged reuse their
        entries up to the edit.
        """
        if not 0 <= start <= stop <= len(table):
            raise ValueError(
                f"bytes {start} to {stop} are not in a text of {len(table)}"
            )
        data = bytes(self.tokens[token][-1] for token in table)
        splits = np.flatnonzero(safe_split_mask(np.frombuffer(data, np.uint8)))
        # A split point depends on the byte at its position and the two preceding bytes.
        begin = splits[splits < start].max(initial=0)
        end = splits[splits >= stop + 2].min(initial=len(data))
        reusable_entries, position = {}, begin
        for piece in _pre_tokenize(data[begin:end]):
            reusable_entries[position] = table[
                position : min(position + len(piece), start)
            ]
            position += len(piece)
        result = table[:begin]
        for piece in _pre_tokenize(data[begin:start] + replacement + data[stop:end]):
            result += self.extend(
                reusable_entries.get(len(result), [])[: len(piece)], piece
            )
        return result + table[end:]

"""Word tokenisation shared by the LLM operators. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from liftboard.llm.arrays import GOLDEN_RATIO_64, as_list, mix64

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` holds the index of its source text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_ids = token_lists.value_parent_indices().filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into one n-gram hash, indexed by its start position."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= np.uint64(GOLDEN_RATIO_64)
        combined += hashes[offset : offset + count]
    return mix64(combined, n)


def valid_ngram_mask(text_ids: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the n-grams that do not cross a text boundary."""
    count = max(len(text_ids) - n + 1, 0)
    return text_ids[:count] == text_ids[n - 1 : n - 1 + count]

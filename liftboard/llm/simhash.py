"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are scanned once. After that only fingerprints are shuffled, and they are deduplicated before the search.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.llm.arrays import as_list
from liftboard.llm.hamming import FINGERPRINT_BITS, find_near_duplicate_edges
from liftboard.llm.workers import map_text
from liftboard.operators.bounds import broadcast_if_few
from liftboard.operators.components import connected_components
from liftboard.operators.skew import skew_aware_join
from liftboard.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words)
        for text in as_list(texts.cast(pa.binary()))
    )
    return pa.array(np.frombuffer(packed, np.int64))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Repeated shingles count each time, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null, empty and blank texts have fingerprint zero.
    """
    return map_text(text, partial(_compute_fingerprints, shingle_words), "long")


def _with_component_minimum(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Add ``least``, the minimum of ``column`` over each connected component of near-duplicate fingerprints."""
    nodes = materialize(
        df.groupBy("fingerprint").agg(
            F.min(column).alias("least"), F.count("*").alias("n")
        )
    )
    labels = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = nodes.join(labels, "fingerprint", "left").filter(
        "n > 1 OR label IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select(
            "fingerprint", "least", F.coalesce("label", "fingerprint").alias("label")
        )
    )
    component_mins = duplicates.groupBy("label").agg(F.min("least").alias("least"))
    min_lookup = skew_aware_join(
        duplicates.drop("least"), component_mins, ["label"], ["fingerprint"]
    ).drop("label")
    return skew_aware_join(df, min_lookup, ["fingerprint"], [column]).withColumn(
        "least", F.coalesce("least", column)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty and blank texts
    share fingerprint zero and so form one group. Duplicate rows and ids are preserved. Rows with a null id are
    grouped like any other, and ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    grouped = _with_component_minimum(fingerprints, "doc_id", max_distance)
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group in :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    # Row numbers are assigned during materialization, so even identical rows get a stable, unique id.
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("number"),
    )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    ranked = materialize(
        docs.select(F.struct("*").alias("row"), rank.alias("rank"), fingerprint_col)
    )
    grouped = _with_component_minimum(ranked.drop("row"), "rank", max_distance)
    to_drop = materialize(
        grouped.filter("rank.number != least.number").select(
            F.col("rank.number").alias("dropped")
        )
    )
    return ranked.join(
        broadcast_if_few(to_drop), F.col("rank.number") == F.col("dropped"), "left_anti"
    ).select("row.*")

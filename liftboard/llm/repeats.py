"""Exact substring deduplication across documents, using run-length indexes.

An index of the whole corpus would not fit on one machine, so Spark first co-locates candidate matches. Each window
of ``min_bytes`` is keyed by its minimizer, which identical windows share. The first document containing a minimizer
is indexed around it, and windows from later documents are queried against that index. A window is marked as a
duplicate when its matching statistic reaches the window length. Text shared by many documents is queried only once
per batch.

An unmatched window may still occur in another of the later documents, so it is retried in the next pass, keyed by
the hash of the whole window. Each pass resolves the first document for every key, which guarantees termination,
usually after two passes. Hashes only select candidates; every duplicate is confirmed by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.llm import spans
from liftboard.llm.anchors import ANCHOR_DTYPE, anchor_keys, join_first_occurrences
from liftboard.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sizes_to_offsets,
    buffers,
    run_start_mask,
    local_indices,
    run_starts,
    find_runs,
)
from liftboard.llm.expressions import let
from liftboard.llm.packets import make_records
from liftboard.llm.run_index import RunLengthIndex
from liftboard.llm.workers import byte_sizes, map_batches, slice_batches, slice_by_size
from liftboard.operators.skew import skew_aware_join
from liftboard.sources.scratch import materialize

# Windows are indexed and queried in ranges that stay within one aligned cell of this many positions.
CELL_BYTES = 512
# Longer documents are split into overlapping pieces. Must be a multiple of CELL_BYTES.
PIECE_BYTES = 2**18
# Minimizer length as a fraction of the window. Shorter means fewer anchors; longer means fewer chance matches.
MINIMIZER_LENGTH_RATIO = 0.7
# Minimum number of prefilter slots per indexed window, which caps the load factor.
_PREFILTER_SLOTS = 16
_GROUP_COLUMNS = ["first_doc_id", "first_cell"]


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, zero-padding past the end."""
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    blocks = np.ndarray(len(data) + length, "<u8", padded, strides=(1,))
    blocks = blocks << np.uint64(max(64 - 8 * length, 0))
    blocks *= np.uint64(pow(GOLDEN_RATIO_64, seed + 1, 2**64))
    blocks ^= blocks >> np.uint64(32)
    hashes = blocks[: len(data)].copy()
    for offset in range(8, length, 8):
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes += blocks[min(offset, length - 8) :][: len(data)]
    return hashes


def _find_minimizers(
    window: int, anchor_bytes: int, seed: int, pieces: pa.RecordBatch
) -> np.ndarray:
    """Return one anchor for each run of windows in a cell that share a minimizer of length ``anchor_bytes``.

    The anchor is positioned at the first of its ``count`` windows. ``lead`` is its offset within the part of the
    cell that its piece covers.
    """
    data, offsets = buffers(pieces["data"])
    min_hashes = _substring_hashes(data, anchor_bytes, seed)
    width = 1
    while (step := min(width, window - anchor_bytes + 1 - width)) > 0:
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step

    origins = pieces["origin"].to_numpy()
    n_windows = np.diff(offsets) - window + 1
    last_window = offsets[:-1] + n_windows - 1
    is_run_start = np.append(run_start_mask(min_hashes), True)
    is_run_start[offsets[:-1]] = is_run_start[last_window + 1] = True
    # Each piece either starts on a cell boundary or lies within a single cell.
    n_cells = -(-n_windows // CELL_BYTES)
    is_run_start[
        np.repeat(offsets[:-1], n_cells) + local_indices(n_cells) * CELL_BYTES
    ] = True

    run_offsets = np.flatnonzero(is_run_start)
    piece_indices = np.repeat(
        np.arange(len(pieces)), np.diff(run_offsets.searchsorted(offsets))
    )
    is_full_window = run_offsets[:-1] <= last_window[piece_indices]
    starts = run_offsets[:-1][is_full_window]
    piece_indices = piece_indices[is_full_window]
    return make_records(
        ANCHOR_DTYPE,
        key=anchor_keys(min_hashes[starts], seed),
        doc_id=pieces["doc_id"].to_numpy()[piece_indices],
        position=starts - offsets[piece_indices] + origins[piece_indices],
        lead=(starts - offsets[piece_indices]) % CELL_BYTES,
        count=np.diff(run_offsets)[is_full_window],
    )


def _merge_adjacent_anchors(anchors: np.ndarray) -> pa.Table:
    """Merge adjacent anchors within a piece and cell whose first occurrences share a document and cell."""
    position = anchors["position"]
    counts = anchors["count"].astype(np.int32)
    first_cell = anchors["first_position"] // CELL_BYTES
    total_gap = position + counts - np.cumsum(counts)
    starts = run_starts(
        anchors["doc_id"],
        position - anchors["lead"],
        total_gap,
        anchors["first_doc_id"],
        first_cell,
    )
    return pa.table(
        {
            "doc_id": anchors["doc_id"][starts],
            "start": position[starts],
            "windows": np.add.reduceat(counts, starts, dtype=np.int32),
            "first_doc_id": anchors["first_doc_id"][starts],
            "first_cell": first_cell[starts],
        }
    )


def _substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(stops - starts)
    return binary_array(
        data[np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])],
        offsets,
    )


def _window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    counts = np.diff(offsets) - window + 1
    return np.repeat(offsets[:-1], counts) + local_indices(counts)


def _find_matching_windows(
    originals: pa.Array, queries: pa.Array, window: int
) -> np.ndarray:
    """Return the start offsets, in the query buffer, of the windows that also occur in ``originals``.

    Copies of a string differ in their surrounding context. A hash prefilter strips that context, and the remaining
    substrings are deduplicated before the index lookup.
    """
    (original_data, original_offsets), (data, offsets) = buffers(originals), buffers(
        queries
    )
    original_starts = _window_starts(original_offsets, window)
    candidates = _window_starts(offsets, window)
    bits = (len(original_starts) * _PREFILTER_SLOTS - 1).bit_length()

    def hash_to_slots(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            _substring_hashes(text, window, 0)[starts] * np.uint64(GOLDEN_RATIO_64)
            >> np.uint64(64 - bits)
        ).view(np.int64)

    prefilter = np.zeros(2**bits, bool)
    prefilter[hash_to_slots(original_data, original_starts)] = True
    candidates = candidates[prefilter[hash_to_slots(data, candidates)]]
    first, counts = find_runs(
        candidates - np.arange(len(candidates)),
        offsets.searchsorted(candidates, "right"),
    )
    trimmed = _substrings(
        data, candidates[first], candidates[first] + counts + window - 1
    ).dictionary_encode()
    matched = (
        RunLengthIndex(originals).matching_statistics(trimmed.dictionary, window)
        == window
    )
    return candidates[
        matched[
            np.repeat(
                buffers(trimmed.dictionary)[1][trimmed.indices.to_numpy()], counts
            )
            + local_indices(counts)
        ]
    ]


def _match_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each query range into runs of matched and unmatched windows. ``data`` is null for matched runs."""
    for batch in slice_batches(batches, "data"):
        data, offsets = buffers(batch["data"])
        originals = pc.unique(batch["originals"].flatten())
        # Each window has exactly one minimizer, so it cannot match the originals indexed here for other groups.
        matched = np.zeros(len(data), bool)
        for originals_slice in slice_by_size(originals, byte_sizes(originals)):
            matched[_find_matching_windows(originals_slice, batch["data"], window)] = (
                True
            )

        positions = _window_starts(offsets, window)
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets) - window + 1)
        first, n_windows = find_runs(rows, matched[positions])
        starts = positions[first]
        stops = positions[first] + n_windows + window - 1
        rows = rows[first]
        shift = (batch["start"].to_numpy() - offsets[:-1])[rows]
        unmatched = _substrings(data, starts, np.where(matched[starts], starts, stops))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": pa.array(starts + shift, pa.int32()),
                "stop": pa.array(stops + shift, pa.int32()),
                "data": pc.if_else(pa.array(matched[starts]), None, unmatched),
            }
        )


def _run_matching_pass(
    pieces: DataFrame, input_size: int, window: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Match each window in ``pieces`` (doc_id, origin, data) against the first document containing its minimizer."""
    find_anchors = partial(_find_minimizers, window, anchor_bytes, seed)
    density = 2 / (window - anchor_bytes + 2)
    schema = "doc_id long, start int, windows int, first_doc_id long, first_cell int"
    candidates = materialize(
        join_first_occurrences(
            pieces,
            "data",
            find_anchors,
            input_size * density,
            _merge_adjacent_anchors,
            schema,
        )
    )

    def region_index(position_col: str) -> Column:
        return F.floor(F.col(position_col) / (CELL_BYTES if seed else PIECE_BYTES))

    candidates = candidates.withColumn("region", region_index("start"))
    offset = F.col("start") - F.col("origin")
    joined = pieces.withColumn("region", region_index("origin")).join(
        candidates, ["doc_id", "region"]
    )
    joined = joined.filter(offset.between(0, F.length("data") - window))
    data = F.substring("data", offset + 1, F.col("windows") + window - 1).alias("data")
    ranges = materialize(joined.select("doc_id", "start", *_GROUP_COLUMNS, data))

    is_first = F.col("doc_id") == F.col("first_doc_id")
    originals = (
        ranges.filter(is_first)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.collect_set("data").alias("originals"))
    )
    queries = skew_aware_join(
        ranges.filter(~is_first),
        originals,
        _GROUP_COLUMNS,
        ["doc_id", "start"],
        "inner",
    )
    schema = "doc_id long, start int, stop int, data binary"
    return materialize(
        map_batches(
            queries.sortWithinPartitions(*_GROUP_COLUMNS),
            partial(_match_ranges, window),
            schema,
        )
    )


def _find_repeated_spans(docs: DataFrame, input_size: int, window: int) -> DataFrame:
    texts = docs.dropna().select("doc_id", F.col("text").cast("binary").alias("data"))
    origin = F.explode(
        F.sequence(
            F.lit(0),
            F.greatest(F.length("data") - window, F.lit(0)),
            F.lit(PIECE_BYTES),
        )
    )
    pieces = texts.filter(F.length("data") >= window).select(
        "doc_id", origin.alias("origin"), "data"
    )
    pieces = pieces.withColumn(
        "data", F.substring("data", F.col("origin") + 1, PIECE_BYTES + window - 1)
    )

    matched_spans = []
    anchor_bytes = math.ceil(window * MINIMIZER_LENGTH_RATIO)
    for seed in count():
        pass_result = _run_matching_pass(pieces, input_size, window, anchor_bytes, seed)
        matched_spans.append(pass_result.filter(F.isnull("data")).drop("data"))
        pieces = pass_result.dropna().select(
            "doc_id", F.col("start").alias("origin"), "data"
        )
        anchor_bytes = window
        input_size = pieces.agg(F.sum(F.length("data") - window + 1)).first()[0]
        if not input_size:
            return reduce(DataFrame.unionByName, matched_spans)


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as byte offsets, stop exclusive) and
    ``kept`` (the remaining bytes; a span boundary can split a multi-byte character). Matches are computed on the
    original input, may overlap, and never cross document boundaries. Repeats within one document are not removed.

    Null text is treated as empty. Rows with the same id are deduplicated to the lexicographically greatest text.
    Rows with a null id are excluded from matching and keep their full text. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs, input_size = spans.prepare_documents(docs)
    docs_with_spans = spans.with_merged_spans(
        docs, _find_repeated_spans(docs, input_size, min_bytes)
    )
    n_bytes = F.octet_length("text")

    def remove_spans(data: Column) -> Column:
        parts = spans.between(
            F.col("spans"),
            n_bytes,
            lambda start, n: F.substring(data, start, n).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    remaining = let(F.col("text").cast("binary"), remove_spans)
    return docs_with_spans.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        "spans",
        remaining.alias("kept"),
    )

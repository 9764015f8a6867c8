"""Near-duplicate passage detection using compact windows (based on Peng, Wang and Deng, 2023).

For a given hash function, each node in the Cartesian tree of a text's shingle hashes is the min-hash of all passages
that lie within its subtree and contain it. A text of n shingles therefore needs only about 2n / t compact windows to
represent all its passages of at least t shingles. Each window is joined to the first document containing its
min-hash. Where the intervals of enough hash functions overlap, both passages are fetched and compared exactly.

As the corpus grows, the first document containing a short shingle is more likely to be unrelated. An extra tree is
therefore built over long shingles that span most of a passage and do not recur by chance; its vote alone is enough.

Texts are read only to compute the windows and the excerpts: regions with enough shared shingles to match. All
comparisons run on the excerpts. First occurrences of long shingles resolve most duplicates, but may cover too little
of a passage. The remaining passages become queries against the sources that share their min-hashes: first the
earliest few, then all of them. Each query selects witnesses: shingles of which a source must contain at least one to
match another word. This avoids an all-pairs comparison of the documents containing a frequent passage; each is
compared only with those that also share the text next to that passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.llm import spans
from liftboard.llm.anchors import ANCHOR_DTYPE, anchor_keys, join_first_occurrences
from liftboard.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    buffers,
    run_start_mask,
    argsort_hashes,
    mix64,
    local_indices,
    find_runs,
    find_true_runs,
)
from liftboard.llm.expressions import let, matches
from liftboard.llm.packets import joined, make_records
from liftboard.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    Words,
    ngram_hashes,
    valid_ngram_mask,
)
from liftboard.llm.workers import map_batches, slice_batches, task_count
from liftboard.operators.skew import skew_aware_join
from liftboard.sources.scratch import materialize

_BYTES_PER_WORD = 6
# Fetch passages in fixed-size cells to avoid copying a long source in full for every candidate that references it.
_CELL_WORDS = 256
# Marks long-shingle anchors, using a bit that is otherwise unused in anchor keys.
_LONG_SHINGLE = np.uint64(1)
_CANDIDATE_COLUMNS = ["doc_id", "start", "stop", "source_id", "shift"]
_MATCH_SCHEMA = "doc_id long, source_id long, start int, stop int"
# For each word from ``origin`` onward: the shingle starting there, the first document containing it, and flags.
_EXCERPT_SCHEMA = (
    "doc_id long, origin long, shingles binary, first_holders binary, flags binary"
)
# Sentinel hashes: too few words remain to form a shingle; the shingle occurs nowhere else.
_BEYOND, _UNIQUE = np.arange(2, dtype=np.uint64)
# Bit flags: a possible duplicate starts here; such a duplicate may remove this word; min-hash of a matchable passage.
_MAY_COPY, _REMOVABLE, _ROOT = np.array([1, 2, 4], np.uint8)
# A root (the position of a min-hash), keyed by its min-hash and a witness shingle.
_ROOT_SCHEMA = "doc_id long, origin long, position long, key long"
# Number of sources per key to try first. Queries they resolve need not be compared with the remaining sources.
_MAX_EARLIEST_SOURCES = 16
# A hot key is partitioned into tiles of about this many queries and sources each. Every pair falls in one tile.
_TILE_SIDE = 1024
# Minimum number of sources in a tile at which queries are first screened against all of them in bulk.
_MIN_SCREENED = 24
_CONTEXTS_PER_BUCKET = 8192
_CONTEXTS_PER_SLICE = 1024
_FILTER_BYTES = 2048
# Bloom filter of query keys: its maximum size in 64-bit words, and the shifts that select a key's bits within a word.
_MAX_QUERY_FILTER_WORDS = 2**21
_QUERY_FILTER_SHIFTS = (40, 46, 52, 58)
_MIN_PASS_BYTES = 2**28


@dataclass(frozen=True)
class PassageMatchConfig:
    """Similarity thresholds and search parameters for near-duplicate passage detection."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 8
    # A passage with similarity 0.8 gets fewer than two of eight votes with a probability of about 1 in 12,000.
    min_votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 2**16
            and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a passage needs at least one shingle, and a similarity above 0 and up to 1"
            )
        if not 1 <= self.min_votes <= self.hash_functions:
            raise ValueError("min_votes must lie between 1 and hash_functions")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def tree_widths(self) -> list[int]:
        """Number of shingles in a minimum-length passage for each tree. The last tree uses long shingles."""
        return [*[self.width] * self.hash_functions, max(self.width // 4, 1)]

    @property
    def slack(self) -> int:
        """Maximum number of a passage's distinct shingles that can be missing from a similar passage."""
        return int(
            np.count_nonzero(np.arange(self.width) / self.width >= self.similarity)
        )

    @property
    def stretch(self) -> np.ndarray:
        """Word offsets of the context around a min-hash: all passages containing it, plus a margin for trimming."""
        margin = 2 * int(self.width * (1 - self.similarity))
        return np.arange(1 - self.width - margin, self.min_words + margin)


def compact_windows(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    """Return (start, root, stop) for every subtree at least ``width`` wide in the Cartesian trees of the given ranges.

    All trees are split top-down together, one level at a time. Only the high 32 bits of ``values`` are used.
    """
    low_mask = np.uint64(2**32 - 1)
    keys = np.append(
        values & ~low_mask | np.arange(len(values), dtype=np.uint64), low_mask
    )
    ranges = np.column_stack([starts, stops])
    levels = [np.empty((0, 4), np.int64)]
    while len(ranges := ranges.compress(ranges[:, 1] - ranges[:, 0] >= width, axis=0)):
        roots = (
            np.minimum.reduceat(keys[: ranges[-1, 1] + 1], ranges.ravel())[::2]
            & low_mask
        ).view(np.int64)
        levels.append(np.column_stack([ranges[:, 0], roots, roots + 1, ranges[:, 1]]))
        ranges = levels[-1].reshape(-1, 2)
    return np.concatenate(levels).take([0, 1, 3], axis=1)


def _hash_shingles(
    texts: pa.Array, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the number of shingles per text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = ngram_hashes(words.hashes(), rule.shingle_words)[
        valid_ngram_mask(words.owners, rule.shingle_words)
    ]
    return hashes, np.maximum(words.per_text - rule.shingle_words + 1, 0)


def _window_anchors(rule: PassageMatchConfig, docs: pa.RecordBatch) -> np.ndarray:
    shingles, sizes = _hash_shingles(docs["text"], rule)
    offsets = sizes_to_offsets(sizes)
    position = local_indices(sizes)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), sizes)
    # Break ties between equal shingles pseudo-randomly to keep the trees of periodic texts shallow.
    tie_break = mix64(position.view(np.uint64)) >> np.uint64(22)
    anchors = []
    for tree, width in enumerate(rule.tree_widths):
        extra = rule.width - width
        hashes = ngram_hashes(shingles, extra + 1) if extra else shingles
        values = mix64(hashes, tree) << np.uint64(42) | tie_break[: len(hashes)]
        windows = compact_windows(values, offsets[:-1], offsets[1:] - extra, width)
        start, root, stop = windows.take(np.argsort(windows[:, 1]), axis=0).T
        first = np.maximum(start, root - width + 1)
        last = np.minimum(root, stop - width)
        fields = {
            "doc_id": doc_ids[root],
            "position": position[root],
            "lead": root - first,
            "count": last - first + 1,
        }
        keys = anchor_keys(hashes[root], -tree - 2) | _LONG_SHINGLE * (
            tree == rule.hash_functions
        )
        anchors.append(make_records(ANCHOR_DTYPE, key=keys, **fields))
    return joined(anchors)


def _offset_intervals_by_group(
    starts: np.ndarray, stops: np.ndarray, *groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shift each run of equal group keys into a disjoint range, so that a single sweep handles all groups."""
    group_offsets = np.cumsum(run_start_mask(*groups)) << 32
    return starts + group_offsets, stops + group_offsets


def _reaches_overlap_depth(
    starts: np.ndarray, stops: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the intervals containing a point covered by at least ``depth`` intervals."""
    # The i-th start is covered by at least ``depth`` intervals if fewer than i - depth + 2 have ended by then.
    sorted_starts = np.sort(starts)[depth - 1 :]
    overlap_points = sorted_starts[sorted_starts < np.sort(stops)[: len(sorted_starts)]]
    return overlap_points.searchsorted(starts) < overlap_points.searchsorted(stops)


def _find_candidates(rule: PassageMatchConfig, anchors: np.ndarray) -> pa.Table:
    """Return word ranges to compare with an earlier document, where they are offset by ``shift`` words."""
    anchors = anchors.compress(anchors["doc_id"] != anchors["first_doc_id"])
    start = anchors["position"] - anchors["lead"]
    shift = anchors["first_position"] - anchors["position"]
    rows = np.stack(
        [
            anchors["doc_id"],
            anchors["first_doc_id"],
            shift,
            start,
            start + anchors["count"],
        ]
    )
    order = np.lexsort(rows[::-1])
    doc_id, source_id, shift, start, stop = rows = rows[:, order]

    has_votes = _reaches_overlap_depth(
        *_offset_intervals_by_group(start, stop, doc_id, source_id), rule.min_votes
    )
    is_long = (anchors["key"][order] & _LONG_SHINGLE) > 0
    doc_id, source_id, shift, start, stop = rows[:, has_votes | is_long]

    stop = stop + rule.min_words - 1
    begins, ends = _offset_intervals_by_group(start, stop, doc_id, source_id, shift)
    run_starts = np.flatnonzero(
        begins > np.append(-1, np.maximum.accumulate(ends))[:-1]
    )
    columns = (
        doc_id[run_starts],
        start[run_starts],
        np.maximum.reduceat(stop, run_starts),
        source_id[run_starts],
        shift[run_starts],
    )
    # Most ranges without a long shingle share only one line. The all-sources search filters those out more cheaply.
    has_long_shingle = np.logical_or.reduceat(is_long[has_votes | is_long], run_starts)
    return pa.table(dict(zip(_CANDIDATE_COLUMNS, columns))).filter(
        pa.array(has_long_shingle)
    )


def _find_shared_ranges(rule: PassageMatchConfig, anchors: np.ndarray) -> pa.Table:
    """Return the shingle ranges whose passages get enough votes from all other documents combined."""
    start = anchors["position"] - anchors["lead"]
    endpoints = np.concatenate(
        _offset_intervals_by_group(start, start + anchors["count"], anchors["doc_id"])
    )
    votes = np.where(anchors["key"] & _LONG_SHINGLE, rule.min_votes, 1)
    order = np.argsort(endpoints, kind="stable")
    start_idx, stop_idx = (
        order[idx]
        for idx in find_true_runs(
            np.cumsum(np.append(votes, -votes)[order]) >= rule.min_votes
        )
    )
    start = endpoints[start_idx] % 2**32
    stop = endpoints[stop_idx] % 2**32
    ranges = pa.table(
        {
            "doc_id": anchors["doc_id"][start_idx],
            "start": start,
            "stop": stop + rule.width - 1,
        }
    )
    return ranges.filter(pa.array(start < stop))


def _find_candidates_and_shared_ranges(
    rule: PassageMatchConfig, anchors: np.ndarray
) -> pa.Table:
    """Return candidates and shared ranges in one table. Shared ranges have a null ``source_id``."""
    return pa.concat_tables(
        [_find_candidates(rule, anchors), _find_shared_ranges(rule, anchors)],
        promote_options="default",
    )


def _join_excerpts(
    candidates: DataFrame, excerpts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Join each candidate to the excerpt ``parts`` covering its two sides and their concatenated ``shingles``."""
    sides = F.expr("""inline(array(
            named_struct('side', 0, 'holder', doc_id, 'begin', start),
            named_struct('side', 1, 'holder', source_id, 'begin', start + shift)
        ))""")
    requests = candidates.select("*", sides)
    requests = requests.withColumn(
        "end", F.expr(f"begin + stop - start - {rule.shingle_words - 1}")
    )
    cell_ids = F.expr(
        f"explode(sequence(greatest(begin, 0) DIV {_CELL_WORDS}, (end - 1) DIV {_CELL_WORDS}))"
    )

    def slice_shingles(
        shingles: Column, begin: Column, end: Column
    ) -> tuple[Column, Column]:
        begin = F.greatest(begin, "origin")
        part = F.substring(
            shingles,
            ((begin - F.col("origin")) * 8 + 1).cast("int"),
            ((end - begin) * 8).cast("int"),
        )
        return begin.alias("origin"), part.alias("shingles")

    def split_into_cells(shingles: Column) -> Column:
        first, last = (
            F.floor((F.col("origin") + n) / _CELL_WORDS)
            for n in (0, F.length(shingles) / 8 - 1)
        )
        return F.transform(
            F.sequence(first, last),
            lambda cell: F.struct(
                cell.alias("cell"),
                *slice_shingles(shingles, cell * _CELL_WORDS, (cell + 1) * _CELL_WORDS),
            ),
        )

    cells = excerpts.select(
        F.col("doc_id").alias("holder"),
        F.inline(let(F.col("shingles"), split_into_cells)),
    )
    parts = skew_aware_join(
        requests.withColumn("cell", cell_ids),
        cells,
        ["holder", "cell"],
        ["doc_id", "start"],
        "inner",
    )
    origin, shingles = slice_shingles(F.col("shingles"), F.col("begin"), F.col("end"))
    part = F.struct("side", (origin - F.col("begin")).alias("at"), shingles).alias(
        "part"
    )
    grouped = (
        parts.select(*_CANDIDATE_COLUMNS, part)
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.collect_list("part").alias("parts"))
    )
    layout = F.expr(
        "transform(parts, part -> struct(part.side, part.at, length(part.shingles) DIV 8 AS size))"
    )
    shingles = F.array_join(F.col("parts.shingles").cast("array<string>"), "").cast(
        "binary"
    )
    return grouped.select(
        *_CANDIDATE_COLUMNS, layout.alias("parts"), shingles.alias("shingles")
    )


def _distinct_per_window(
    shingles: np.ndarray, positions: np.ndarray, width: int, size: int
) -> np.ndarray:
    """Count distinct shingles in the window starting at each position. Input must be sorted by shingle and position."""
    previous = np.where(run_start_mask(shingles), -1, np.roll(positions, 1))
    first_window = np.maximum(previous, positions - width) + 1
    return np.cumsum(
        np.bincount(first_window, minlength=size + 1)
        - np.bincount(positions + 1, minlength=size + 1)
    )[:size]


def _trim_to_common_shingles(
    rule: PassageMatchConfig, is_similar: np.ndarray, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each run of similar passages, trimmed to its first and last common shingle."""
    first, stop = find_true_runs(is_similar)
    first = common[common.searchsorted(first)]
    last = common[common.searchsorted(stop + rule.width - 1) - 1]
    long_enough = last - first + 1 >= rule.width
    return first[long_enough], last[long_enough] + rule.shingle_words


def _find_similar_ranges(
    rule: PassageMatchConfig,
    query: np.ndarray,
    sizes: np.ndarray,
    source: np.ndarray,
    aligned_positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, start, stop) of the word ranges whose minimum-length passages meet the Jaccard threshold.

    ``query`` holds the concatenated shingles of rows with the given ``sizes``. ``aligned_positions`` maps each shingle
    in ``source`` to its position in ``query``.
    """
    offsets = sizes_to_offsets(sizes)
    shingles, positions = np.append(query, source), np.append(
        np.arange(len(query)), aligned_positions
    )
    order = np.argsort(positions, kind="stable")
    order = order[argsort_hashes(shingles[order])]
    shingles, positions, is_query = (
        shingles[order],
        positions[order],
        order < len(query),
    )

    n_query, n_source, n_union = (
        _distinct_per_window(shingles[side], positions[side], rule.width, len(query))
        for side in (is_query, ~is_query, slice(None))
    )
    row = np.repeat(np.arange(len(sizes)), sizes)
    is_full_window = np.arange(len(query)) + rule.width <= offsets[1:][row]
    is_similar = is_full_window & (
        (n_query + n_source - n_union) / n_union >= rule.similarity
    )

    # A similar passage can extend past the shared text, so trim each range to shingles present on both sides.
    group_id = np.cumsum(run_start_mask(shingles, row[positions]))
    start, stop = _trim_to_common_shingles(
        rule,
        is_similar,
        np.sort(positions[is_query & np.isin(group_id, group_id[~is_query])]),
    )
    return row[start], start - offsets[row[start]], stop - offsets[row[start]]


def _rehash_unique_shingles(shingles: np.ndarray) -> np.ndarray:
    """Return a copy of the shingles with each ``_UNIQUE`` sentinel replaced by a distinct hash."""
    shingles, is_unique = shingles.copy(), shingles == _UNIQUE
    shingles[is_unique] = mix64(np.arange(np.count_nonzero(is_unique), dtype=np.uint64))
    return shingles


def _verify_batches(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges in which candidates are similar to their sources."""
    for batch in slice_batches(batches, "shingles"):
        origin = batch["start"].to_numpy()
        sizes = batch["stop"].to_numpy() - origin - rule.shingle_words + 1
        side, part_starts, counts = (
            field.to_numpy() for field in batch["parts"].flatten().flatten()
        )
        part_starts = part_starts + np.repeat(
            sizes_to_offsets(sizes)[:-1], batch["parts"].value_lengths().to_numpy()
        )
        shingles = np.full((2, sizes.sum()), _UNIQUE)
        shingles[
            np.repeat(side, counts),
            np.repeat(part_starts, counts) + local_indices(counts),
        ] = _binary_to_numpy(batch["shingles"], np.uint64)

        flat_idx = np.arange(sizes.sum())
        position = local_indices(sizes)
        past_end = (
            np.maximum.accumulate(np.where(shingles[1] == _BEYOND, flat_idx, -1))
            >= flat_idx - position
        )
        aligned_positions = np.flatnonzero(
            ~past_end
            & (position + np.repeat(origin + batch["shift"].to_numpy(), sizes) >= 0)
        )
        query, source = _rehash_unique_shingles(shingles)
        row, start, stop = _find_similar_ranges(
            rule, query, sizes, source[aligned_positions], aligned_positions
        )
        verified = batch.select(["doc_id", "source_id"]).take(row)
        verified = verified.append_column(
            "start", pa.array(start + origin[row], pa.int32())
        )
        yield verified.append_column("stop", pa.array(stop + origin[row], pa.int32()))


def _verify_candidates(
    candidates: DataFrame, excerpts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    return map_batches(
        _join_excerpts(candidates, excerpts, rule),
        partial(_verify_batches, rule),
        _MATCH_SCHEMA,
    )


def _binary_to_numpy(array: pa.Array, dtype: type) -> np.ndarray:
    return buffers(array)[0].view(dtype)


def _range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _flatten_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, start, stop) for all spans, with word positions shifted by each row's offset."""
    row = np.repeat(np.arange(len(span_lists)), span_lists.value_lengths().to_numpy())
    flat = span_lists.flatten()
    return (
        row,
        offsets[row] + flat.field("start").to_numpy(),
        offsets[row] + flat.field("stop").to_numpy(),
    )


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in the sliding window of ``width`` starting at each position, along the last axis."""
    sums = np.cumsum(flags[..., ::-1], axis=-1, dtype=np.int32)
    sums[..., width:] = sums[..., width:] - sums[..., :-width]
    return sums[..., ::-1]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the forward sliding-window minimum along the last axis. Modifies ``values`` in place."""
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        values[..., :-step] = np.minimum(values[..., :-step], values[..., step:])
        covered += step
    return values


def _shingle_anchors(rule: PassageMatchConfig, docs: pa.RecordBatch) -> np.ndarray:
    """Return an anchor per shingle in ``spans``. Its ``count`` is the words remaining, capped at the context's end."""
    data, offsets = buffers(docs["text"])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_space = np.append(True, ~in_word)
    follows_space[offsets] = True
    word_starts = np.append(np.flatnonzero(in_word & follows_space[:-1]), len(data))
    word_offsets = word_starts.searchsorted(offsets)
    row, start, stop = _flatten_spans(docs["spans"], word_offsets)
    ends = np.minimum(word_starts[stop + rule.shingle_words - 1], offsets[row + 1])
    texts = pa.array(
        [data[begin:end].tobytes() for begin, end in zip(word_starts[start], ends)],
        pa.binary(),
    )
    shingles, sizes = _hash_shingles(texts.view(pa.string()), rule)
    row = np.repeat(row, sizes)
    word_idx = np.repeat(start, sizes) + local_indices(sizes)
    words_left = np.minimum(
        word_offsets[row + 1] - word_idx,
        min(rule.stretch[-1] + rule.shingle_words, 2**16 - 1),
    )
    doc_ids = docs["doc_id"].to_numpy()[row]
    return make_records(
        ANCHOR_DTYPE,
        key=shingles,
        doc_id=doc_ids,
        position=word_idx - word_offsets[row],
        count=words_left,
    )


def _minhash_root_mask(
    rule: PassageMatchConfig, shingles: np.ndarray, passage_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the shingles that are a min-hash of a passage beginning at one of ``passage_starts``.

    Ties go to the first occurrence, so identical passages get the same roots. Unique shingles cannot match and are
    skipped.
    """
    low_mask = np.uint64(2**32 - 1)
    is_root = np.zeros(len(shingles), bool)
    covered_idx = np.flatnonzero(
        _range_mask(passage_starts, passage_starts + rule.width, len(shingles))
    )
    shingles = shingles[covered_idx]
    passage_starts = covered_idx.searchsorted(passage_starts)
    tie_break = np.arange(len(shingles), dtype=np.uint64) | ~low_mask * (
        shingles == _UNIQUE
    )
    for tree in range(rule.hash_functions):
        minima = _window_minima(
            mix64(shingles, tree) << np.uint64(42) | tie_break, rule.width
        )[passage_starts]
        is_root[
            covered_idx[(minima[run_start_mask(minima)] & low_mask).view(np.int64)]
        ] = True
    return is_root


def _build_excerpts(rule: PassageMatchConfig, anchors: np.ndarray) -> pa.Table:
    """Build excerpts covering all passages with few enough unique shingles to match, plus their context."""
    position = anchors["position"].astype(np.int64)
    min_shared = rule.width - rule.slack
    global_pos, ends = _offset_intervals_by_group(
        position, position + anchors["count"], anchors["doc_id"]
    )
    dense = np.flatnonzero(
        global_pos[min_shared - 1 :]
        - global_pos[: max(len(global_pos) - min_shared + 1, 0)]
        < rule.width
    )
    begins = global_pos[dense] - np.minimum(position[dense], -rule.stretch[0])
    ends = ends[dense + min_shared - 1]
    run_starts = np.flatnonzero(begins >= np.append(-1, ends)[:-1])
    begins = begins[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)
    offsets = sizes_to_offsets(ends - begins)
    first_anchor = global_pos.searchsorted(begins)
    counts = global_pos.searchsorted(ends - rule.shingle_words + 1) - first_anchor
    anchor_idx = np.repeat(first_anchor, counts) + local_indices(counts)
    flat_idx = global_pos[anchor_idx] + np.repeat(offsets[:-1] - begins, counts)

    doc_ids = anchors["doc_id"][dense[run_starts]]
    shingles = np.full(offsets[-1], _UNIQUE)
    first_holders = np.repeat(doc_ids, ends - begins)
    shingles[offsets[1:, None] - np.arange(1, rule.shingle_words)] = _BEYOND
    shingles[flat_idx], first_holders[flat_idx] = (
        anchors["key"][anchor_idx],
        anchors["first_doc_id"][anchor_idx],
    )
    columns = {"shingles": shingles, "first_holders": first_holders}
    columns = {
        name: binary_array(values.view(np.uint8), offsets * 8)
        for name, values in columns.items()
    }
    excerpts = pa.table({"doc_id": doc_ids, "origin": begins % 2**32, **columns})
    flags = [
        _compute_match_flags(rule, batch)
        for batch in slice_batches(excerpts.to_batches(), "shingles", 2**18)
    ]
    return excerpts.append_column(
        "flags", pa.chunked_array(flags, pa.binary()).combine_chunks()
    )


def _compute_match_flags(
    rule: PassageMatchConfig, excerpts: pa.RecordBatch
) -> pa.Array:
    """Flag what can match, given that similar passages each share at least a ``similarity`` fraction of shingles."""
    shingles = _binary_to_numpy(excerpts["shingles"], np.uint64)
    offsets = buffers(excerpts["shingles"])[1] // 8
    size, lengths = len(shingles), np.diff(offsets)
    seen_earlier = _binary_to_numpy(excerpts["first_holders"], np.int64) < np.repeat(
        excerpts["doc_id"].to_numpy(), lengths
    )
    order = np.flatnonzero(shingles > _UNIQUE)
    order = order[argsort_hashes(shingles[order])]
    n_shared, n_seen = (
        _distinct_per_window(shingles[idx], idx, rule.width, size)
        for idx in (order, order[seen_earlier[order]])
    )
    n_distinct = np.maximum(n_shared + _window_sums(shingles == _UNIQUE, rule.width), 1)
    is_full_window = local_indices(lengths) + rule.min_words <= np.repeat(
        lengths, lengths
    )
    may_match, may_copy = (
        is_full_window & (count / n_distinct >= rule.similarity)
        for count in (n_shared, n_seen)
    )
    removable = _range_mask(
        *_trim_to_common_shingles(rule, may_copy, np.flatnonzero(seen_earlier)), size
    )
    is_root = _minhash_root_mask(rule, shingles, np.flatnonzero(may_match))
    return binary_array(
        may_copy * _MAY_COPY | removable * _REMOVABLE | is_root * _ROOT, offsets
    )


def _unmatched_word_mask(excerpts: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the removable words not yet covered by their document's ``spans``."""
    flags, offsets = buffers(excerpts["flags"])
    row, *endpoints = _flatten_spans(
        excerpts["spans"], offsets[:-1] - excerpts["origin"].to_numpy()
    )
    return (flags & _REMOVABLE > 0) & ~_range_mask(
        *np.clip(endpoints, offsets[row], offsets[row + 1]), len(flags)
    )


def _iter_root_contexts(
    rule: PassageMatchConfig, roots: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    """For each chunk of roots, yield its slice, its context indices, and a mask of the indices within the excerpt."""
    for chunk_start in range(0, len(roots), _CONTEXTS_PER_SLICE):
        chunk = slice(chunk_start, chunk_start + _CONTEXTS_PER_SLICE)
        row = offsets.searchsorted(roots[chunk, None], "right")
        context_idx = roots[chunk, None] + rule.stretch
        yield chunk, context_idx.clip(0, offsets[-1] - 1), (
            offsets[row - 1] <= context_idx
        ) & (context_idx < offsets[row])


def _passage_mask(rule: PassageMatchConfig) -> np.ndarray:
    """Return a mask of the context words that share a minimum-length passage with the root."""
    return (-rule.width < rule.stretch) & (rule.stretch < rule.min_words)


def _select_witness_shingles(
    rule: PassageMatchConfig,
    shingles: np.ndarray,
    first_holders: np.ndarray,
    usable: np.ndarray,
    is_unmatched: np.ndarray,
) -> np.ndarray:
    """Select each context's witnesses: a source needs at least one for a match through the root to cover a new word.

    A core range around the root adds nothing if it has no unmatched word or is shorter than a passage. A match that
    extends past the core cannot skip more than ``slack`` distinct shingles, so it includes a ``usable`` shingle next
    to the core. Every core yields the same matches, so pick the one whose witnesses first appear latest, as it will
    have the fewest sources.
    """
    root = -rule.stretch[0]
    band_width = rule.slack + 1
    length = len(rule.stretch)
    column = np.arange(length)
    rows = np.arange(len(shingles))
    covers_unmatched = _window_sums(is_unmatched, rule.shingle_words) > 0
    short_core_starts = np.broadcast_to(
        root - np.arange(rule.width - 1), (len(rows), rule.width - 1)
    )
    starts = np.column_stack(
        [
            np.where(covers_unmatched, column + 1, 0)[:, : root + 1].max(axis=1),
            short_core_starts,
        ]
    )
    stops = np.column_stack(
        [
            np.where(covers_unmatched, column, length)[:, root:].min(axis=1),
            short_core_starts + rule.width - 1,
        ]
    )

    limits = np.iinfo(np.int64)
    min_doc_id = np.pad(
        np.where(usable, first_holders, limits.max),
        [(0, 0), (band_width, 1)],
        constant_values=limits.max,
    )
    min_doc_id = _window_minima(min_doc_id, band_width)
    min_doc_id = np.minimum(
        min_doc_id[rows[:, None], starts], min_doc_id[rows[:, None], stops + band_width]
    )
    min_doc_id[covers_unmatched[:, root], 0] = limits.min
    start, stop = (
        endpoints[rows, min_doc_id.argmax(axis=1), None]
        for endpoints in (starts, stops)
    )
    is_adjacent = (start - band_width <= column) & (column < start) | (
        stop <= column
    ) & (column < stop + band_width)
    witnesses = is_adjacent & usable

    # Use the root as the only witness if repeats let a match skip further, or a witness has the same first document.
    sorted_adjacent = np.sort(np.where(is_adjacent, shingles, _BEYOND), axis=1)
    root_only = (
        (sorted_adjacent[:, 1:] == sorted_adjacent[:, :-1])
        & (sorted_adjacent[:, 1:] > _UNIQUE)
    ).any(axis=1) | (start[:, 0] > root)
    root_only |= (witnesses & (first_holders == first_holders[:, root, None])).any(
        axis=1
    )
    witnesses[root_only] = column == root
    return witnesses


def _build_keyed_roots(
    excerpts: pa.RecordBatch, roots: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    offsets = buffers(excerpts["flags"])[1]
    row = offsets.searchsorted(roots, "right") - 1
    keyed_roots = excerpts.select(["doc_id", "origin"]).take(row)
    keyed_roots = keyed_roots.append_column(
        "position", pa.array(roots - offsets[row] + keyed_roots["origin"].to_numpy())
    )
    return keyed_roots.append_column("key", pa.array(keys.view(np.int64)))


def _keys(min_hashes: np.ndarray, witnesses: np.ndarray) -> np.ndarray:
    return mix64(min_hashes, -1) + witnesses


def _count_root_recurrences(
    rule: PassageMatchConfig, contexts: np.ndarray
) -> np.ndarray:
    """Count occurrences of the root shingle in each context, returning zero if too few to indicate periodic text."""
    counts = (contexts == contexts[:, -rule.stretch[0], None]).sum(axis=1)
    return counts * (counts > 2)


def _emit_query_roots(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the roots of passages with unmatched words, once per witness. A ``periodic`` root recurs in its context."""
    for batch in slice_batches(batches, "shingles"):
        batch = batch.filter(
            pa.array(
                np.logical_or.reduceat(
                    _unmatched_word_mask(batch), buffers(batch["flags"])[1][:-1]
                )
            )
        )
        (flags, offsets), is_unmatched = buffers(batch["flags"]), _unmatched_word_mask(
            batch
        )
        shingles = _binary_to_numpy(batch["shingles"], np.uint64)
        first_holders = _binary_to_numpy(batch["first_holders"], np.int64)
        usable = (flags & _REMOVABLE > 0) & (
            first_holders < np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        )
        query_starts = np.flatnonzero(
            (flags & _MAY_COPY > 0) & (_window_sums(is_unmatched, rule.min_words) > 0)
        )
        roots = np.flatnonzero(
            _minhash_root_mask(rule, shingles, query_starts) & usable
        )
        pairs = [np.empty((3, 0), np.int64)]
        for chunk, context_idx, in_bounds in _iter_root_contexts(rule, roots, offsets):
            target_words = is_unmatched[context_idx] & in_bounds & _passage_mask(rule)
            is_witness = _select_witness_shingles(
                rule,
                shingles[context_idx] * in_bounds,
                first_holders[context_idx],
                usable[context_idx] & in_bounds,
                target_words,
            )
            recurrences = _count_root_recurrences(
                rule, shingles[context_idx] * in_bounds
            )
            pairs.append(
                [
                    *np.repeat(
                        [roots[chunk], recurrences], is_witness.sum(axis=1), axis=1
                    ),
                    context_idx[is_witness],
                ]
            )
        root, recurrences, witness = np.hstack(pairs)
        keyed_roots = _build_keyed_roots(
            batch, root, _keys(shingles[root], shingles[witness])
        )
        keyed_roots = keyed_roots.append_column(
            "min_hash", pa.array(shingles[root].view(np.int64))
        )
        keyed_roots = keyed_roots.append_column(
            "words_left", pa.array(offsets[offsets.searchsorted(root, "right")] - root)
        )
        yield keyed_roots.append_column("periodic", pa.array(recurrences > 0))


def _build_query_filter(queries: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the queries' min-hashes and keys. False positives are dropped by the later join."""
    bitset = np.zeros(
        min(2 ** queries.count().bit_length(), _MAX_QUERY_FILTER_WORDS), np.uint64
    )
    hashes = queries.select(F.explode(F.array("min_hash", "key")).alias("hash"))
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {n}) & 63))"
            for n in _QUERY_FILTER_SHIFTS
        )
    )
    nonzero_words = (
        hashes.groupBy(F.col("hash").bitwiseAND(len(bitset) - 1))
        .agg(F.bit_or(bits))
        .toArrow()
    )
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    return queries.sparkSession.sparkContext.broadcast(bitset)


def _probe_query_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    filter_words = bitset[hashes.view(np.int64) & len(bitset) - 1]
    indices = np.arange(len(hashes))
    for shift in _QUERY_FILTER_SHIFTS:
        hits = np.flatnonzero(filter_words >> (hashes >> shift & 63) & 1 > 0)
        filter_words = filter_words[hits]
        hashes = hashes[hits]
        indices = indices[hits]
    return indices


def _emit_source_roots(
    rule: PassageMatchConfig, asked: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each root with a digest of its context, once per context shingle whose key passes the query filter."""
    multipliers = mix64(rule.stretch.view(np.uint64)) | np.uint64(1)
    for batch in slice_batches(batches, "shingles"):
        shingles, (flags, offsets) = _binary_to_numpy(
            batch["shingles"], np.uint64
        ), buffers(batch["flags"])
        roots = np.flatnonzero(flags & _ROOT)
        roots = roots[_probe_query_filter(asked.value, shingles[roots])]
        for chunk, context_idx, in_bounds in _iter_root_contexts(rule, roots, offsets):
            contexts = shingles[context_idx] * in_bounds
            digests = (contexts @ multipliers).view(np.int64)
            recurrences = _count_root_recurrences(rule, contexts)
            contexts.sort(axis=1)
            is_distinct = (contexts > _UNIQUE) & (
                np.diff(contexts, axis=1, prepend=_BEYOND) > 0
            )
            keys = _keys(shingles[roots[chunk], None], contexts)[is_distinct]
            hits = _probe_query_filter(asked.value, keys)
            row = np.cumsum(is_distinct.sum(axis=1)).searchsorted(hits, "right")
            keyed_roots = _build_keyed_roots(
                batch, roots[chunk][row], keys[hits]
            ).append_column("digest", pa.array(digests[row]))
            yield keyed_roots.append_column("recurrences", pa.array(recurrences[row]))


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix.view(np.uint8).ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    )


def _extract_contexts(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the context shingles of each requested root and, for queries, the unmatched words of its passages."""
    for batch in slice_batches(batches, "shingles"):
        shingles = _binary_to_numpy(batch["shingles"], np.uint64)
        offsets = buffers(batch["flags"])[1]
        is_unmatched = _unmatched_word_mask(batch)
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        parent_rows = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        requests = requests.append_column("doc_id", batch["doc_id"].take(parent_rows))
        roots = (offsets[:-1] - batch["origin"].to_numpy())[parent_rows] + requests[
            "position"
        ].to_numpy()
        for chunk, context_idx, in_bounds in _iter_root_contexts(rule, roots, offsets):
            query_mask = (
                in_bounds
                & _passage_mask(rule)
                & requests["asks"][chunk].to_numpy(zero_copy_only=False)[:, None]
            )
            contexts = requests[chunk].append_column(
                "shingles", _matrix_to_binary_array(shingles[context_idx] * in_bounds)
            )
            yield contexts.append_column(
                "open", _matrix_to_binary_array(is_unmatched[context_idx] & query_mask)
            )


class _ContextComparator:
    """Compares contexts stored as rows of a shingle matrix, with zero padding for positions outside the text."""

    def __init__(self, rule: PassageMatchConfig, shingles: np.ndarray):
        self.rule, self.shingles = rule, shingles
        # For each context, precompute a Bloom filter of its shingles and the distinct shingle count of each passage.
        self.byte = (shingles % np.uint64(_FILTER_BYTES)).astype(np.uint16)
        self.bit = (shingles > 0).view(np.uint8) << (shingles >> np.uint64(61)).astype(
            np.uint8
        )
        self.filters = np.zeros(len(shingles) * _FILTER_BYTES, np.uint8)
        self.distinct = np.zeros(shingles.shape, np.int32)
        for chunk_start in range(0, len(shingles), _CONTEXTS_PER_SLICE):
            rows = np.arange(
                chunk_start, min(chunk_start + _CONTEXTS_PER_SLICE, len(shingles))
            )
            np.bitwise_or.at(
                self.filters,
                rows[:, None] * _FILTER_BYTES + self.byte[rows],
                self.bit[rows],
            )
            flat = shingles[rows].ravel()
            order = argsort_hashes(flat)[np.count_nonzero(flat == 0) :]
            self.distinct[rows] = _distinct_per_window(
                flat[order], order, rule.width, len(flat)
            ).reshape(len(rows), -1)

    def screened(
        self, query_rows: np.ndarray, source_rows: np.ndarray, target_words: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-source mask of the pairs sharing enough shingles to match a passage with a target word.

        All sources are checked in one matrix product per query. Like :meth:`may_cover`, this has no false negatives.
        """
        rule, length = self.rule, self.shingles.shape[1]
        source_terms, query_terms = pa.array(
            self.shingles[source_rows].ravel()
        ), pa.array(self.shingles[query_rows].ravel())
        common = pc.unique(source_terms.filter(pc.is_in(source_terms, query_terms)))
        source_terms, query_terms = (
            pc.index_in(side, common).fill_null(-1).to_numpy().reshape(-1, length)
            for side in (source_terms, query_terms)
        )
        incidence = np.zeros((len(common) + 1, len(source_rows)), bool)
        incidence[source_terms, np.arange(len(source_rows))[:, None]] = True
        starts = np.arange(length - rule.width + 1)[:, None]
        in_window = (starts <= np.arange(length)) & (
            np.arange(length) < starts + rule.width
        )
        # A repeated shingle counts only in windows that start after its previous occurrence.
        order = argsort_hashes(self.shingles[query_rows].ravel())
        previous = np.empty(query_terms.shape, np.int64)
        previous.flat[order] = np.where(
            run_start_mask(query_terms.flat[order], order // length),
            -1,
            np.roll(order, 1) % length,
        )

        # Two sets are similar if their intersection reaches this fraction of their summed sizes. It must not round up.
        min_overlap = np.float32(rule.similarity / (1 + rule.similarity) * (1 - 1e-5))
        n_query, n_source = (
            self.distinct[rows, : len(starts)].astype(np.float32)
            for rows in (query_rows, source_rows)
        )
        n_source = np.ascontiguousarray(n_source.T)
        usable = (query_terms >= 0) & (self.shingles[query_rows] > 0)
        is_candidate = _window_sums(target_words, rule.min_words)[:, : len(starts)] > 0
        is_candidate &= (
            _window_sums(usable, rule.width)[:, : len(starts)]
            >= (n_query + n_source.min(axis=1)) * min_overlap
        )
        passed = np.zeros((len(query_rows), len(source_rows)), bool)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            windows = is_candidate[row]
            columns = usable[row]
            sizes = n_source[is_candidate[row]]
            counted = in_window[windows][:, columns] & (
                previous[row, columns] < starts[windows]
            )
            n_common = np.minimum(
                counted.astype(np.float32)
                @ incidence[query_terms[row, columns]].astype(np.float32),
                sizes,
            )
            passed[row] = (
                n_common >= (sizes + n_query[row, windows, None]) * min_overlap
            ).any(axis=0)
        return passed

    def may_cover(
        self, query_rows: np.ndarray, source_rows: np.ndarray, target_words: np.ndarray
    ) -> np.ndarray:
        """Return indices of pairs that may cover a target word. Overlap is overestimated, so no match is missed."""
        rule, length = self.rule, self.shingles.shape[1]
        common = (
            self.filters[source_rows[:, None] * _FILTER_BYTES + self.byte[query_rows]]
            & self.bit[query_rows]
            > 0
        )
        n_query = self.distinct[query_rows]
        n_source = self.distinct[source_rows]
        n_common = np.minimum(
            _window_sums(common, rule.width), np.minimum(n_query, n_source)
        )
        is_similar = (
            n_common / np.maximum(n_query + n_source - n_common, 1) >= rule.similarity
        )
        is_similar[:, length - rule.width + 1 :] = False
        pair_idx = np.flatnonzero(is_similar.any(axis=1))
        common = common[pair_idx] & (
            _window_sums(is_similar[pair_idx, ::-1], rule.width)[:, ::-1] > 0
        )
        start = common.argmax(axis=1)
        stop = length - 1 - common[:, ::-1].argmax(axis=1) + rule.shingle_words
        covered = (
            target_words[pair_idx]
            & (start[:, None] <= np.arange(length))
            & (np.arange(length) < stop[:, None])
        )
        return pair_idx[(stop - start >= rule.min_words) & covered.any(axis=1)]

    def matches(
        self, query_rows: np.ndarray, source_rows: np.ndarray, target_words: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (query row, source row, start, stop) for each verified range of the pairs that pass :meth:`may_cover`, in order."""
        if len(pair_idx := self.may_cover(query_rows, source_rows, target_words)):
            query_rows = query_rows[pair_idx]
            source_rows = source_rows[pair_idx]
            query = self.shingles[query_rows]
            in_text = query > 0
            source = self.shingles[source_rows][in_text]
            aligned_positions = np.flatnonzero(source)
            row, *endpoints = _find_similar_ranges(
                self.rule,
                query[in_text],
                in_text.sum(axis=1),
                source[aligned_positions],
                aligned_positions,
            )
            yield from zip(
                query_rows[row],
                source_rows[row],
                *(endpoints + in_text.argmax(axis=1)[row]),
            )


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    return column.chunk(0).dictionary_encode().indices.to_numpy()


def _find_candidate_sources(
    comparator: _ContextComparator,
    tile: np.ndarray,
    doc_id: np.ndarray,
    is_query: np.ndarray,
    is_unmatched: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earlier candidate sources in each query's tile, as a flat array and per-query offsets."""
    queries = np.flatnonzero(is_query)
    sources = np.flatnonzero(~is_query).astype(np.int32)
    source_starts, source_stops = (
        sources.searchsorted(np.repeat(*find_runs(*keys))[queries])
        for keys in ([tile], [tile, doc_id])
    )
    candidates = [sources[:0]]
    counts = np.zeros(len(queries), np.int64)
    for start, size in zip(*find_runs(tile[queries])):
        query_slice = slice(start, start + size)
        source_idx = np.arange(source_starts[start], source_stops[start + size - 1])
        is_candidate = source_idx < source_stops[query_slice, None]
        if len(source_idx) >= _MIN_SCREENED:
            is_candidate &= comparator.screened(
                queries[query_slice],
                sources[source_idx],
                is_unmatched[queries[query_slice]],
            )
        candidates.append(sources[source_idx][is_candidate.nonzero()[1]])
        counts[query_slice] = is_candidate.sum(axis=1)
    return np.concatenate(candidates), sizes_to_offsets(counts)


def _merge_overlapping_matches(match_ranges: np.ndarray) -> pa.Table:
    """Merge overlapping matches that have the same document and source."""
    doc_id, source_id, start, stop = match_ranges[:, np.lexsort(match_ranges[::-1])]
    begins, ends = _offset_intervals_by_group(start, stop, doc_id, source_id)
    run_starts = np.flatnonzero(
        begins > np.append(-1, np.maximum.accumulate(ends))[:-1]
    )
    start = start[run_starts].astype(np.int32)
    stop = np.maximum.reduceat(stop, run_starts).astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_id[run_starts],
            "source_id": source_id[run_starts],
            "start": start,
            "stop": stop,
        }
    )


def _match_bucket(rule: PassageMatchConfig, bucket: pa.Table) -> pa.Table:
    """Compare each query context with the earlier sources in its tile, in order, until no unmatched words remain."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "position")]
    ).combine_chunks()
    tile, doc_id, position, is_query = (
        bucket[name].to_numpy() for name in ("tile", "doc_id", "position", "asks")
    )
    # Deduplicate identical contexts: keep the first source, and the last query since it can use the most sources.
    dedup_keys = (
        tile,
        is_query,
        _dictionary_encode(bucket["shingles"]),
        _dictionary_encode(bucket["open"]),
    )
    order = np.lexsort(dedup_keys)
    starts, sizes = find_runs(*(key[order] for key in dedup_keys))
    unique_rows, group_id = np.unique(
        order[starts + (sizes - 1) * is_query[order[starts]]], return_index=True
    )
    shingles, is_unmatched = (
        buffers(bucket[name].chunk(0))[0].reshape(len(bucket), -1)[unique_rows]
        for name in ("shingles", "open")
    )
    comparator = _ContextComparator(
        rule, _rehash_unique_shingles(shingles.view(np.uint64))
    )
    is_unmatched = is_unmatched > 0

    candidates, offsets = _find_candidate_sources(
        comparator,
        tile[unique_rows],
        doc_id[unique_rows],
        is_query[unique_rows],
        is_unmatched,
    )
    queries = np.flatnonzero(is_query[unique_rows])
    cursors = offsets[:-1]
    step = 1
    match_ranges = []
    while (
        counts := np.minimum(offsets[1:] - cursors, step)
        * is_unmatched[queries].any(axis=1)
    ).any():
        pairs = np.stack(
            [
                np.repeat(queries, counts),
                candidates[np.repeat(cursors, counts) + local_indices(counts)],
            ]
        )
        for chunk_start in range(0, pairs.shape[1], _CONTEXTS_PER_SLICE):
            query_rows, source_rows = pairs[
                :, chunk_start : chunk_start + _CONTEXTS_PER_SLICE
            ]
            for row, source, start, stop in comparator.matches(
                query_rows, source_rows, is_unmatched[query_rows]
            ):
                if is_unmatched[row, start:stop].any():
                    is_unmatched[row, start:stop] = False
                    match_ranges.append(
                        (group_id[row], unique_rows[source], start, stop)
                    )
        cursors, step = cursors + counts, step + 1

    match_ranges = np.array(match_ranges, np.int64).reshape(-1, 4)
    group_id, source, *endpoints = np.repeat(
        match_ranges, sizes[match_ranges[:, 0]], axis=0
    ).T
    row = order[starts[group_id] + local_indices(sizes[match_ranges[:, 0]])]
    match_ranges = np.stack(
        [doc_id[row], doc_id[source], *(endpoints + position[row] + rule.stretch[0])]
    )
    return _merge_overlapping_matches(
        match_ranges[:, match_ranges[1] < match_ranges[0]]
    )


def _build_query_and_source_roots(
    excerpts_with_spans: DataFrame,
    excerpts: DataFrame,
    rule: PassageMatchConfig,
    done: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the query roots for unmatched words, excluding those in ``done``, and the source roots for their keys."""
    queries = map_batches(
        excerpts_with_spans,
        partial(_emit_query_roots, rule),
        f"{_ROOT_SCHEMA}, min_hash long, words_left long, periodic boolean",
    )
    queries = materialize(
        queries if done is None else queries.join(done, done.columns, "anti")
    )
    emit_sources = partial(_emit_source_roots, rule, _build_query_filter(queries))
    return queries, map_batches(
        excerpts.drop("first_holders"),
        emit_sources,
        f"{_ROOT_SCHEMA}, digest long, recurrences long",
    )


def _match_earliest_sources(
    excerpts: DataFrame, known_matches: DataFrame, rule: PassageMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return new matches against each key's earliest sources, and the queries that have no other sources to check.

    The roots of a passage usually align with the same position in a source, so they share one comparison. In periodic
    text each root aligns differently, so only a sample is queried, and only against the source in which the root
    recurs most often.
    """
    excerpts_with_spans = spans.with_merged_spans(excerpts, known_matches)
    queries, sources = _build_query_and_source_roots(
        excerpts_with_spans, excerpts, rule
    )
    rank = F.row_number().over(
        Window.partitionBy("key", "recurrences").orderBy("doc_id", "position")
    )
    sources = (
        sources.drop("origin", "digest")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= _MAX_EARLIEST_SOURCES)
    )
    sources = sources.filter("recurrences = 0 OR rank = 1").groupBy("key")
    sources = sources.agg(
        F.collect_list(F.struct("recurrences", "doc_id", "position")).alias("holders")
    )
    query_hits = skew_aware_join(
        queries, sources, ["key"], ["doc_id", "position"], "inner"
    )
    query_hits = query_hits.withColumn(
        "holders", F.expr("filter(holders, holder -> holder.doc_id < doc_id)")
    )
    query_hits = query_hits.withColumn("longest", F.array_max("holders"))
    is_done = F.expr(
        f"NOT periodic AND size(holders) < {_MAX_EARLIEST_SOURCES} AND coalesce(longest.recurrences, 0) = 0"
    )
    selected_sources = F.expr(
        "filter(if(periodic, array(longest), holders), holder -> (holder.recurrences > 0) = periodic)"
    )
    query_hits = query_hits.withColumns(
        {"done": is_done, "holders": selected_sources}
    ).drop("min_hash", "longest")
    sample_window = Window.partitionBy(
        "doc_id", "periodic", F.floor(F.col("position") / (rule.slack + 1))
    )
    rank = F.row_number().over(
        sample_window.orderBy(
            F.desc(F.get("holders", 0)["recurrences"]), "position", "key"
        )
    )
    query_hits = materialize(
        query_hits.repartition("doc_id")
        .withColumn("rank", rank)
        .filter("NOT periodic OR rank = 1")
        .drop("rank")
    )

    pairs = query_hits.withColumn("holder", F.explode("holders")).groupBy(
        "doc_id",
        F.col("holder.doc_id").alias("source_id"),
        (F.col("holder.position") - F.col("position")).alias("shift"),
        F.floor(F.col("position") / _CELL_WORDS),
    )
    start_offset = int(rule.stretch[0])
    stop_offset = F.lit(int(rule.stretch[-1]) + rule.shingle_words)
    candidates = pairs.agg(
        F.min(F.greatest(F.col("position") + start_offset, "origin")).alias("start"),
        F.max(F.col("position") + F.least(stop_offset, "words_left")).alias("stop"),
    )
    new_matches = _verify_candidates(
        materialize(candidates.select(*_CANDIDATE_COLUMNS)), excerpts, rule
    )

    # Drop redundant matches that are contained in a known span or in another match.
    known_spans = known_matches.withColumn("source_id", F.lit(None).cast("long"))
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("stop"), "source_id"
    )
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_matches = new_matches.unionByName(known_spans).withColumn(
        "reached", F.coalesce(prev_max_stop, F.lit(-1))
    )
    new_matches = materialize(
        new_matches.filter("source_id IS NOT NULL AND stop > reached").drop("reached")
    )
    return new_matches, query_hits.filter("done").select("key", "doc_id", "position")


def _match_all_sources(
    excerpts: DataFrame,
    size: int,
    known_matches: DataFrame,
    done: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Return matches missing from ``known_matches`` against any earlier document, skipping the queries in ``done``."""
    excerpts_with_spans = spans.with_merged_spans(excerpts, known_matches)
    is_query = F.col("asks")
    queries, sources = _build_query_and_source_roots(
        excerpts_with_spans, excerpts, rule, done
    )
    first_occurrence = F.min(F.struct("doc_id", "origin", "position")).alias("first")
    sources = materialize(
        sources.groupBy("key", "digest").agg(first_occurrence).select("first.*", "key")
    )
    roots = queries.select(*sources.columns, F.lit(True).alias("asks")).union(
        sources.withColumn("asks", F.lit(False))
    )

    key_stats = roots.groupBy("key").agg(
        F.count_if(~is_query).alias("holders"),
        F.count_if(is_query).alias("askers"),
        F.min(F.when(~is_query, F.col("doc_id"))).alias("first_holder"),
        F.max(F.when(is_query, F.col("doc_id"))).alias("last_asker"),
    )
    num_cols, num_rows = (
        F.ceil(F.col(side) / _TILE_SIDE) for side in ("holders", "askers")
    )
    salt = F.xxhash64("doc_id", F.floor(F.col("position") / _CELL_WORDS))
    tile_col, tile_row = (F.pmod(salt, side) + 1 for side in (num_cols, num_rows))
    source_tiles = F.transform(
        F.sequence(F.lit(1), num_rows), lambda i: F.xxhash64("key", i, tile_col)
    )
    query_tiles = F.transform(
        F.sequence(F.lit(1), num_cols), lambda i: F.xxhash64("key", tile_row, i)
    )
    roots = skew_aware_join(
        roots,
        key_stats.filter("first_holder < last_asker"),
        ["key"],
        ["doc_id", "position"],
        "inner",
    )
    roots = roots.filter("if(asks, first_holder < doc_id, doc_id < last_asker)")
    tiled = roots.withColumn(
        "tile", F.explode(F.when(is_query, query_tiles).otherwise(source_tiles))
    )
    tiled = materialize(tiled.select("doc_id", "origin", "tile", "position", "asks"))
    num_contexts = tiled.count()

    # Contexts overlap, so they take more space than the texts. Process the tiles in several passes to bound disk usage.
    num_passes = max(
        math.ceil(num_contexts * rule.stretch.nbytes / max(2 * size, _MIN_PASS_BYTES)),
        1,
    )
    bucket = F.pmod(
        F.xxhash64("tile"),
        F.lit(task_count(tiled, num_contexts / num_passes, _CONTEXTS_PER_BUCKET)),
    )
    schema = "tile long, position long, asks boolean, doc_id long, shingles binary, open binary"

    def run_pass(pass_index: int) -> DataFrame:
        requests = tiled.filter(
            F.pmod("tile", F.lit(num_passes)) == pass_index
        ).groupBy("doc_id", "origin")
        requests = requests.agg(
            F.collect_list(F.struct("tile", "position", "asks")).alias("wanted")
        )
        requested_excerpts = excerpts_with_spans.drop("first_holders").join(
            requests.hint("merge"), ["doc_id", "origin"]
        )
        buckets = (
            map_batches(requested_excerpts, partial(_extract_contexts, rule), schema)
            .withColumn("bucket", bucket)
            .groupBy("bucket")
        )
        return materialize(
            buckets.applyInArrow(
                lambda table: _match_bucket(rule, table), _MATCH_SCHEMA
            )
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _find_verified_matches(
    docs: DataFrame, size: int, rule: PassageMatchConfig
) -> DataFrame:
    docs = docs.dropna()
    expected_anchors = (
        size / _BYTES_PER_WORD * sum(2 / (width + 1) for width in rule.tree_widths)
    )
    extract_anchors = partial(_window_anchors, rule)
    reduce_anchors = partial(_find_candidates_and_shared_ranges, rule)
    schema = ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
    ranges = materialize(
        join_first_occurrences(
            docs, "text", extract_anchors, expected_anchors, reduce_anchors, schema
        )
    )

    shared_ranges = ranges.filter(F.isnull("source_id"))
    candidate_docs = spans.with_merged_spans(docs, shared_ranges).filter(
        F.size("spans") > 0
    )
    expected_anchors = (
        shared_ranges.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    )
    extract_anchors = partial(_shingle_anchors, rule)
    reduce_anchors = partial(_build_excerpts, rule)
    excerpts = materialize(
        join_first_occurrences(
            candidate_docs,
            "text",
            extract_anchors,
            expected_anchors,
            reduce_anchors,
            _EXCERPT_SCHEMA,
            own_repeats=True,
        )
    )

    known_matches = materialize(_verify_candidates(ranges.dropna(), excerpts, rule))
    new_matches, done = _match_earliest_sources(excerpts, known_matches, rule)
    known_matches = known_matches.unionByName(new_matches)
    return known_matches.unionByName(
        _match_all_sources(excerpts, size, known_matches, done, rule)
    )


def find_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return verified near-duplicates: words [``start``, ``stop``) of ``doc_id`` match the earlier ``source_id``."""
    return _find_verified_matches(*spans.prepare_documents(docs), rule).distinct()


def remove_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove near-duplicates of passages in documents with a smaller ``doc_id``. Matching ignores ASCII case.

    A removed passage has at least ``min_words`` words, and starts and ends with a shingle found in its source.

    Returns ``doc_id``, the remaining ``text``, ``spans`` (the removed word ranges, stop exclusive) and ``source_ids``
    (the documents they were verified against). Each word is removed together with its trailing whitespace. Only
    verified matches are removed. The search is probabilistic but uses fixed hash seeds, so results are deterministic.

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the greatest text. Rows with a null
    id are excluded from matching and returned intact. Other columns are ignored, and empty input produces an empty
    result.
    """
    docs, size = spans.prepare_documents(docs)
    source_ids = F.sort_array(F.collect_set("source_id")).alias("source_ids")
    docs_with_spans = spans.with_merged_spans(
        docs, _find_verified_matches(docs, size, rule), source_ids
    )

    def remove_spans(words: Column) -> Column:
        return F.array_join(
            F.flatten(
                spans.between(F.col("spans"), F.size(words), partial(F.slice, words))
            ),
            "",
        )

    remaining_text = let(
        matches(
            "text", rf"(?:\A{WHITESPACE_PATTERN}*+)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"
        ),
        remove_spans,
    )
    return docs_with_spans.select(
        "doc_id",
        F.when(F.size("spans") > 0, remaining_text)
        .otherwise(F.col("text"))
        .alias("text"),
        "spans",
        F.coalesce("source_ids", F.array().cast("array<long>")).alias("source_ids"),
    )

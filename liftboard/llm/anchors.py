"""Inverted-index join that links each anchor (a hashed text position) to the first document containing its hash.

Anchors are linked only to the first occurrence, so no candidate pairs are generated. Each input block looks up a
hash only once, which avoids skew: the copies of a frequent passage are never all shuffled to a single task.

1. Each block sends the first anchor per hash to that hash's bucket as a lookup request and defers the other anchors.
2. Each bucket responds to requests whose hash occurs in two or more documents and drops the rest.
3. Responses and deferred anchors are regrouped by block, and the caller converts them to output rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftboard.llm import packets
from liftboard.llm.arrays import (
    run_start_mask,
    argsort_hashes,
    mix64,
    find_runs,
    scale_hashes,
)
from liftboard.llm.workers import (
    coalesce_batches,
    map_batches,
    slice_batches,
    task_count,
)

# An anchor is a hash at ``position``. The caller uses ``lead`` and ``count`` to record the text span that the anchor
# represents. The join populates the last three fields.
ANCHOR_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("lead", "u2"),
        ("count", "u2"),
        ("shared", "?"),
        ("first_doc_id", "i8"),
        ("first_position", "i4"),
    ]
)
ANCHORS_PER_BLOCK = 500_000
ANCHORS_PER_BUCKET = 500_000
_SLICE_BYTES = 2**18
_SCHEMA = f"{packets.SCHEMA}, block long, waits boolean"


def anchor_keys(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return uniform 48-bit join keys. A collision only costs an extra text comparison; wider keys add shuffle data."""
    return mix64(hashes, seed) << np.uint64(16)


def _add_routing_columns(
    batch: pa.RecordBatch, block_id: int | np.ndarray, waits: bool
) -> pa.RecordBatch:
    batch = batch.append_column(
        "block", pa.array(np.full(len(batch), block_id, np.int64))
    )
    return batch.append_column("waits", pa.array(np.full(len(batch), waits)))


def _build_lookup_requests(
    find: Callable,
    column: str,
    buckets: int,
    own_repeats: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    anchor_batches = map(find, slice_batches(batches, column, _SLICE_BYTES))
    for anchors in coalesce_batches(anchor_batches, ANCHORS_PER_BLOCK, packets.joined):
        block_hash = mix64(
            anchors["doc_id"][:1].astype(np.uint64), int(anchors["position"][0])
        )
        keys = anchors["key"].copy()
        order = argsort_hashes(keys)
        is_first = run_start_mask(keys[order])
        starts = np.flatnonzero(is_first)
        ends = np.append(starts[1:], len(order)) - 1
        requests = anchors.take(order[starts])
        deferred = anchors.take(order[~is_first])
        dup_idx = np.flatnonzero(ends > starts)
        requests["shared"][dup_idx] = (
            own_repeats
            or anchors["doc_id"][order[ends[dup_idx]]] != requests["doc_id"][dup_idx]
        )
        block_id = block_hash.view(np.int64)[0]
        deferred_buckets = np.repeat(scale_hashes(block_hash, buckets), len(deferred))
        yield _add_routing_columns(
            packets.pack_sparse(requests, scale_hashes(requests["key"], buckets)),
            block_id,
            waits=False,
        )
        yield _add_routing_columns(
            packets.pack_sparse(deferred, deferred_buckets), block_id, waits=True
        )


def _resolve_lookup_requests(bucket: pa.Table) -> pa.Table:
    requests = bucket.filter(pc.invert(bucket["waits"]))
    anchors, packet_sizes = packets.unpack_sparse(requests["packet"], ANCHOR_DTYPE)

    # Most keys occur only once, so filter those out early.
    keys = anchors["key"].copy()
    order = argsort_hashes(keys)
    is_first = run_start_mask(keys[order])
    order = order[~(is_first & np.roll(is_first, -1)) | anchors["shared"].copy()[order]]
    anchors = anchors.take(order)

    starts, sizes = find_runs(anchors["key"])
    anchors["first_doc_id"] = np.repeat(
        np.minimum.reduceat(anchors["doc_id"], starts), sizes
    )
    is_later_doc = anchors["doc_id"] != anchors["first_doc_id"]
    positions = np.where(is_later_doc, np.iinfo(np.int32).max, anchors["position"])
    anchors["first_position"] = np.repeat(np.minimum.reduceat(positions, starts), sizes)
    matched_idx = np.flatnonzero(
        np.repeat(
            np.logical_or.reduceat(anchors["shared"] | is_later_doc, starts), sizes
        )
    )
    matched_idx = matched_idx[np.argsort(order[matched_idx])]
    block_ids = np.repeat(requests["block"].to_numpy(), packet_sizes)[
        order[matched_idx]
    ]
    responses = packets.pack_sparse(anchors.take(matched_idx), block_ids)
    responses = pa.table(
        _add_routing_columns(responses, responses["bucket"].to_numpy(), waits=False)
    )
    return pa.concat_tables(
        [responses, bucket.filter(bucket["waits"]).cast(responses.schema)]
    )


def _sort_by_document_position(block: pa.Table) -> np.ndarray:
    responses, _ = packets.unpack_sparse(
        block["packet"].filter(pc.invert(block["waits"])), ANCHOR_DTYPE
    )
    deferred, _ = packets.unpack_sparse(
        block["packet"].filter(block["waits"]), ANCHOR_DTYPE
    )
    response_idx = (
        pc.index_in(pa.array(deferred["key"]), pa.array(responses["key"]))
        .fill_null(-1)
        .to_numpy()
    )
    deferred = deferred.compress(response_idx >= 0)
    response_idx = response_idx[response_idx >= 0]
    for field in ("first_doc_id", "first_position"):
        deferred[field] = responses[field][response_idx]
    anchors = packets.joined([responses, deferred])
    doc_ids = pa.array(anchors["doc_id"]).dictionary_encode()
    doc_rank = (
        pc.rank(doc_ids.dictionary)
        .to_numpy()
        .astype(np.int64)[doc_ids.indices.to_numpy()]
    )
    return anchors.take(np.argsort(doc_rank << 32 | anchors["position"]))


def join_first_occurrences(
    texts_df: DataFrame,
    column: str,
    find: Callable[[pa.RecordBatch], np.ndarray],
    expected_anchors: float,
    build_output: Callable[[np.ndarray], pa.Table],
    schema: str,
    own_repeats: bool = False,
) -> DataFrame:
    """Apply ``build_output`` to anchors whose key occurs in multiple documents, including the first occurrence.

    ``texts_df`` must start with its key columns, ``doc_id`` first, and hold the text in ``column``.
    ``find`` extracts the anchors from a batch; anchors with equal keys must be ordered by document and position.
    ``build_output`` receives all shared anchors for a set of complete rows, sorted by document and position.
    If ``own_repeats`` is true, a key repeated within a single row also counts as shared.
    """
    # Sort so that blocks are deterministic when a task is retried, regardless of input order.
    sorted_df = texts_df.sortWithinPartitions(
        *(name for name in texts_df.columns if name != column)
    )
    buckets = task_count(texts_df, expected_anchors, ANCHORS_PER_BUCKET)
    requests_df = map_batches(
        sorted_df,
        partial(_build_lookup_requests, find, column, buckets, own_repeats),
        _SCHEMA,
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _resolve_lookup_requests, _SCHEMA
    )
    return responses_df.groupBy("block").applyInArrow(
        lambda block: build_output(_sort_by_document_position(block)), schema
    )

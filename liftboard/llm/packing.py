"""Bin-pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Spark computes a histogram of piece lengths, from which a packing plan assigns the n-th piece of each length to a
slot. Spark then ranks the pieces within each length and joins them to the plan. The sizes of the histogram and the
plan are bounded by the sequence capacity, not by the corpus size.
"""

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from liftboard.llm.arrays import (
    as_list,
    binary_array,
    sizes_to_offsets,
    buffers,
    local_indices,
)
from liftboard.llm.bin_plan import Bins, plan_bins
from liftboard.llm.segments import (
    TOKEN_ID_DTYPE,
    SLICE_BYTES,
    SegmentEncoder,
    safe_split_mask,
)
from liftboard.llm.workers import select_id_and_text, map_batches, slice_batches
from liftboard.operators.bounds import broadcast_if_few
from liftboard.sources.schemas import create_local_dataframe
from liftboard.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
NUM_LENGTH_GROUPS = 512
# Rounding lengths wastes a little space in every planned sequence, so it only pays off for hard-to-place pieces.
SMALL_ITEM_FRACTION = 1 / 4
_SEGMENTS_PER_TEXT = 256
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def _batch_encode_segments(
    encode: Callable, token_sizes: np.ndarray, segments: list[bytes]
) -> list[bytes]:
    """Return each segment's token ids. Segments are concatenated to amortize the tokenizer's per-call overhead."""
    data, offsets = buffers(pa.array(segments, pa.large_binary()))
    is_text_boundary = ~safe_split_mask(data)[offsets]
    is_text_boundary[::_SEGMENTS_PER_TEXT] = is_text_boundary[-1] = True
    token_ids = np.frombuffer(
        b"".join(encode(as_list(binary_array(data, offsets[is_text_boundary])))),
        TOKEN_ID_DTYPE,
    )
    return as_list(
        binary_array(
            token_ids,
            sizes_to_offsets(token_sizes[token_ids]).searchsorted(offsets)
            * TOKEN_ID_DTYPE.itemsize,
        )
    )


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder from texts to binary token ids. Special-token strings in the input are encoded as plain text."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            yield struct.pack(f"<{len(encoding)}I", *encoding.ids)

    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    uses_byte_level_regex = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= pre_tokenizer.items()
    if (
        uses_byte_level_regex
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    ):
        # A byte-level token has one character per byte, so its string length is its size in bytes.
        token_sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        return SegmentEncoder(partial(_batch_encode_segments, encode, token_sizes))
    return lambda texts: pa.array(encode(as_list(texts.cast(pa.binary()))), pa.binary())


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each text with a ``tokenizers`` file, append ``eos_id``, and split it into pieces within ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). Every piece of a document except the first has exactly ``capacity`` tokens.

    A null or empty text yields only ``eos_id``. Rows are split independently, even with null or duplicate ids. Other
    columns are ignored, and empty input gives an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            data, offsets = buffers(_encoder(definition.value)(batch["text"]))
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            token_ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = local_indices(piece_counts)
            stop = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": binary_array(
                        token_ids,
                        sizes_to_offsets(stop - start) * TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        tokenise_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _plan_to_slots(plan: list[Bins]) -> Iterator[dict]:
    """Yield slots that map a length's rank range to consecutive sequences, with copies per sequence and offset."""
    next_rank, first_sequence = {}, 0
    for bins in plan:
        offset = 0
        for length, copies in bins.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + bins.count * copies
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        first_rank,
                        next_rank[length] - 1,
                        copies,
                        first_sequence,
                        offset,
                    ),
                )
            )
            offset += length * copies
        first_sequence += bins.count


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each length. Assumes ``number`` is consecutive per ``length`` and ``part``."""
    partition_counts = df.groupBy("length", "part").agg(
        F.count("*").alias("n"), F.min("number").alias("first_number")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("n")
    rank_offsets = materialize(
        partition_counts.select(
            "length", "part", (preceding_count - F.col("first_number")).alias("shift")
        )
    )
    return df.join(broadcast_if_few(rank_offsets), ["length", "part"]).withColumn(
        "rank", F.col("number") + F.col("shift")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    num_groups: int = NUM_LENGTH_GROUPS,
    small_item_fraction: float = SMALL_ITEM_FRACTION,
) -> DataFrame:
    """Bin-pack rows by ``length`` into few sequences with no gaps between pieces, adding ``sequence_id`` and ``offset``.

    A larger ``num_groups`` reduces length rounding but slows planning. Every row gets its own position, including
    duplicates; rows of equal length are assigned in read order. All columns are kept, except that any existing
    ``sequence_id`` and ``offset`` are overwritten. Raises ``ValueError`` if a length is null, below 1 or above
    ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        F.col("length").cast("long").alias("length"), F.struct("*").alias("row")
    )
    # Number rows per partition while materializing, to avoid shuffling the token ids or skewing on a common length.
    index_columns = {
        "part": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    rows = materialize(rows.sortWithinPartitions("length").withColumns(index_columns))
    histogram = dict(
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} rows have no length between 1 and {capacity}"
        )

    slots = list(
        _plan_to_slots(plan_bins(histogram, capacity, num_groups, small_item_fraction))
    )
    schema = StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS])
    plan = broadcast_if_few(
        create_local_dataframe(pieces.sparkSession, slots, schema), len(slots)
    )
    assigned = (
        _rank_within_length(rows)
        .join(plan, "length")
        .filter("rank BETWEEN first_rank AND last_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

"""Byte-level BPE as Spark column expressions: encode, decode, and exact incremental appends and edits."""

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.arrays import as_list, binary_array, sizes_to_offsets, buffers
from liftboard.llm.prefix_table import Vocabulary
from liftboard.llm.segments import TOKEN_ID_DTYPE, SLICE_BYTES, SegmentEncoder
from liftboard.llm.workers import (
    select_id_and_text,
    map_batches,
    map_text,
    ship_package,
    slice_batches,
)

_TOKEN_IDS_TYPE = "array<int>"


class _Codec:
    """Vocabulary and encoder state that each Python worker caches across tasks."""

    def __init__(self, rank_file: bytes):
        self.vocabulary = Vocabulary(rank_file)
        self._tokens = pa.array(self.vocabulary.tokens, pa.large_binary())
        self._encoder = SegmentEncoder(lambda segments: map(self._packed_ids, segments))

    def _packed_ids(self, segment: bytes) -> bytes:
        ids = self.vocabulary.ids(self.vocabulary.table(segment))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = buffers(self._encoder(texts))
        return pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = buffers(tokens)
        return binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )

    def tables(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.vocabulary.table, as_list(texts.cast(pa.binary()))),
            pa.list_(pa.int32()),
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)


class BytePairEncoding:
    """BPE tokenizer defined by a ``.tiktoken`` rank file, with the GPT-2 split pattern and no special tokens.

    The file is read on the driver and broadcast. No method triggers a shuffle. Null texts, token id arrays and
    prefix tables are treated as empty; an out-of-vocabulary token id raises an error.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        ship_package(spark)
        self._ranks = spark.sparkContext.broadcast(Path(rank_path).read_bytes())

    def _of_text(
        self, text: Column | str, method: Callable, return_type: str
    ) -> Column:
        ranks = self._ranks
        return map_text(
            text,
            lambda texts: method(_get_codec(ranks.value), texts),
            return_type,
            SLICE_BYTES,
        )

    def _of_table(self, method: Callable, table: Column | str, *args: Column) -> Column:
        ranks = self._ranks

        def apply_per_row(*columns: pa.Array) -> pa.Array:
            vocabulary = _get_codec(ranks.value).vocabulary
            rows = (
                method(vocabulary, *(value.as_py() for value in row))
                for row in zip(*columns)
            )
            return pa.concat_arrays(
                [pa.array([row], pa.list_(pa.int32())) for row in rows]
            )

        return F.arrow_udf(apply_per_row, _TOKEN_IDS_TYPE)(
            F.coalesce(table, F.array().cast(_TOKEN_IDS_TYPE)), *args
        )

    def encode(self, text: Column | str) -> Column:
        return self._of_text(text, _Codec.encode, _TOKEN_IDS_TYPE)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. The result may contain incomplete UTF-8 characters."""
        ranks = self._ranks

        def decode_batch(batch: pa.Array) -> pa.Array:
            return _get_codec(ranks.value).decode(batch)

        return F.arrow_udf(decode_batch, "binary")(ids)

    def prefix_table(self, text: Column | str) -> Column:
        """Return the last token at each byte position. Store this for texts that will change; it also encodes the text."""
        return self._of_text(text, _Codec.tables, _TOKEN_IDS_TYPE)

    def table_ids(self, table: Column | str) -> Column:
        return self._of_table(Vocabulary.ids, table)

    def edit(
        self, table: Column | str, start: Column, stop: Column, replacement: Column
    ) -> Column:
        """Return the prefix table after replacing bytes ``[start, stop)``. Both offsets must be character boundaries."""
        return self._of_table(
            Vocabulary.edited,
            table,
            start,
            stop,
            F.coalesce(replacement, F.lit("")).cast("binary"),
        )

    def append(self, table: Column | str, text: Column) -> Column:
        """Return the prefix table after appending ``text``. Earlier entries are kept, but trailing ids may change."""
        end = F.coalesce(F.array_size(table), F.lit(0))
        return self.edit(table, end, end, text)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each document in one pass, returning ``doc_id``, token ``ids`` and ``decoded`` bytes.

        Rows are encoded independently, even if ``doc_id`` is null or duplicated. Other columns are ignored, and
        empty input produces an empty result.
        """
        ranks = self._ranks

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", SLICE_BYTES):
                codec = _get_codec(ranks.value)
                ids = codec.encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "decoded": codec.decode(ids),
                    }
                )

        return map_batches(
            select_id_and_text(docs),
            encode_and_decode,
            f"doc_id long, ids {_TOKEN_IDS_TYPE}, decoded binary",
        )

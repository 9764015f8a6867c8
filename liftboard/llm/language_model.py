"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are the words of a text with A-Z lowercased, followed by an end-of-sequence (EOS) token, which also serves as
the context of the first word. Probabilities are smoothed by interpolated absolute discounting:

    P(w | h) = (c(hw) - 1) / c(h) + continuations(h) / c(h) * P(w | shorter h)

down to add-one unigrams. With a discount of one, no document is credited for n-grams unique to it, so scores are
comparable inside and outside the training set. The number of distinct continuations is estimated as a power of
c(h) (Heaps' law), fitted to match the corpus's number of distinct n-grams.

A filter of up to ``max_broadcast_bytes`` is broadcast. A larger one stays sharded and lookups are shuffled to the
shards, giving the same scores. An exact add-one unigram score is also computed as a baseline.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.llm import bloom, packets
from liftboard.llm.arrays import (
    sizes_to_offsets,
    buffers,
    local_indices,
    run_starts,
    find_runs,
    scale_hashes,
)
from liftboard.llm.bloom import LEVEL_COUNTS, LogFrequencyFilter
from liftboard.llm.words import Words, hash_strings, ngram_hashes
from liftboard.llm.workers import (
    byte_sizes,
    coalesce_batches,
    select_id_and_text,
    map_batches,
    slice_batches,
    task_count,
)
from liftboard.operators.skew import skew_aware_join
from liftboard.sources.scratch import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
# Limits on the common, short words whose exact counts are broadcast. All other words are looked up with a join.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32
NGRAMS_PER_BATCH = 1_000_000
TEXT_BYTES_PER_BLOCK = 8 * 2**20
# The low bits of an n-gram's key encode its order n.
_NUM_ORDERS = 8
_NUM_LEVELS = bloom.MAX_LEVEL + 1
_EOS_HASH = np.uint64(1)
_BYTES_PER_WORD = 6
_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_REQUEST_DTYPE = np.dtype([("key", "u8")])
_RESPONSE_DTYPE = np.dtype([("key", "u8"), ("level", "i1")])
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"


@dataclass(frozen=True)
class SmoothingParams:
    """Training-set counts of tokens, distinct tokens and texts, plus the Heaps' law exponent for each order >= 2."""

    tokens: int
    distinct: int
    texts: int
    exponents: tuple[float, ...]

    @property
    def order(self) -> int:
        return len(self.exponents) + 1

    @property
    def add_one_total(self) -> int:
        return self.tokens + self.distinct + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized Bloom filter shards (bucket, bits) and exact word counts (word, count)."""

    shards: DataFrame
    shard_count: int
    word_counts: DataFrame
    smoothing: SmoothingParams


class _Ngrams:
    """Hash keys of the n-grams ending at each token, by order. Every text is prefixed with an EOS token."""

    def __init__(self, texts: pa.Array, order: int):
        self.words = Words.of(pc.ascii_lower(texts))
        self.vocabulary_hashes = hash_strings(self.words.vocabulary)
        self.place = local_indices(self.words.per_text + 2)
        tokens = np.full(order - 1 + len(self.place), _EOS_HASH)
        word_positions = (
            order + np.arange(len(self.words.codes)) + 2 * self.words.owners
        )
        tokens[word_positions] = self.vocabulary_hashes[self.words.codes]
        hash_mask = ~np.uint64(_NUM_ORDERS - 1)
        self.keys = {
            n: ngram_hashes(tokens[order - n :], n) & hash_mask | np.uint64(n)
            for n in range(1, order + 1)
        }

    def exist(self, n: int) -> np.ndarray:
        return self.place >= max(n - 1, 1)

    def all_keys(self) -> np.ndarray:
        return np.concatenate([keys[self.exist(n)] for n, keys in self.keys.items()])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = Words.of(pc.ascii_lower(batch["text"]))
        return pa.table({"word": words.vocabulary, "count": np.bincount(words.codes)})

    for counts in coalesce_batches(
        map(count_batch, slice_batches(batches, "text")),
        NGRAMS_PER_BATCH,
        pa.concat_tables,
    ):
        totals = counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _count_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_batches = (
        _Ngrams(batch["text"], order).all_keys()
        for batch in slice_batches(batches, "text")
    )
    for keys in coalesce_batches(key_batches, NGRAMS_PER_BATCH):
        keys.sort()
        starts, counts = find_runs(keys)
        yield packets.pack(
            packets.make_records(_COUNT_DTYPE, key=keys[starts], count=counts),
            scale_hashes(keys[starts], shards),
        )


def _build_shard(bucket: pa.Table) -> pa.Table:
    """Build one Bloom filter shard and a histogram of its n-grams by order and level."""
    records, _ = packets.unpack(bucket["packet"], _COUNT_DTYPE)
    records = records.take(np.argsort(records["key"]))
    starts = run_starts(records["key"])
    keys = records["key"][starts]
    counts = np.add.reduceat(records["count"], starts, dtype=np.int64)
    orders = (keys % np.uint64(_NUM_ORDERS)).view(np.int64)
    levels = bloom.quantise(counts - (orders > 1))
    histogram = np.bincount(
        orders * _NUM_LEVELS + levels, minlength=_NUM_ORDERS * _NUM_LEVELS
    )
    return pa.table(
        {
            "bucket": bucket["bucket"][:1],
            "bits": [bloom.build_shard(keys, levels)],
            "census": [histogram],
        }
    )


def _fit_heaps_exponent(
    context_counts: np.ndarray, num_contexts: np.ndarray, num_continuations: int
) -> float:
    """Find the exponent for which ``sum(num_contexts * context_counts ** exponent)`` equals ``num_continuations``."""
    exponents = np.linspace(0, 1, 1001)
    return float(
        np.interp(
            num_continuations,
            context_counts ** exponents[:, None] @ num_contexts,
            exponents,
        )
    )


def _context_counts(levels: np.ndarray, n: int) -> np.ndarray:
    """Convert the levels of n-gram contexts to occurrence counts, adding back the discount applied in training."""
    return np.maximum(LEVEL_COUNTS[levels] + (n > 2), 1)


def train(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train on all rows, including duplicates. Null text is treated as empty; empty input gives a uniform model."""
    if not 1 <= order < _NUM_ORDERS:
        raise ValueError(f"the order must lie between 1 and {_NUM_ORDERS - 1}")
    texts = select_id_and_text(docs).select("text")
    partial_counts = map_batches(texts, _count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts, (n_distinct_words, n_words) = (
        texts.count(),
        word_counts.agg(F.count("*"), F.sum("count")).first(),
    )
    n_tokens = (n_words or 0) + n_texts

    shard_count = task_count(docs, n_tokens * order, NGRAMS_PER_BATCH)
    ngram_counts = map_batches(
        texts, partial(_count_ngrams, order, shard_count), packets.SCHEMA
    )
    schema = "bucket long, bits binary, census array<long>"
    shards = materialize(
        ngram_counts.groupBy("bucket").applyInArrow(_build_shard, schema)
    )
    totals = (
        shards.select(F.posexplode("census"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
        .toArrow()
    )
    histogram = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), _NUM_ORDERS * _NUM_LEVELS
    ).reshape(_NUM_ORDERS, _NUM_LEVELS)
    exponents = tuple(
        _fit_heaps_exponent(
            _context_counts(np.arange(_NUM_LEVELS), n),
            histogram[n - 1],
            histogram[n].sum(),
        )
        for n in range(2, order + 1)
    )
    smoothing = SmoothingParams(
        n_tokens, n_distinct_words + bool(n_texts), n_texts, exponents
    )
    return LanguageModel(shards.drop("census"), shard_count, word_counts, smoothing)


def _collect_common_words(word_counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect at most ``limit`` of the most frequent short words with their counts, sorted by hash."""
    short_words = word_counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct word counts.
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    count_threshold = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["words"].to_numpy()) > limit]
        .max(initial=0)
    )
    common_words = short_words.filter(F.col("count") > int(count_threshold)).toArrow()
    words = common_words["word"].combine_chunks()
    counts = common_words["count"].combine_chunks()
    return pa.record_batch(
        {"word": words, "count": counts, "hash": hash_strings(words)}
    ).sort_by("hash")


def _lookup_exact_counts(ngrams: _Ngrams, common_words: pa.RecordBatch) -> np.ndarray:
    """Return each word's training count, or 0 if it is not in ``common_words``."""
    if not len(common_words):
        return np.zeros(len(ngrams.words.codes), np.int64)
    candidates = common_words.take(
        common_words["hash"].to_numpy().searchsorted(ngrams.vocabulary_hashes)
        % len(common_words)
    )
    counts = pc.if_else(
        pc.equal(candidates["word"], ngrams.words.vocabulary), candidates["count"], 0
    )
    return counts.to_numpy()[ngrams.words.codes]


def _log_probabilities(
    ngrams: _Ngrams, smoothing: SmoothingParams, lookup_levels: Callable
) -> np.ndarray:
    """Compute the log10 probability of each text under the model."""

    def lookup_deduplicated(keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        return lookup_levels(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]

    levels = lookup_deduplicated(ngrams.keys[1])
    probability = (
        np.minimum(LEVEL_COUNTS[levels], smoothing.tokens) + 1
    ) / smoothing.add_one_total
    for n, exponent in enumerate(smoothing.exponents, start=2):
        context_levels = np.where(ngrams.exist(n), np.roll(levels, 1), 0)
        # An n-gram is no more frequent than its prefix or suffix. This bound avoids most lookups and false positives.
        levels = np.minimum(levels, context_levels)
        candidates = np.flatnonzero(levels)
        levels[candidates] = np.minimum(
            levels[candidates], lookup_deduplicated(ngrams.keys[n][candidates])
        )
        context_counts = _context_counts(np.arange(_NUM_LEVELS), n)
        backoff_weights = (context_counts ** (exponent - 1))[context_levels]
        probability = np.minimum(
            LEVEL_COUNTS[levels] / context_counts[context_levels]
            + backoff_weights * probability,
            1,
        )
    token_log_probs = np.where(ngrams.exist(1), np.log10(probability), 0)
    return np.add.reduceat(
        token_log_probs, sizes_to_offsets(ngrams.words.per_text + 2)[:-1]
    )


def _score_batches(
    smoothing: SmoothingParams,
    common_words: pa.RecordBatch,
    lookup_levels: Callable,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's model score, partial baseline sums over common words and EOS, and remaining rare words."""
    for batch in slice_batches(batches, "text"):
        ngrams = _Ngrams(batch["text"], smoothing.order)
        words = ngrams.words
        counts = _lookup_exact_counts(ngrams, common_words)
        n_rare = np.bincount(words.owners[counts == 0], minlength=len(batch))
        log_counts = np.bincount(
            words.owners, np.log10(counts + 1), len(batch)
        ) + np.log10(smoothing.texts + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": words.per_text + 1,
                "n_known": words.per_text - n_rare + bool(smoothing.texts),
                "log_counts": log_counts,
                "score": _log_probabilities(ngrams, smoothing, lookup_levels),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(n_rare),
                    words.vocabulary.take(words.codes[counts == 0]),
                ),
            }
        )


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, score: Callable
) -> DataFrame:
    # A shard that received no n-grams has no row, so it defaults to a single all-zero filter word.
    sizes = np.full(model.shard_count, bloom.WORD_DTYPE.itemsize)
    for bucket, size in model.shards.select("bucket", F.length("bits")).collect():
        sizes[bucket] = size
    data = bytearray(int(sizes.sum()))
    offsets = sizes_to_offsets(sizes)
    for bucket, shard in model.shards.toLocalIterator():
        data[offsets[bucket] : offsets[bucket + 1]] = shard
    # Broadcast raw bytes: unlike a NumPy array, they are unpickled without a second copy.
    broadcast_bits = texts.sparkSession.sparkContext.broadcast(data)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return score(
            LogFrequencyFilter(
                np.frombuffer(broadcast_bits.value, np.uint8), offsets
            ).levels,
            batches,
        )

    return map_batches(texts, score_partition, _SCORE_SCHEMA)


def _assign_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize the texts with a ``block`` id.

    A block is a run of consecutive rows from one partition, holding at most ``block_bytes`` plus one text.
    """

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_offset = 0
        for batch in batches:
            sizes = byte_sizes(batch["text"]) + _BYTES_PER_WORD
            block_ids = (
                batch["task"].to_numpy().astype(np.int64) << 32
                | (byte_offset + np.cumsum(sizes)) // block_bytes
            )
            byte_offset += sizes.sum()
            yield batch.drop_columns("task").append_column("block", pa.array(block_ids))

    with_partition_id = texts.withColumn("task", F.spark_partition_id())
    return materialize(
        map_batches(
            with_partition_id, add_block_ids, "doc_id long, text string, block long"
        )
    )


def _build_lookup_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each block's distinct keys by shard. A block split across tasks only causes harmless duplicate lookups."""
    sliced_batches = slice_batches(batches, "text")
    parts = (
        batch.slice(*run)
        for batch in sliced_batches
        for run in zip(*find_runs(batch["block"].to_numpy()))
    )
    for block_id, block_parts in groupby(parts, lambda part: part["block"][0]):
        keys = np.sort(
            np.concatenate(
                [_Ngrams(part["text"], order).all_keys() for part in block_parts]
            )
        )
        keys = keys[run_starts(keys)]
        requests = packets.pack(
            packets.make_records(_REQUEST_DTYPE, key=keys), scale_hashes(keys, shards)
        )
        yield requests.append_column("asker", pa.repeat(block_id, len(requests)))


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, score: Callable
) -> DataFrame:
    """Shuffle each block's distinct keys to their filter shards, then score the block from the matches.

    Requests are built map-side from the materialized blocks, so the texts are shuffled only once, to be cogrouped
    with the responses.
    """

    def lookup_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        requested, sizes = packets.unpack(shard_requests["packet"], _REQUEST_DTYPE)
        records = packets.make_records(_RESPONSE_DTYPE, key=requested["key"])
        if len(shard):
            records["level"] = LogFrequencyFilter(
                *buffers(shard["bits"].combine_chunks())
            ).levels(requested["key"])
        is_match = records["level"] > 0
        return pa.table(
            packets.pack(
                records[is_match],
                np.repeat(shard_requests["asker"].to_numpy(), sizes)[is_match],
            )
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        matches = np.append(
            packets.unpack(block_responses["packet"], _RESPONSE_DTYPE)[0],
            np.zeros(1, _RESPONSE_DTYPE),
        )
        matches = matches.take(np.argsort(matches["key"]))
        matched_keys = np.ascontiguousarray(matches["key"])

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            candidates = matches.take(matched_keys.searchsorted(keys, "right") - 1)
            return np.where(candidates["key"] == keys, candidates["level"], 0)

        return pa.Table.from_batches(score(lookup_levels, block.to_batches()))

    blocks = _assign_blocks(texts, TEXT_BYTES_PER_BLOCK)
    build_requests = partial(
        _build_lookup_requests, model.smoothing.order, model.shard_count
    )
    requests = map_batches(
        blocks.drop("doc_id"), build_requests, f"{packets.SCHEMA}, asker long"
    )
    responses = (
        requests.groupBy("bucket")
        .cogroup(model.shards.groupBy("bucket"))
        .applyInArrow(lookup_in_shard, packets.SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(materialize(responses).groupBy("bucket"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score the full text of every row. The two limits only select broadcast or shuffle and do not affect scores.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the exact
    add-one unigram log10 probability) and ``score`` (the model's log10 probability).

    A null or empty text has EOS as its only token. Rows are scored independently, even with null or duplicate ids.
    Other columns are ignored, and empty input gives an empty result.
    """
    smoothing = model.smoothing
    common_words = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(model.word_counts, max_common_words)
    )
    filter_bytes = model.shard_count + (
        model.shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    )
    strategy = (
        _score_by_broadcast
        if filter_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    scored = strategy(
        select_id_and_text(docs),
        model,
        lambda *args: _score_batches(smoothing, common_words.value, *args),
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_stats = skew_aware_join(
        rare_words, model.word_counts, ["word"], ["row"], "inner"
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(smoothing.tokens).cast("long").alias("train_tokens"),
        (
            log_counts - F.col("n_tokens") * F.log10(F.lit(smoothing.add_one_total))
        ).alias("base_score"),
        "score",
    )

"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash select a directory slot, which points to the bucket for that key range. An
oversized bucket is split on its next bit, and the directory doubles when the split exceeds the global depth. The
task that processes a bucket chains texts with the same key and compares their bytes, so hash collisions never
merge distinct texts.

Splitting cannot separate duplicates of the same text. Hot keys are therefore salted across overflow pages, which
are deduplicated in separate tasks and then merged. Everything is implemented in Spark SQL.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftboard.llm.workers import task_count
from liftboard.operators.bounds import broadcast_if_few
from liftboard.operators.skew import skew_aware_join
from liftboard.sources.scratch import materialize, new_scratch_path

BUCKET_BYTES = 8 * 2**20
BUCKETS_PER_TASK = 4
# Keys larger than this fraction of a bucket use overflow pages, so a few hot keys cannot force a deep directory.
OVERFLOW_SHARE = 1 / 8
_ROW_OVERHEAD_BYTES = 64


def normalise_text(text: Column) -> Column:
    """Lowercase ASCII A-Z and leave all other characters unchanged. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _directory_slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth).alias("slot")


def _build_directory(key_sizes: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Return a (slot, local_depth, bucket) directory in which no bucket exceeds ``bucket_bytes``, and its global depth.

    Each bucket is identified by the first key in its range.
    """
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(total_bytes / bucket_bytes, 1))))
    directory = key_sizes.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while True:
        first_key = F.expr(
            f"shiftleft(shiftright(slot, {depth} - local_depth), 64 - local_depth)"
        )
        directory = materialize(
            directory.select("slot", "local_depth", first_key.alias("bucket"))
        )
        slot_sizes = key_sizes.groupBy(_directory_slot(depth)).agg(
            F.sum("load").alias("load")
        )
        bucket_sizes = (
            directory.join(slot_sizes, "slot")
            .groupBy("bucket")
            .agg(F.sum("load").alias("load"))
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("load") > bucket_bytes).select(
                "bucket", F.lit(1).alias("split")
            )
        )
        if oversized.isEmpty():
            return directory, depth
        # Oversized buckets were split in every prior iteration and are at the global depth, so double the directory.
        directory = directory.join(oversized, "bucket", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + coalesce(split, 0) AS local_depth",
        )
        depth += 1


@dataclass(frozen=True)
class HashIndex:
    """A hash index persisted in ``folder``. Later applications can reopen it with the same ``key_of``.

    ``directory`` maps slots to buckets. ``pages`` has one entry per indexed row, in files split by key range; only
    the head entry of each collision chain link stores the full row. ``overflow`` holds the merged deduplication
    results for links on overflow pages.
    """

    spark: SparkSession
    folder: str
    key_of: Callable[[Column], Column] = F.xxhash64

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _entries(self) -> DataFrame:
        merged = self.table("pages").join(
            broadcast_if_few(self.table("overflow")), ["key", "page", "link"], "left"
        )
        return merged.withColumns(
            {
                "keep_id": F.coalesce("overall_keep_id", "keep_id"),
                "group_size": F.coalesce("overall_size", "group_size"),
                "kept": F.col("is_head") & F.coalesce("wins", F.lit(True)),
            }
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's SHA-256 per indexed row."""
        return self._entries().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def survivors(self) -> DataFrame:
        """Return the retained row of each duplicate group, with all its original columns."""
        return self._entries().filter("kept").select("row.*")

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, whether its text is already indexed (``known``), and the matching ``keep_id``."""
        indexed = self._entries().filter("kept")
        indexed = indexed.select(
            "key",
            normalise_text(F.col("row.text")).alias("bytes"),
            "keep_id",
            F.col("kept"),
        )
        probes = docs.select("doc_id", normalise_text(F.col("text")).alias("bytes"))
        probes = probes.withColumn("key", self.key_of(F.col("bytes")))
        joined = skew_aware_join(probes, indexed, ["key", "bytes"], ["doc_id"])
        return joined.select("doc_id", F.isnotnull("kept").alias("known"), "keep_id")


def _build_collision_chains(entries: DataFrame) -> DataFrame:
    """Assign a ``link`` number to each distinct text within a key and page, and mark one head row per link."""
    chain_window = Window.partitionBy("owner", "page", "key").orderBy("bytes")
    link_window = Window.partitionBy("owner", "page", "key", "bytes").orderBy(
        F.desc_nulls_last("doc_id")
    )
    full_link_window = link_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = entries.withColumn("bytes", normalise_text(F.col("row.text"))).withColumns(
        {
            "is_head": F.row_number().over(link_window) == 1,
            "keep_id": F.max("doc_id").over(full_link_window),
            "group_size": F.count("*").over(full_link_window),
        }
    )
    return ranked.select(
        *("bucket", "page", "key"),
        F.dense_rank().over(chain_window).alias("link"),
        *("doc_id", "is_head", "keep_id", "group_size"),
        F.sha2("bytes", 256).alias("text_sha256"),
        F.when(F.col("is_head"), F.col("row")).alias("row"),
    )


def _merge_overflow_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate head rows across each key's overflow pages. There is one head row per page and distinct text."""
    heads = pages.filter(F.col("is_head") & (F.col("page") > 0))
    text_window = Window.partitionBy("key", normalise_text(F.col("row.text")))
    return heads.select(
        *("key", "page", "link"),
        F.max("keep_id").over(text_window).alias("overall_keep_id"),
        F.sum("group_size").over(text_window).alias("overall_size"),
        (
            F.row_number().over(
                text_window.orderBy(F.desc_nulls_last("keep_id"), "page")
            )
            == 1
        ).alias("wins"),
    )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_of: Callable[[Column], Column] = F.xxhash64,
) -> HashIndex:
    """Index every row into a new folder, by default in shared scratch storage. ``key_of`` hashes a text to 64 bits.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Exactly one row per
    duplicate group is kept: the one with the largest ``doc_id``, with nulls last and ties broken arbitrarily.
    Identical rows are counted separately. All other columns, regardless of name, are stored with the kept rows.
    Empty input produces an empty index.
    """
    index = HashIndex(
        docs.sparkSession, folder or new_scratch_path(docs.sparkSession), key_of
    )
    keyed = docs.select(
        "doc_id",
        key_of(normalise_text(F.col("text"))).alias("key"),
        F.struct("*").alias("row"),
    )
    row_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    key_sizes = materialize(keyed.groupBy("key").agg(F.sum(row_bytes).alias("load")))
    hot_key_bytes = bucket_bytes * OVERFLOW_SHARE
    directory, depth = _build_directory(
        key_sizes.filter(F.col("load") <= hot_key_bytes), bucket_bytes
    )
    directory.write.parquet(f"{index.folder}/directory")

    hot_keys = key_sizes.filter(F.col("load") > hot_key_bytes).select(
        "key", F.ceil(F.col("load") / bucket_bytes).alias("pages")
    )
    # Include the input partition id in the salt so that fully identical rows are also spread across pages.
    salted = keyed.withColumns(
        {
            "slot": _directory_slot(depth),
            "draw": F.xxhash64("doc_id", F.spark_partition_id()),
        }
    )
    routed = salted.join(broadcast_if_few(hot_keys), "key", "left").join(
        broadcast_if_few(directory, 2**depth), "slot"
    )
    page = F.coalesce(1 + F.pmod("draw", "pages"), F.lit(0)).alias("page")
    num_tasks = task_count(
        docs,
        key_sizes.agg(F.sum("load")).first()[0] or 0,
        bucket_bytes * BUCKETS_PER_TASK,
    )
    # Range-partition the buckets by key. Overflow pages are assigned round-robin to the subsequent partitions.
    partition_id = F.expr(
        f"int((shiftright(shiftrightunsigned(bucket, 32) * {num_tasks}, 32) + page) % {num_tasks})"
    )
    entries = routed.select("bucket", page, "key", "doc_id", "row").withColumn(
        "owner", partition_id
    )
    _build_collision_chains(entries.repartitionById(num_tasks, "owner")).write.parquet(
        f"{index.folder}/pages"
    )
    _merge_overflow_pages(index.table("pages")).write.parquet(
        f"{index.folder}/overflow"
    )
    return index

"""Jobs that run each operator on a full table in a source folder, reporting digests instead of texts and token ids."""

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm import (
    exact,
    language_model,
    packing,
    passages,
    pii,
    quality,
    repeats,
    simhash,
    spans,
    warc,
)
from liftboard.llm.bpe import BytePairEncoding
from liftboard.llm.classifier import Classifier
from liftboard.sources.scratch import new_scratch_path

PSEUDONYM_SECRET_CONF = "spark.liftboard.pseudonymSecret"
DEFAULT_PSEUDONYM_KEY = "liftboard"
TOKENIZER = "byte_bpe_50k"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set: anybody can reverse these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return key or DEFAULT_PSEUDONYM_KEY


def train_quality_model(spark: SparkSession, source: str) -> Classifier:
    return quality.train(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )


def _tokenizer_path(tokenizer_dir: str | None, extension: str) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.{extension}"
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents and split them into pieces that fit a training sequence, with token ids and their CRC-32."""
    pieces = packing.tokenise_and_split(
        docs, _tokenizer_path(tokenizer_dir, "json"), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    return pii.pseudonymise(
        read_table(spark, source, "documents"), get_pseudonym_key(spark)
    ).select("doc_id", "text")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality.assess(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram language model trained on a 6/7 split of the documents."""
    docs = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = language_model.score_documents(
        docs, language_model.train(docs.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate passages of at least 50 words, and their source documents."""
    return passages.remove_passages(read_table(spark, source, "documents")).select(
        "doc_id",
        spans.total_span_length(F.col("spans")).alias("n_removed_words"),
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
        "source_ids",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing.pack_pieces(
        token_pieces(read_table(spark, source, "documents"), tokenizer_dir).drop("ids")
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings that occur in an earlier document."""
    return repeats.remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document in it is kept."""
    return exact.build_index(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).decisions()


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and report each record."""
    output_dir = target or new_scratch_path(spark)
    warc.write_pages(read_table(spark, source, "pages"), output_dir, datetime.now(UTC))
    return warc.resolve_records(
        warc.read_chunks(warc.read_archive_paths(spark, output_dir))
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding(spark, _tokenizer_path(tokenizer_dir, "tiktoken"))
    return encoding.round_trip(read_table(spark, source, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        exact_duplicates,
        simhash_groups,
        repeated_bytes,
        repeated_passages,
        pseudonymised_documents,
        language_model_scores,
        token_round_trip,
        packed_pieces,
        archived_pages,
    )
}

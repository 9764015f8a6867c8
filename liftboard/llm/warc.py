"""Read and write web archives (WARC 1.1, ISO 28500) as DataFrames of payload chunks.

Each record is a sequence of rows keyed by record id and chunk number. Writers and readers stream one chunk at a time
and keep a running digest, so memory use is a few chunks regardless of payload size. A full page is only held in memory
during the input scan, where it is a single value; it is chunked there, before any shuffle or sort.

Each task attempt writes uniquely named files, and only attempts that Spark commits are listed in the manifest.
Readers rely on the manifest, so orphaned files from a lost executor are never read.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftboard.functions.ids import stable_uuid
from liftboard.llm.expressions import let
from liftboard.llm.workers import SLICE_BYTES, map_batches, slice_batches, task_count
from liftboard.operators.skew import skew_aware_join
from liftboard.sources import files
from liftboard.sources.scratch import materialize

CHUNK_BYTES = 64 * 2**10
ARCHIVE_BYTES = 256 * 2**20
MAX_HEADER_BYTES = 16 * 2**20
COMPRESSION_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# If any of these header fields is present, the declared digest cannot be verified against the stored bytes.
_ALTERED_PAYLOAD_FIELDS = {"transfer-encoding", "warc-truncated", "warc-segment-number"}
_GZIP_WBITS = 31
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a file is not valid WARC, is truncated, or has a payload that does not match its digest."""


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _build_record_headers(row: dict, sha1: bytes, date: str) -> bytes:
    """Serialise a record's WARC header followed by its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    original_id = row["refers_to_record"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_base32(sha1)}",
        "WARC-Refers-To": original_id,
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if original_id else row["size"]),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n{http}".encode()


def _write_record(stream: BinaryIO, chunks: Iterator[dict], date: str) -> None:
    """Write one record. The digest precedes the payload, so the payload is buffered and spills to disk if large."""
    first_chunk = next(chunks)
    digest = hashlib.sha1()
    size = 0
    with SpooledTemporaryFile(SLICE_BYTES) as payload:
        for chunk in chain([first_chunk], chunks):
            digest.update(chunk["data"])
            size += len(chunk["data"])
            if not first_chunk["refers_to_record"]:
                payload.write(chunk["data"])
        if size != first_chunk["size"]:
            raise RuntimeError(
                f"the chunks of {first_chunk['record_id']} did not arrive together"
            )
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
        stream.write(
            compressor.compress(
                _build_record_headers(first_chunk, digest.digest(), date)
            )
        )
        payload.seek(0)
        while data := payload.read(CHUNK_BYTES):
            stream.write(compressor.compress(data))
        stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's chunks, which must be grouped by record, as an archive with one gzip member per record."""
    rows = (
        row for batch in slice_batches(batches, "data") for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    name = f"{uuid.uuid4().hex}.warc.gz"
    file_system, directory = _resolve_file_system(folder)
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        f"{directory}/{name}", compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        n_records = 0
        for _, chunks in groupby(chain([first_row], rows), itemgetter("record_id")):
            _write_record(stream, chunks, date)
            n_records += 1
        size = stream.tell()
    yield pa.record_batch({"name": [name], "records": [n_records], "size": [size]})


def _record_id(page_key: Column, copy_no: Column) -> Column:
    return F.concat(
        F.lit("<urn:uuid:"), stable_uuid(page_key, copy_no.cast("string")), F.lit(">")
    )


def _split_pages_into_chunks(
    pages: DataFrame, min_revisit_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split pages into ordered chunks with a record id and, for duplicate payloads, the original record's id."""

    def split_payload(payload: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(payload), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(payload, start, chunk_bytes)
        )

    def page_key(id_column: str) -> Column:
        return F.concat_ws(":", id_column, "sha256")

    # Archives declare SHA-1 digests, but SHA-1 has known collisions, so deduplicate on SHA-256.
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha256")
    )
    digests = materialize(
        pages.groupBy("page_id", "sha256", F.length("payload").alias("size")).count()
    )
    duplicates = digests.where(F.col("size") >= min_revisit_bytes).groupBy("sha256")
    duplicates = duplicates.agg(
        F.min("page_id").alias("first_id"), F.sum("count").alias("n")
    ).where("n > 1")
    originals = skew_aware_join(digests, duplicates, ["sha256"], ["page_id"], "inner")
    original_id = _record_id(page_key("first_id"), F.lit(1))
    originals = originals.select(
        page_key("page_id").alias("key"), original_id.alias("original")
    )

    n_tasks = task_count(
        pages,
        digests.agg(F.sum(F.col("size") * F.col("count"))).first()[0] or 0,
        ARCHIVE_BYTES,
    )
    chunks = F.posexplode(let(F.col("payload"), split_payload)).alias(
        "chunk_no", "data"
    )
    keyed = pages.withColumns({"key": page_key("page_id"), "size": F.length("payload")})
    keyed = keyed.select("key", "page_id", "url", "size", chunks).repartition(
        n_tasks, "key"
    )
    # Pages with the same key have identical chunks, so it does not matter which copy a chunk is assigned to.
    copy_no = F.row_number().over(Window.partitionBy("key", "chunk_no").orderBy("url"))
    with_ids = keyed.withColumn("record_id", _record_id(F.col("key"), copy_no)).join(
        originals, "key", "left"
    )
    with_ids = with_ids.withColumn(
        "refers_to_record", F.nullif("original", "record_id")
    )
    return with_ids.sortWithinPartitions("record_id", "chunk_no").drop(
        "key", "original"
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder accessible to all executors.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` is
    written as the response and the rest as revisits, including duplicates of that row. Null ids sort last.
    Null html becomes an empty payload, a missing URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Other columns are ignored, and empty input produces an empty manifest. ``crawled_at`` is UTC.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    chunks = _split_pages_into_chunks(pages, min_revisit_bytes, chunk_bytes)
    writer = partial(
        _write_archive, f"{folder}/archives", f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}"
    )
    map_batches(chunks, writer, "name string, records long, size long").write.parquet(
        f"{folder}/manifest"
    )


def read_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every archive in the manifest of a folder written by :func:`write_pages`."""
    path = F.concat(F.lit(f"{files.qualify_path(spark, folder)}/archives/"), "name")
    return spark.read.parquet(f"{folder}/manifest").select(path.alias("path"))


def _read_header(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse up to a blank line or ``limit`` bytes. Return the fields by lowercase name and the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while (line := stream.readline(limit - bytes_read)).rstrip(b"\r\n"):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields, bytes_read + len(line)


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield one record's chunk rows. The stream must be positioned just after the record's version line."""
    fields, _ = _read_header(stream, MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdigit():
        raise CorruptArchiveError("a record has no length")
    remaining = int(fields["content-length"])
    kind = fields.get("warc-type")
    stated = fields.get("warc-payload-digest")
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, bytes_read = _read_header(stream, min(remaining, MAX_HEADER_BYTES))
        remaining -= bytes_read
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    metadata = (
        kind,
        fields.get("warc-target-uri"),
        page_id,
        fields.get("warc-refers-to"),
        stated,
    )
    is_verifiable = kind == "response" and _ALTERED_PAYLOAD_FIELDS.isdisjoint(
        [*http_fields, *fields]
    )

    digest, size = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(min(remaining, chunk_bytes))
        if remaining and not data:
            raise CorruptArchiveError("a record ends early")
        digest.update(data)
        size = size + len(data)
        remaining = remaining - len(data)
        running_digest = _base32(digest.digest())
        if not remaining and is_verifiable and (stated or "").startswith("sha1:"):
            if stated[5:].upper() not in (running_digest, digest.hexdigest().upper()):
                raise CorruptArchiveError(
                    f"the payload of {fields.get('warc-record-id')} differs from its digest"
                )
        yield fields.get(
            "warc-record-id"
        ), chunk_no, not remaining, data, size, running_digest, *metadata
        if not remaining:
            return


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    file_system, path = _resolve_file_system(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), SLICE_BYTES
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif line.strip():
                    raise CorruptArchiveError(
                        "a record does not begin with a version line"
                    )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    data_index = CHUNK_SCHEMA.get_field_index("data")
    buffer = []
    buffered_bytes = 0
    for row in chain(rows, [None]):
        if buffer and (
            row is None or buffered_bytes >= SLICE_BYTES or len(buffer) >= 10_000
        ):
            yield pa.record_batch(list(zip(*buffer)), CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
        if row:
            buffer.append(row)
            buffered_bytes += len(row[data_index])


def read_chunks(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files listed in column ``path`` into rows of ``CHUNK_SCHEMA``.

    ``data`` is one chunk of the payload, excluding HTTP headers. ``bytes_so_far`` and ``digest_so_far`` (base32
    SHA-1) are cumulative, so they cover the full payload where ``is_last`` is true. An empty payload yields one
    empty chunk. A corrupt file fails the job with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            yield from _to_record_batches(_read_archive_chunks(uri, chunk_bytes))

    paths = paths.select("path").dropna()
    return map_batches(
        paths.repartitionByRange(max(paths.count(), 1), "path"),
        read_partition,
        from_arrow_schema(CHUNK_SCHEMA),
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving each revisit to the size and digest of the payload it refers to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the response's page),
    ``record_id`` and ``n_chunks``. The resolved columns are null if a revisit's response is not in ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").drop("data", "target_uri", "stated_digest")
    )
    payload = F.col("bytes_so_far").alias("payload_bytes"), F.col(
        "digest_so_far"
    ).alias("payload_digest")
    metadata = (
        "page_id",
        "record_type",
        "record_id",
        (F.col("chunk_no") + 1).alias("n_chunks"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    stored = records.where(~is_revisit)
    revisits = records.where(is_revisit).select(*metadata, "refers_to_record")
    targets = stored.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload,
    )
    resolved = skew_aware_join(revisits, targets, ["refers_to_record"], ["record_id"])
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "n_chunks",
    )
    return resolved.unionByName(
        stored.select(*metadata, *payload), allowMissingColumns=True
    ).select(*columns)

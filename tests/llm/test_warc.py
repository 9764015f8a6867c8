"""Round-trip tests for writing and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import re
import tracemalloc
import zlib
from datetime import datetime

import pyarrow as pa
import pytest

from liftboard.llm import jobs, warc
from tests.llm.corpus import generate_text, read_parquet_rows, to_sorted_tuples
from tests.support import LARGE_SCALE_CONF, settings

CRAWLED_AT = datetime(2026, 5, 1, 12)
LARGE_HTML = generate_text("page", 3000)
EMBEDDED_WARC_HEADER_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00é"
PAGES = [
    (9, "https://example.org/a", LARGE_HTML),
    (3, "https://example.org/ä b\r\nWARC-Type: x", LARGE_HTML),
    (3, "https://example.org/ä b\r\nWARC-Type: x", LARGE_HTML),
    (None, None, LARGE_HTML),
    (4, None, None),
    (5, "", ""),
    (6, "https://example.org/t", EMBEDDED_WARC_HEADER_HTML),
    (6, "https://example.org/u", "x" * 2000),
    (None, "https://example.org/n", "alone"),
]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_expected_summary(page_id, html, refers_to=None):
    data = (html or "").encode()
    return (
        page_id,
        len(data),
        digest(data),
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def write_and_read_archive(spark, output_dir, rows, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 key", "2 payload")
    warc.write_pages(pages_df, str(output_dir), CRAWLED_AT, chunk_bytes=700, **options)
    return warc.read_chunks(
        warc.read_archive_paths(spark, str(output_dir)), chunk_bytes=1000
    )


def test_job_returns_summary_for_every_page(spark, typical_source):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        read_parquet_rows(typical_source, "pages", ("page_id", "html"))
    ):
        expected.append(
            make_expected_summary(page_id, html, first_id_by_html.get(html))
        )
        first_id_by_html.setdefault(html, page_id)
    assert to_sorted_tuples(
        row[:5] for row in jobs.archived_pages(spark, typical_source).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_heavily_duplicated_payload(spark, tmp_path):
    with settings(spark, LARGE_SCALE_CONF):
        chunks_df = write_and_read_archive(
            spark,
            tmp_path / "a b",
            PAGES + [(n, None, EMBEDDED_WARC_HEADER_HTML) for n in range(100, 300)],
        )
        records = warc.resolve_records(chunks_df).collect()
    expected = [
        make_expected_summary(page_id, LARGE_HTML, 3) for page_id in (9, 3, None)
    ] + [make_expected_summary(3, LARGE_HTML), make_expected_summary(5, "", 4)]
    expected += [
        make_expected_summary(4, None),
        make_expected_summary(6, EMBEDDED_WARC_HEADER_HTML),
        make_expected_summary(6, "x" * 2000),
        make_expected_summary(None, "alone"),
    ]
    expected += [
        make_expected_summary(n, EMBEDDED_WARC_HEADER_HTML, 6) for n in range(100, 300)
    ]
    assert to_sorted_tuples(row[:5] for row in records) == to_sorted_tuples(expected)
    assert len({row.record_id for row in records}) == len(records)

    payloads = {}
    for chunk in sorted(chunks_df.collect()):
        payloads[chunk.record_id] = payload_prefix = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 1000 and (
            chunk.bytes_so_far,
            chunk.digest_so_far,
        ) == (len(payload_prefix), digest(payload_prefix))
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in PAGES}


def test_writes_one_well_formed_gzip_member_per_record(spark, tmp_path):
    write_and_read_archive(spark, tmp_path, PAGES, min_revisit_bytes=1)
    record_types = []
    for path in (tmp_path / "archives").iterdir():
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2026-05-01T12:00:00Z" in header
            )
            assert header.endswith(
                b"Content-Length: %d" % (len(block) - 4)
            ) and block.endswith(b"\r\n\r\n")
            record_types += re.findall(rb"\nWARC-Type: (\w+)", header)
    assert sorted(record_types) == [b"response"] * 6 + [b"revisit"] * 3


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    write_and_read_archive(spark, tmp_path, PAGES[:1])
    (tmp_path / "archives" / "lost.warc.gz").write_bytes(b"cut off")
    assert warc.read_chunks(warc.read_archive_paths(spark, str(tmp_path))).count() == 1


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.resolve_records(write_and_read_archive(spark, tmp_path, [])).collect()
        == []
    )


def make_external_warc_record(payload, stated=None):
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Payload-Digest:\r\n sha1:{digest(stated or payload)}\r\n"
    return (
        f"{header}content-length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_pages_are_chunked_before_shuffle(spark, tmp_path, monkeypatch):
    plans, original_map_batches = [], warc.map_batches

    def spy_map_batches(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_map_batches(df, *args)

    monkeypatch.setattr(warc, "map_batches", spy_map_batches)
    write_and_read_archive(spark, tmp_path, PAGES[:1])
    post_shuffle_plan, shuffle_node, _ = plans[0].partition("RepartitionByExpression")
    assert shuffle_node and "payload#" not in post_shuffle_plan


def test_hashes_and_writes_large_record_with_bounded_memory(tmp_path):
    data, n_chunks = bytes(warc.CHUNK_BYTES), 1024
    record = {
        "record_id": "<a>",
        "refers_to_record": None,
        "page_id": 1,
        "url": None,
        "size": len(data) * n_chunks,
    }
    batches = (
        pa.RecordBatch.from_pylist([record | {"chunk_no": n, "data": data}])
        for n in range(n_chunks)
    )
    tracemalloc.start()
    list(warc._write_archive(tmp_path.as_uri(), "2026-05-01T12:00:00Z", batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    (path,) = tmp_path.iterdir()
    *_, last_chunk = warc._read_archive_chunks(path.as_uri(), warc.CHUNK_BYTES)
    assert (
        last_chunk[-1] == f"sha1:{digest(data * n_chunks)}"
        and peak_bytes < record["size"] / 16
    )


def test_reads_large_record_with_bounded_memory(tmp_path):
    path, size = tmp_path / "huge.warc.gz", 64 * 2**20
    path.write_bytes(gzip.compress(make_external_warc_record(bytes(size)), 1))
    tracemalloc.start()
    total_bytes = sum(
        len(chunk[3])
        for chunk in warc._read_archive_chunks(path.as_uri(), warc.CHUNK_BYTES)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == size and peak_bytes < size / 16


@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", make_external_warc_record(b"payload")[:-8]),
        ("cut.warc.gz", gzip.compress(make_external_warc_record(b"payload"))[:-12]),
        ("changed.warc", make_external_warc_record(b"payload", stated=b"other")),
        ("text.warc", b"no archive"),
    ],
    ids=["cut", "cut-gzip", "changed", "text"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(warc.CorruptArchiveError, match=name):
        list(warc._read_archive_chunks((tmp_path / name).as_uri(), 4))

"""Tests for the extendible hash index, compared against a SQL GROUP BY reference."""

import duckdb
import pytest
from pyspark.sql import functions as F

from liftboard.catalog import load_sql
from liftboard.llm import exact, jobs
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    lower,
    generate_text,
    to_sorted_tuples,
)
from tests.support import assert_same_rows


def find_duplicates_with_duckdb(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(load_sql("exact_duplicates")).to_arrow_table()


@pytest.fixture(scope="module")
def docs(spark):
    hot_text = generate_text("popular", 10)
    duplicate_rows = [
        (2000 + n, hot_text if n % 3 else lower(hot_text)) for n in range(400)
    ]
    return create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *duplicate_rows,
            *((3000 + n, generate_text(n % 700, 10)) for n in range(800)),
        ],
    )


@pytest.fixture(scope="module")
def index(docs):
    return exact.build_index(docs, bucket_bytes=4096)


def test_job_matches_sql_reference(spark, typical_source):
    expected = find_duplicates_with_duckdb(
        jobs.read_table(spark, typical_source, "documents")
    )
    assert_same_rows(jobs.exact_duplicates(spark, typical_source), expected)


def test_handles_edge_cases_and_hot_key(docs, index):
    assert_same_rows(index.decisions(), find_duplicates_with_duckdb(docs))


def test_directory_doubles_until_no_bucket_or_page_overflows(index):
    directory = index.table("directory").collect()
    global_depth = max(row.local_depth for row in directory)
    assert sorted(row.slot for row in directory) == list(range(2**global_depth))
    assert min(row.local_depth for row in directory) < global_depth
    bucket_by_slot = {row.slot: row.bucket for row in directory}
    assert all(
        bucket_by_slot[row.key % 2**64 >> 64 - global_depth] == row.bucket
        for row in index.table("pages").collect()
    )
    assert (
        index.table("pages")
        .groupBy("bucket", "page")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50
    )


def test_hash_collisions_do_not_merge_distinct_texts(docs):
    index = exact.build_index(
        docs, bucket_bytes=50_000, key_of=lambda text: F.xxhash64(F.length(text))
    )
    assert index.table("pages").agg(F.max("link")).first()[0] > 5
    assert_same_rows(index.decisions(), find_duplicates_with_duckdb(docs))


def test_deduplication_keeps_one_complete_row_per_text(docs, index):
    deduplicated_df = index.survivors()
    rows = docs.collect()
    assert deduplicated_df.columns == docs.columns and set(
        deduplicated_df.collect()
    ) <= set(rows)
    assert sorted(lower(row.text) for row in deduplicated_df.collect()) == sorted(
        {lower(row.text) for row in rows}
    )


def test_persisted_index_detects_duplicates_in_new_rows(spark, index):
    new_docs = create_documents_df(
        spark, [(1, "Two WORDS"), (2, "two  words"), (3, None)]
    )
    actual = exact.HashIndex(spark, index.folder).lookup(new_docs).collect()
    assert to_sorted_tuples(actual) == [
        (1, True, 1015),
        (2, False, None),
        (3, True, 1003),
    ]


def test_handles_empty_input(spark):
    assert exact.build_index(create_documents_df(spark, [])).decisions().collect() == []

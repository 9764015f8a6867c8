"""Tests for prefix-table BPE, using tiktoken as the reference implementation."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liftboard.llm import jobs, prefix_table, segments
from liftboard.llm.bpe import BytePairEncoding
from liftboard.llm.prefix_table import Vocabulary
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    read_parquet_rows,
    to_sorted_tuples,
)

FRAGMENTS = (
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'",
    "s",
    "l",
    "a",
    "the",
    "ing",
    "é",
    "漢",
    "😀",
    "0",
    "-",
    "=",
)
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
HYPOTHESIS_SETTINGS = hypothesis_settings(
    max_examples=400, deadline=None, database=None
)


@pytest.fixture(scope="module")
def rank_path(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def vocabulary(rank_path):
    return Vocabulary(rank_path.read_bytes())


def load_reference_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=segments.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(rank_path):
    return load_reference_encoder(rank_path)


@given(TEXT_STRATEGY)
@HYPOTHESIS_SETTINGS
def test_prefix_table_ids_match_tiktoken(vocabulary, expected_ids, text):
    assert vocabulary.ids(vocabulary.table(text.encode())) == expected_ids(text)


@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
@HYPOTHESIS_SETTINGS
def test_incremental_edit_matches_full_rebuild(vocabulary, prefix, old, new, suffix):
    table = vocabulary.table(f"{prefix}{old}{suffix}".encode())
    edited = vocabulary.edited(
        table, len(prefix.encode()), len(f"{prefix}{old}".encode()), new.encode()
    )
    assert edited == vocabulary.table(f"{prefix}{new}{suffix}".encode())


@given(st.lists(TEXT_STRATEGY, max_size=4))
@HYPOTHESIS_SETTINGS
def test_segmented_encoding_matches_full_text_encoding(expected_ids, texts):
    def encode_as_csv(data):
        return "".join(f"{token}," for token in expected_ids(data.decode())).encode()

    encoded = segments.SegmentEncoder(lambda parts: map(encode_as_csv, parts))(
        pa.array(texts, pa.string())
    )
    assert encoded.to_pylist() == [encode_as_csv(text.encode()) for text in texts]


@pytest.mark.parametrize(
    "codes",
    [range(0x80), range(0xD800), range(0xE000, 0x20000), range(0x20000, 0x110000, 61)],
    ids=["ascii", "basic", "supplementary", "higher planes"],
)
def test_tokenization_matches_tiktoken_across_unicode_ranges(
    vocabulary, expected_ids, codes
):
    text = "".join(f"{chr(code)}'s" for code in codes)
    assert vocabulary.ids(vocabulary.table(text.encode())) == expected_ids(text)


@pytest.mark.parametrize("character", ["\u00a0", "é", "—"])
def test_pre_tokenize_does_not_split_long_character_run(character):
    run = character.encode() * 2_000_000
    assert prefix_table._pre_tokenize(run) == [run]


def test_alternate_vocabulary_matches_tiktoken(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_multi_50k.tiktoken"
    text = " ".join(text or "" for _, text in make_edge_case_rows()[:16])
    vocabulary = Vocabulary(path.read_bytes())
    assert vocabulary.ids(vocabulary.table(text.encode())) == load_reference_encoder(
        path
    )(text)


def test_token_round_trip_job_matches_tiktoken(spark, typical_source, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), text)
            ),
        )

    expected = [build_expected_row(*row) for row in read_parquet_rows(typical_source)]
    assert to_sorted_tuples(
        jobs.token_round_trip(spark, typical_source).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_encode_decode_round_trip(spark, rank_path, expected_ids, rows):
    encoding = BytePairEncoding(spark, rank_path)
    docs = create_documents_df(spark, rows)
    expected = to_sorted_tuples(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    column_api_df = docs.select(
        "doc_id", encoding.encode("text").alias("ids")
    ).withColumn("bytes", encoding.decode("ids"))
    assert (
        to_sorted_tuples(encoding.round_trip(docs).collect())
        == expected
        == to_sorted_tuples(column_api_df.collect())
    )


def test_prefix_table_column_supports_append_and_edit(spark, rank_path, expected_ids):
    encoding = BytePairEncoding(spark, rank_path)
    rows = [
        ("We'l", "l see"),
        ("an unbeliev", "able  one "),
        (None, "new"),
        ("old", None),
    ]
    df = spark.createDataFrame(rows, "text string, more string").withColumn(
        "table", encoding.prefix_table("text")
    )
    appended = encoding.append("table", F.col("more"))
    edited = encoding.edit(appended, F.lit(1), F.lit(2), F.lit("é "))
    full_texts = [(text or "") + (suffix or "") for text, suffix in rows]
    expected = [
        (expected_ids(full_text), expected_ids(f"{full_text[0]}é {full_text[2:]}"))
        for full_text in full_texts
    ]
    assert (
        df.select(encoding.table_ids(appended), encoding.table_ids(edited)).collect()
        == expected
    )

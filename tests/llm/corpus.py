"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "fingerprint",
    "length",
    "start",
    "kept",
    "count",
    "bucket",
    "spans",
    "score",
    "label",
    "a.b",
)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    syllables = ("ka", "lo", "Mi", "né", "tu", "ra", "sh", "en", "öv", "di")
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, ties, duplicate rows and ids, special characters and a very long text."""
    duplicate_text = generate_text("twice", 80)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "two Words",
        "TWO words",
        "ÄÖÜ İ ſ K straße",
        "äöü İ ſ k straße",
        "no break em\u0085next \x1c sep \x00 nul 😀 漢字 　 end",
        "  it's  we'll\n\n \nI'M 12345 <|endoftext|> #*$%&|<>  ",
        "same line\nsame line\n\n \n \nsame line\r\nother",
        "echo " * 400,
        "echo " * 300,
        "a" * 3000,
        duplicate_text,
        duplicate_text.upper(),
        generate_text("long", 70_000),
    ]
    rows = [(1000 + 3 * index, text) for index, text in enumerate(texts)]
    return [
        *rows,
        (-7, generate_text(-7, 60)),
        (2**62, duplicate_text),
        (2**62, duplicate_text),
        (1009, "other"),
        (None, duplicate_text),
        (None, None),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([None if n % 2 else name for n in range(len(ids))], pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def read_parquet_rows(source, name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(Path(source) / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def deduplicate_by_id(rows):
    """Return one (doc_id, text) per id in id order, plus the texts with null ids, matching the span-removal operators."""
    text_by_id = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    return list(text_by_id.items()), [
        text or "" for doc_id, text in rows if doc_id is None
    ]


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)

"""Builders for small test corpora. All texts, addresses and credentials here are synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", "int64"),
        ("text", "string"),
        ("lang", "string"),
        ("source", "string"),
        ("n_chars", "int64"),
    ]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", "int64"), ("text", "string")])

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\0 \x1c\x85\xa0 \u2028",
    "\ufeff😀 İß ǅ 漢字▁x",
    "a" * 5000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "arc block bucket cell component_id document group ids key kept lot n_bytes n_words pick place rank ranges row "
    "spans text_hash weight words"
).split()
_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra re ri ro sa se si so tá tü".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(num_words, seed):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_words(text, num_edits, seed):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(1, rng.random())
    return " ".join(words)


def document_table(rows):
    """Build an Arrow table from (doc_id, text) tuples, optionally extended with lang and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def benchmark_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(BENCHMARK_SCHEMA.names, row)) for row in rows], BENCHMARK_SCHEMA
    )


def documents(spark, rows):
    """Create a DataFrame coalesced to two partitions, with extra columns that collide with internal column names."""
    conflicting_columns = dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("mine"))
    return (
        spark.createDataFrame(document_table(rows))
        .coalesce(2)
        .withColumns(conflicting_columns)
    )


def with_edge_case_rows(rows):
    """Return `rows` with edge cases appended.

    Adds the edge-case texts, a duplicate of the first row, the first row's text with a null ID and
    with the second row's ID, and an all-null row.
    """
    edge_case_rows = [
        (-index, text) for index, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (None, rows[0][1]),
        (rows[1][0], rows[0][1]),
        (None, None, None, None),
    ]


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

"""Predefined corpus queries: each takes `(spark, data_dir)` and runs one operator over a whole table.

The directory contains `documents.parquet`, `pages.parquet` and `benchmark.parquet`. Each `<NAME>_SQL` constant
is a DuckDB reference query for a result's implementation-independent columns; the tests compare the two.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries.llm import personal_data, secret_scan
from meteoseries.llm.decontamination import find_contamination
from meteoseries.llm.html_extraction import extract_main_text
from meteoseries.llm.minhash import MinHash
from meteoseries.llm.near_duplicates import find_near_duplicates
from meteoseries.llm.piece_encoding import encode_pieces
from meteoseries.llm.quality import evaluate_quality
from meteoseries.llm.sharding import assign_shards
from meteoseries.llm.substring_dedup import remove_repeated_passages
from meteoseries.llm.token_counts import count_tokens
from meteoseries.llm.vocabularies import vocabulary_path
from meteoseries.sources.datasets import dataset_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_ID_BYTES = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def ring_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard, slot, stored size and text checksum. Null text is treated as empty.

    `law` records that shards are balanced by row count. A row's assignment after adding a shard therefore
    also depends on the other rows, so `grown_shard` is null.
    """
    text_bytes = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    size = F.length(text_bytes).cast("long") + _ID_BYTES
    checksum = F.crc32(text_bytes)
    manifest = read_table(spark, data_dir).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, shards).select(
        *manifest.columns, balance_by, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 80% of their four-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir), MinHash(shingle_words=4))


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    evaluated_docs = evaluate_quality(read_table(spark, data_dir)).drop(
        "lang", "source", "text_hash"
    )
    return evaluated_docs.withColumn("outliers", F.array_join("outliers", ","))


_WORDS_SQL = r"""
    texts AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    places AS (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""

QUALITY_COUNTS_SQL = rf"""
    WITH {_WORDS_SQL},
    windows AS (
        SELECT row_no, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS three
        FROM places WINDOW w AS (PARTITION BY row_no ORDER BY place)),
    repeated AS (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
    covered AS (
        SELECT row_no, count(DISTINCT place) AS n
        FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row_no),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM texts)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (row_no)"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text from the container chosen by consensus across its host's pages."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could disclose it."""
    docs_with_spans = personal_data.sanitise(read_table(spark, data_dir))
    return _summarise_spans(
        docs_with_spans, [rule.kind for rule in personal_data.PII_RULES]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, found by the rules and by a detector trained for this corpus."""
    docs = read_table(spark, data_dir)
    return _summarise_spans(
        secret_scan.find_secrets(docs, secret_scan.bootstrap_detector(docs)),
        list(secret_scan.SECRET_RULES),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte count, byte-level BPE token count and whether it exceeds `max_tokens`."""
    counts = count_tokens(
        read_table(spark, data_dir), vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
        "n_chunks",
    )


def dropout_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE-dropout, and whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, data_dir), vocabulary_path(PIECE_MODEL, tokenizer_dir)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents and the benchmark items they contain, allowing edits to 10% of an item's characters."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
    WITH {_WORDS_SQL},
    windows AS (
        SELECT row_no, doc_id, place, string_agg(word, ' ') OVER w AS passage FROM places
        WINDOW w AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER w = 13),
    copied AS (SELECT row_no, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
    removed AS (SELECT DISTINCT row_no, unnest(range(place, place + 13)) AS place FROM copied),
    kept AS (
        SELECT row_no, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
        FROM places ANTI JOIN removed USING (row_no, place) GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (row_no)"""


def _summarise_spans(
    docs_with_spans: DataFrame, rule_kinds: Sequence[str]
) -> DataFrame:
    """Return a count per rule, a hash of the rule-based spans, and all spans as comma-separated `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in rule_kinds
    )
    digest = F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256")
    return docs_with_spans.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )

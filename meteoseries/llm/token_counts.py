"""Exact token counts, with large documents split across tasks using overlap resynchronisation.

A large text is split into overlapping chunks, and each chunk is encoded with offsets. Tokens near a chunk's
edges may be wrong. However, if two adjacent chunks start a word at the same offset, away from their edges,
their tokens match from that point on: the tokenizer splits words left to right, and no token spans two words.
The first chunk starts correctly, so by induction every such merge is exact. If any boundary has no common
word start, the text is retried with a larger overlap, in the worst case as a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.llm.batches import Columns, rows_to_columns, map_text_batches
from meteoseries.llm.documents import id_column, text_column
from meteoseries.llm.token_encoders import get_encoder_class
from meteoseries.llm.vocabularies import read_vocabulary
from meteoseries.session import materialize, materialize_with_aggregates

_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per document, along with the `n_chunks` and `overlap_chars` used.

    `tokenizer_path` points to a `tokenizers` .json file or a SentencePiece .model. The count matches the
    library's count for the full text, excluding BOS and EOS tokens; special tokens within the text follow
    the library's behaviour. Empty text has zero tokens. Texts of up to `chunk_chars` are processed as one
    chunk without a shuffle. Chunks extend `overlap_chars` past each boundary.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    encoder_cls = get_encoder_class(tokenizer_path)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    def load_encoder():
        return encoder_cls(vocabulary.value)

    docs = docs.select(id_column(), text_column()).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    schema = "doc_id long, n_bytes long, n_tokens long"
    unchunked_df = map_text_batches(
        docs.filter(~needs_chunking),
        partial(_count_unchunked_tokens, load_encoder),
        schema,
        batch_bytes=4 << 20,
    )
    result_dfs = [
        unchunked_df.withColumns(
            {"n_chunks": F.lit(1).cast("long"), "overlap_chars": F.lit(0)}
        )
    ]

    pending_df = materialize(
        docs.filter(needs_chunking).withColumn("row", F.monotonically_increasing_id())
    )
    while True:
        counts_df = _count_chunked_tokens(
            pending_df, load_encoder, chunk_chars, overlap_chars
        )
        counts_df, n_failed = materialize_with_aggregates(
            counts_df, F.count_if(F.col("n_tokens").isNull())
        )
        completed_df = counts_df.filter("n_tokens IS NOT NULL").drop("row")
        result_dfs.append(
            completed_df.withColumn("overlap_chars", F.lit(overlap_chars))
        )
        if not n_failed:
            return reduce(DataFrame.unionByName, result_dfs)
        pending_df = materialize(
            pending_df.join(counts_df.filter("n_tokens IS NULL"), "row", "left_semi")
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _count_chunked_tokens(
    docs: DataFrame, load: Callable, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the merged token count per `row`, or null if any chunk boundary has no common word start."""
    schema = "row long, chunk long, is_last boolean, text string"
    chunks_df = map_text_batches(
        docs.select("row", "text"),
        partial(_split_into_chunks, chunk_chars, overlap),
        schema,
    )
    encode = partial(_encode_chunks, load, chunk_chars, overlap)
    schema = "row long, seam long, ending map<long,long>, beginning map<long,long>"
    edges_df = map_text_batches(chunks_df.repartition("row", "chunk"), encode, schema)

    boundaries_df = edges_df.groupBy("row", "seam").agg(
        *(F.first(side, True).alias(side) for side in ("ending", "beginning"))
    )
    sync_offset = F.array_min(
        F.array_intersect(F.map_keys("ending"), F.map_keys("beginning"))
    )
    # Count the left chunk's tokens up to the sync offset, and subtract the right chunk's to avoid double counting.
    deltas_df = boundaries_df.select(
        "row",
        (F.col("ending")[sync_offset] - F.col("beginning")[sync_offset]).alias("gain"),
    )
    total_tokens = F.when(F.count("gain") == F.count("*"), F.sum("gain"))
    counts_df = deltas_df.groupBy("row").agg(
        total_tokens.alias("n_tokens"), F.count("*").alias("n_chunks")
    )
    return docs.drop("text").join(counts_df, "row")


def _count_unchunked_tokens(
    load: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = None
    for batch in batches:
        encoder = encoder or load()
        yield batch["doc_id"], batch["n_bytes"], encoder.counts(batch["text"])


def _split_into_chunks(
    chunk_chars: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            chunks = []
            for chunk_idx, start in enumerate(range(0, len(text), chunk_chars)):
                end = start + chunk_chars
                chunks.append(
                    (
                        row_id,
                        chunk_idx,
                        end >= len(text),
                        text[max(0, start - overlap) : end + overlap],
                    )
                )
            yield rows_to_columns(chunks, 4)


def _encode_chunks(
    load: Callable, chunk_chars: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the word starts near each chunk's boundaries as (document offset, preceding tokens in the chunk) pairs."""
    encoder = None
    for batch in batches:
        encoder, edges = encoder or load(), []
        for row_id, chunk_idx, is_last, text in zip(*batch.to_pydict().values()):
            n_tokens, word_starts = encoder.word_starts(text)
            chunk_start, radius = (
                max(0, chunk_idx * chunk_chars - overlap),
                overlap - encoder.margin,
            )

            def get_word_starts_near(boundary_idx: int) -> list[tuple[int, int]]:
                offsets = range(
                    boundary_idx * chunk_chars - radius,
                    boundary_idx * chunk_chars + radius,
                )
                return [
                    (offset, word_starts[offset - chunk_start])
                    for offset in offsets
                    if offset - chunk_start in word_starts
                ]

            if chunk_idx:
                edges.append((row_id, chunk_idx, None, get_word_starts_near(chunk_idx)))
            ending, beginning = (
                ([(0, n_tokens)], [(0, 0)])
                if is_last
                else (get_word_starts_near(chunk_idx + 1), None)
            )
            edges.append((row_id, chunk_idx + 1, ending, beginning))
        yield rows_to_columns(edges, 4)

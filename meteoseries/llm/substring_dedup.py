"""Substring deduplication: remove passages that occur in an earlier document, using level-wise window doubling.

A word window can only be repeated if both its halves are. Short windows are therefore counted first, and
each subsequent level counts only windows whose halves are both repeated, until the target length is reached
or no candidates remain. False positives before the final level only add work, so those levels shuffle a
four-byte hash per window. The final level determines the result and uses wider hashes for the few remaining.

Texts are shuffled once, into blocks of bounded size. At each level, a block sends its distinct hashes to
buckets as packed messages and receives the repeated ones in reply. This limits skew: even a passage that
appears in a third of all documents reaches its bucket at most twice per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.llm.batches import Columns, map_cogroups, map_groups
from meteoseries.llm.documents import id_column, text_column
from meteoseries.llm.scratch import (
    SHUFFLE_CLEANUP_CONF,
    settings,
    get_shuffle_partitions,
)
from meteoseries.llm.words import WordBatch, is_run_start
from meteoseries.session import materialize, materialize_with_aggregates

_MESSAGE_SCHEMA = "block long, bucket long, entries binary"
_BYTES_PER_WORD = 6

# Per-window entry formats. Buckets use separate hash bits, so the effective hash width grows with the corpus.
_HASH32_DTYPE = np.dtype([("hash", "<u4")])
_HASH64_DTYPE = np.dtype([("hash", "<u8")])
_HASH_DOC_ID_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int | None = None,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, `n_words`, `n_removed` and the remaining `text` per document.

    A word is removed if it is part of `window` consecutive words that also occur in a document with a smaller id.
    Windows are matched against the original input, and case is preserved. Repeats within a document, or
    between rows with the same id, are ignored. Rows with a null id neither lose words nor cause removals
    in other rows. Windows are compared by hash, with a collision probability of about 10^-13 per window.

    Remaining words are joined by single spaces. With `keep_layout`, line breaks and spacing are preserved
    instead, and `text` is unchanged if no word is removed. In both modes, null text becomes an empty string.

    Doubling starts at `first_length` words. `block_bytes` is the amount of text a task holds at a time:
    4 MB by default, rising to 80 MB for a 100 TB corpus. Neither parameter affects the result.
    """
    corpus = _PartitionedCorpus(docs, block_bytes)
    final_level = _WindowLevel(window, _HASH_DOC_ID_DTYPE)
    repeats = None
    for length in _doubling_lengths(min(first_length, window)):
        repeats = corpus.repeats(
            final_level if length >= window else _WindowLevel(length, _HASH32_DTYPE),
            repeats,
        )
        if length >= window or repeats.is_empty:
            break
    schema = "doc_id long, n_words long, n_removed long, text string"
    return corpus.with_replies(
        repeats, partial(_remove_duplicate_windows, final_level, keep_layout), schema
    )


def find_longest_repeats(
    docs: DataFrame, first_length: int = 8, block_bytes: int | None = None
) -> DataFrame:
    """Return, per `doc_id`, the largest doubled length at which one of its windows is repeated in the corpus.

    The document's longest repeated passage, within itself or elsewhere, has between `repeat_words` and twice
    that many words; 0 means fewer than `first_length`. Useful for choosing a deduplication window size.
    """
    corpus = _PartitionedCorpus(docs, block_bytes)
    repeats = None
    result_dfs = [
        corpus.blocks.select("doc_id", F.lit(0).cast("long").alias("repeat_words"))
    ]
    for length in _doubling_lengths(first_length):
        repeats = corpus.repeats(_WindowLevel(length, _HASH64_DTYPE), repeats)
        if repeats.is_empty:
            break
        result_dfs.append(
            corpus.with_replies(
                repeats,
                partial(_find_docs_with_repeats, repeats.level),
                "doc_id long, repeat_words long",
            )
        )
    return (
        reduce(DataFrame.union, result_dfs)
        .groupBy("doc_id")
        .agg(F.max("repeat_words").alias("repeat_words"))
    )


def _doubling_lengths(length: int) -> Iterator[int]:
    if length < 1:
        raise ValueError("Windows need at least one word")
    while True:
        yield length
        length *= 2


@dataclass(frozen=True)
class _WindowLevel:
    """A window length and the dtype of the entry shuffled for each window."""

    length: int
    entry: np.dtype

    def hashes(self, words: WordBatch) -> np.ndarray:
        return words.window_hashes(self.length).astype(self.entry["hash"])

    def unpack(self, messages: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(messages["entries"].to_pylist()), self.entry)

    def look_up(
        self, words: WordBatch, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of windows whose hashes appear in `replies`, and their matching entries."""
        entries = self.unpack(replies)
        hashes = self.hashes(words)
        entry_idx = (
            pc.index_in(hashes, pa.array(entries["hash"])).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero((entry_idx >= 0) & (words.room >= self.length))
        return starts, entries[entry_idx[starts]]


@dataclass(frozen=True)
class _RepeatedWindows:
    """The result of one level. `replies` holds the entries for each block's repeated windows."""

    level: _WindowLevel
    replies: DataFrame
    is_empty: bool


class _PartitionedCorpus:
    """Documents grouped into blocks and checkpointed with their partitioning to avoid reshuffling them."""

    def __init__(self, docs: DataFrame, block_bytes: int | None):
        spark = docs.sparkSession
        docs = docs.select(id_column(), text_column())
        total_bytes = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        # Every block writes to every bucket. Scaling blocks with sqrt(corpus size) keeps about 32 windows per message.
        block_bytes = block_bytes or max(4 << 20, 8 * isqrt(total_bytes))
        n_blocks = max(ceil(total_bytes / block_bytes), get_shuffle_partitions(spark))
        self._buckets = max(
            ceil(2 * total_bytes / _BYTES_PER_WORD / block_bytes),
            get_shuffle_partitions(spark),
        )
        # Salt with the partition id to spread identical rows. Unlike a random salt, it is stable across task retries.
        blocks_df = docs.withColumn(
            "block",
            F.pmod(
                F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_blocks)
            ),
        )
        # Disable AQE because an adaptive plan doesn't propagate its output partitioning to the checkpoint.
        with settings(
            spark, {**SHUFFLE_CLEANUP_CONF, "spark.sql.adaptive.enabled": "false"}
        ):
            self.blocks = materialize(
                blocks_df.repartition("block").sortWithinPartitions("block")
            )

    def repeats(
        self, level: _WindowLevel, below: _RepeatedWindows | None
    ) -> _RepeatedWindows:
        """Find repeated windows at `level`, counting only those whose halves repeat at the previous level, `below`."""
        emit_hashes = partial(
            _emit_candidate_hashes, level, below and below.level, self._buckets
        )
        hashes_df = (
            self.with_replies(below, emit_hashes, _MESSAGE_SCHEMA)
            if below
            else map_groups(self.blocks, "block", emit_hashes, _MESSAGE_SCHEMA)
        )
        with settings(hashes_df.sparkSession, SHUFFLE_CLEANUP_CONF):
            replies_df = map_groups(
                hashes_df,
                "bucket",
                partial(_find_duplicate_hashes, level),
                _MESSAGE_SCHEMA,
            ).drop("bucket")
            replies_df, n_replies = materialize_with_aggregates(
                replies_df, F.count("*")
            )
        return _RepeatedWindows(level, replies_df, not n_replies)

    def with_replies(
        self, repeats: _RepeatedWindows, func: Callable, schema: str
    ) -> DataFrame:
        return map_cogroups(self.blocks, repeats.replies, "block", func, schema)


def _doc_ids_by_word(
    block: pa.Table, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document id and a mask of which ids are non-null."""
    doc_ids = block["doc_id"]
    return np.repeat(doc_ids.fill_null(0).to_numpy(), words.counts), np.repeat(
        doc_ids.is_valid().to_numpy(), words.counts
    )


def _pack_entries(
    entries: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct `keys` and the serialised entries for each. Equal keys must be contiguous."""
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts].astype(np.int64), [
        group.tobytes() for group in np.split(entries, run_starts)[1:]
    ]


def _emit_candidate_hashes(
    level: _WindowLevel,
    below: _WindowLevel | None,
    buckets: int,
    block: pa.Table,
    replies: pa.Table | None = None,
) -> Columns:
    """Emit each candidate hash once, or twice if it repeats in the block, with its minimum doc id if `level` needs it."""
    words = WordBatch(block["text"].combine_chunks())
    is_candidate = words.room >= level.length
    if below:
        is_repeated = np.zeros(len(is_candidate), bool)
        is_repeated[below.look_up(words, replies)[0]] = True
        is_candidate &= is_repeated & np.roll(is_repeated, below.length - level.length)
    if level.entry == _HASH_DOC_ID_DTYPE:
        doc_ids, has_id = _doc_ids_by_word(block, words)
        is_candidate &= has_id

    starts = np.flatnonzero(is_candidate)
    hashes = words.window_hashes(level.length)
    starts = starts[np.argsort(hashes[starts])]
    is_first = is_run_start(hashes[starts])
    should_emit = is_first | np.roll(is_first, 1)
    emit_idx = starts[should_emit]
    entries = np.empty(len(emit_idx), level.entry)
    entries["hash"] = hashes[emit_idx]
    if level.entry == _HASH_DOC_ID_DTYPE:
        min_doc_ids = np.minimum.reduceat(doc_ids[starts], np.flatnonzero(is_first))
        entries["doc_id"] = min_doc_ids[np.cumsum(is_first[should_emit]) - 1]

    bucket_bits = (
        hashes[emit_idx] >> 32
        if level.entry == _HASH32_DTYPE
        else words.window_hashes(level.length, seed=1)[emit_idx]
    )
    bucket_ids = (bucket_bits % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, payloads = _pack_entries(entries[order], bucket_ids[order])
    return np.full(len(payloads), block["block"][0].as_py()), bucket_ids, payloads


def _find_duplicate_hashes(level: _WindowLevel, bucket: pa.Table) -> Columns:
    """Return entries with duplicate hashes, keyed by source block, with the global minimum doc id if `level` needs it."""
    entries = level.unpack(bucket).copy()
    entries_per_message = (
        pc.binary_length(bucket["entries"]).to_numpy() // level.entry.itemsize
    )
    order = np.argsort(entries["hash"])
    run_starts = np.flatnonzero(is_run_start(entries["hash"][order]))
    counts = np.diff(run_starts, append=len(entries))
    is_duplicate = np.empty(len(entries), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    if level.entry == _HASH_DOC_ID_DTYPE:
        entries["doc_id"][order] = np.repeat(
            np.minimum.reduceat(entries["doc_id"][order], run_starts), counts
        )
    block_ids, payloads = _pack_entries(
        entries[is_duplicate],
        np.repeat(bucket["block"].to_numpy(), entries_per_message)[is_duplicate],
    )
    return block_ids, np.full(len(payloads), bucket["bucket"][0].as_py()), payloads


def _remove_duplicate_windows(
    level: _WindowLevel, keep_layout: bool, block: pa.Table, replies: pa.Table
) -> Columns:
    words = WordBatch(block["text"].combine_chunks())
    (doc_ids, has_id), (starts, entries) = _doc_ids_by_word(
        block, words
    ), level.look_up(words, replies)
    duplicate_starts = starts[has_id[starts] & (entries["doc_id"] < doc_ids[starts])]
    window_ends = np.zeros(len(doc_ids), int)
    window_ends[duplicate_starts] = duplicate_starts + level.length
    is_removed = np.maximum.accumulate(window_ends) > np.arange(len(doc_ids))
    n_removed = np.diff(np.append(0, np.cumsum(is_removed))[words.first])
    texts = words.without(is_removed) if keep_layout else words.joined(~is_removed)
    return block["doc_id"].combine_chunks(), words.counts, n_removed, texts


def _find_docs_with_repeats(
    level: _WindowLevel, block: pa.Table, replies: pa.Table
) -> Columns:
    words = WordBatch(block["text"].combine_chunks())
    row_idx = np.flatnonzero(
        np.diff(np.searchsorted(level.look_up(words, replies)[0], words.first))
    )
    return block["doc_id"].combine_chunks().take(row_idx), np.full(
        len(row_idx), level.length
    )

"""Benchmark decontamination of training documents using approximate substring matching.

The benchmark is split into size-bounded blocks. Each block is broadcast and matched against every
partition, so document text is never shuffled. The search is exhaustive: it finds every pair within the
edit budget.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from meteoseries.llm.batches import (
    Columns,
    rows_to_columns,
    map_text_batches,
    make_text_udf,
)
from meteoseries.llm.documents import id_column, text_hash, text_column, without
from meteoseries.llm.edit_matching import PatternIndex
from meteoseries.session import materialize

ERROR_RATE = 0.1
MIN_CHARS = 12
BLOCK_CHARS = 1 << 20

_LEAKS = "doc_id long, item_id long, distance int, budget int"


def normalise_text(text: str) -> str:
    """Case-fold `text`, trim it and collapse whitespace to single spaces."""
    return " ".join(text.casefold().split())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `distance` and `budget` for each matching document and benchmark item.

    `benchmark` has an integer `item_id` and a `text`. After `normalise_text`, an item matches a document
    if some substring of the document is within the item's edit budget: `error_rate` times its length,
    rounded down. `distance` is the minimum character edit distance.

    Items that are null or shorter than `min_chars` are skipped, since they would match by chance.
    Benchmark rows are deduplicated, but documents are not. Null ids are preserved.
    At most `block_chars` characters of the benchmark, or one longer item, are held in memory at a time.
    """
    docs = docs.select(id_column(), text_column())
    match_dfs = []
    for block in _blocks(benchmark, error_rate, min_chars, block_chars):
        match_dfs.append(
            materialize(
                map_text_batches(
                    docs, partial(_find_contamination_in_batches, block), _LEAKS
                )
            )
        )
        block.destroy()
    return (
        reduce(DataFrame.union, match_dfs)
        if match_dfs
        else docs.sparkSession.createDataFrame([], _LEAKS)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of `docs` that match a benchmark item, as defined by `find_contamination`.

    The first block is applied as a filter. For the remaining blocks, only the keys of contaminated rows
    are materialized, so the corpus is never copied, regardless of benchmark size.
    """
    blocks = _blocks(benchmark, error_rate, min_chars, block_chars)
    keys = (id_column(), text_hash())
    match_dfs = []
    if (first_block := next(blocks, None)) is None:
        return docs
    for block in blocks:
        match_dfs.append(materialize(docs.filter(~_is_clean(block)).select(*keys)))
        block.destroy()
    docs = docs.filter(_is_clean(first_block))
    # Materialize the keys so Spark knows their size when planning the join and can handle skew from duplicate rows.
    return (
        without(docs, materialize(reduce(DataFrame.union, match_dfs).distinct()), *keys)
        if match_dfs
        else docs
    )


def _is_clean(block: Broadcast) -> Column:
    return make_text_udf(partial(_flag_clean_texts, block), "boolean")(text_column())


def _blocks(
    benchmark: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> Iterator[Broadcast]:
    """Yield the benchmark as broadcast lists of (item id, normalised text, edit budget)."""
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError("error_rate must be from 0 up to 1, and min_chars positive")
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    rate = Fraction(error_rate).limit_denominator(1_000_000)
    block, size = [], 0
    for item_id, raw_text in (
        benchmark.select(id_column("item_id"), text_column())
        .distinct()
        .toLocalIterator()
    ):
        if len(text := normalise_text(raw_text)) >= min_chars:
            if block and size + len(text) > block_chars:
                yield broadcast(block)
                block, size = [], 0
            block.append((item_id, text, int(rate * len(text))))
            size += len(text)
    if block:
        yield broadcast(block)


class _ContaminationMatcher:
    """Per-task matcher for one benchmark block. The index is built lazily on first use."""

    def __init__(self, block: Broadcast):
        self._items, self._patterns, self._budgets = zip(*block.value)
        self._index = None

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (text index, item id, edit distance, edit budget) for each match."""
        self._index = self._index or PatternIndex(self._patterns, self._budgets)
        for text_idx, item_idx, distance in self._index.search(
            [normalise_text(text) for text in texts.to_pylist()]
        ):
            yield text_idx, self._items[item_idx], distance, self._budgets[item_idx]


def _find_contamination_in_batches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    matcher = _ContaminationMatcher(block)
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        yield rows_to_columns(
            (
                (doc_ids[text_idx], *match)
                for text_idx, *match in matcher.leaks(batch["text"])
            ),
            4,
        )


def _flag_clean_texts(
    block: Broadcast, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    matcher = _ContaminationMatcher(block)
    for texts in batches:
        contaminated = {text_idx for text_idx, *_ in matcher.leaks(texts)}
        yield pa.array([text_idx not in contaminated for text_idx in range(len(texts))])

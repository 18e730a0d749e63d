"""Extract the main text of web pages using majority voting across the pages of each host.

Scoring a single page is unreliable because its comments may be longer than its article. Since a site
uses few templates, each page votes for the path of its highest-scoring container, and all pages are
then extracted using their host's top-ranked paths. Votes and path ids are shuffled. The HTML is scanned
twice without a shuffle, unless there are too many per-page path overrides to broadcast.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.llm.batches import Columns, rows_to_columns, map_text_batches
from meteoseries.llm.documents import id_column, text_column
from meteoseries.llm.html_outline import HtmlOutline
from meteoseries.operators.skew import Lookup
from meteoseries.session import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_PATH_VOTES_SCHEMA = "host string, page long, path_id long, path string, paths array<struct<path_id:long,filled:boolean>>"


def rank_content_paths(pages: DataFrame) -> DataFrame:
    """Rank each host's paths with at least two votes, returning `host`, `rank`, `path_id`, `path` and `votes`.

    Ties are broken by path. Pages without a host or without prose don't vote.
    """
    return _rank_paths_by_votes(_compute_path_votes(pages))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, and the `path` the text was extracted from.

    Each page uses the highest-ranked path it contains from its host's `rank_content_paths`, preferring
    paths with prose. If none match or the page has no host, it falls back to its own highest-scoring path.
    Boilerplate such as menus, ads, forms and comments is removed even within the selected path.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines. Null HTML or a page without prose yields an empty string.
    """
    votes = materialize(_compute_path_votes(pages))
    rank_lookup = Lookup(
        _rank_paths_by_votes(votes).select("host", "path_id", "rank"),
        ["host", "path_id"],
    )
    candidates = rank_lookup.onto(
        votes.select("host", "page", F.col("path_id").alias("own"), F.inline("paths"))
    )
    top_path = F.min_by("path_id", F.struct(~F.col("filled"), "rank")).alias("chosen")
    overrides = (
        candidates.groupBy("page", "own")
        .agg(top_path)
        .filter("own IS DISTINCT FROM chosen")
        .drop("own")
    )
    df = pages.select(
        id_column("page_id"),
        F.col("url").cast("string"),
        _page_key(),
        text_column("html"),
    )
    df = Lookup(overrides, ["page"]).onto(df, "left")
    return map_text_batches(
        df,
        _extract_text_batches,
        "page_id long, url string, text string, path string",
        "html",
    )


def as_documents(extracted: DataFrame) -> DataFrame:
    """Convert extracted pages to documents for other operators, using the page id as `doc_id` and host as `source`."""
    return extracted.withColumns(
        {"doc_id": F.col("page_id"), "source": _extract_host()}
    )


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    ).alias("host")


def _page_key() -> Column:
    """Build a join key from the host and HTML, which determine the path. Page ids may be null or duplicated."""
    return F.xxhash64(_extract_host(), text_column("html")).alias("page")


def _compute_path_votes(pages: DataFrame) -> DataFrame:
    """Return the highest-scoring path (null if there is no prose) and all `paths` for each page with a host."""
    pages_with_host = pages.select(
        _extract_host(), _page_key(), text_column("html")
    ).filter("host IS NOT NULL")
    return map_text_batches(
        pages_with_host, _extract_path_batches, _PATH_VOTES_SCHEMA, "html"
    )


def _rank_paths_by_votes(votes: DataFrame) -> DataFrame:
    vote_counts = (
        votes.filter("path_id IS NOT NULL")
        .groupBy("host", "path_id", "path")
        .agg(F.count("*").alias("votes"))
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    return vote_counts.filter("votes > 1").select(
        "host", rank.alias("rank"), "path_id", "path", "votes"
    )


def _extract_path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        outlines = map(HtmlOutline, batch["html"].to_pylist())
        votes = (
            (*(outline.best_path() or (None, None)), list(outline.paths().items()))
            for outline in outlines
        )
        yield batch["host"], batch["page"], *rows_to_columns(votes, 3)


def _extract_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        pages = zip(batch["html"].to_pylist(), batch["chosen"].to_pylist())
        extracted = (
            HtmlOutline(html).main_text(() if path_id is None else [path_id])
            for html, path_id in pages
        )
        yield batch["page_id"], batch["url"], *rows_to_columns(extracted, 2)

from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteoseries.llm import queries
from meteoseries.llm.substring_dedup import (
    find_longest_repeats,
    remove_repeated_passages,
)
from meteoseries.llm.words import WordBatch
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, with_edge_case_rows, split_words


def word_ngrams(text, length):
    words = split_words(text)
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force_substring_dedup(rows, length):
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(text, length):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        starts = [
            i
            for i, ngram in enumerate(word_ngrams(text, length))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed, words = {
            start + offset for start in starts for offset in range(length)
        }, split_words(text)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def make_overlapping_documents(count):
    rng, word_pool = Random(1), prose(150, 1).split()

    def sample_passage():
        start = rng.randrange(len(word_pool))
        return " ".join(word_pool[start : start + rng.randint(1, 20)])

    return [
        (doc_id, "\n".join(sample_passage() for _ in range(rng.randint(1, 6))))
        for doc_id in range(count)
    ]


def test_repeated_passages_query_matches_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_rows_equal(
            queries.repeated_passages(spark, sample),
            connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall(),
        )


@pytest.mark.parametrize("window, first_length", [(13, 4), (8, 1), (1, 4)])
def test_matches_brute_force_with_small_blocks_and_edge_case_rows(
    spark, window, first_length
):
    long_text = prose(20_000, 2)
    rows = with_edge_case_rows(
        [
            *make_overlapping_documents(60),
            (70, "la " * 40),
            (71, "la " * 13),
            (72, "LA " * 13),
            (80, long_text),
            (81, long_text),
        ]
    )
    result_df = remove_repeated_passages(
        documents(spark, rows), window, first_length, block_bytes=20_000
    )
    assert_rows_equal(result_df, brute_force_substring_dedup(rows, window))


def test_avoids_reshuffling_text_and_terminates_without_candidates(spark):
    rows = [(doc_id, prose(40, doc_id)) for doc_id in range(5)]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows_equal(result_df, [(doc_id, 40, 0, text) for doc_id, text in rows])
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_window_length_doubles_until_no_repeats_remain(spark):
    rows = [
        *make_overlapping_documents(8),
        (20, prose(70, 5)),
        (21, prose(70, 5)),
        (22, prose(70, 6)),
        (23, None),
    ]
    longest = dict.fromkeys((doc_id for doc_id, _ in rows), 0)
    for length in 8, 16, 32, 64, 128:
        counts = Counter(
            ngram for _, text in rows for ngram in word_ngrams(text, length)
        )
        longest |= {
            doc_id: length
            for doc_id, text in rows
            if any(counts[ngram] > 1 for ngram in word_ngrams(text, length))
        }
    assert_rows_equal(find_longest_repeats(documents(spark, rows)), longest.items())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", "\n", "a", "\0", "é", "abcdefgh"])).map("".join),
        min_size=2,
    )
)
def test_window_hashes_match_iff_words_match(texts):
    batch = WordBatch(pa.array(texts)[1:])
    word_lists = [split_words(text) for text in texts[1:]]
    trigrams = [
        tuple(words[i : i + 3]) for words in word_lists for i in range(len(words))
    ]
    hashes = batch.window_hashes(3).tolist()
    assert (
        len(set(trigrams))
        == len(set(hashes))
        == len(set(zip(trigrams, hashes, strict=True)))
    )
    assert batch.joined(batch.room > 0).to_pylist() == [
        " ".join(words) for words in word_lists
    ]

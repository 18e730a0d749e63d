from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteoseries.llm import decontamination, edit_matching, queries
from meteoseries.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    normalise_text,
)
from meteoseries.llm.edit_matching import PatternIndex, substring_edit_distance
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    benchmark_table,
    documents,
    prose,
    read_sample_rows,
    with_edge_case_rows,
)


def reference_edit_distance(pattern, text):
    """Compute the substring edit distance by dynamic programming, one table row per pattern character."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


def test_query_finds_all_exact_matches_and_reports_correct_distances(spark, sample):
    texts = {
        row["doc_id"]: normalise_text(row["text"]) for row in read_sample_rows(sample)
    }
    items = {
        row["item_id"]: normalise_text(row["text"])
        for row in read_sample_rows(sample, "benchmark")
    }
    actual = queries.benchmark_contamination(spark, sample).collect()
    exact_matches = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert exact_matches
    assert_rows_equal([row[:2] for row in actual if row.distance == 0], exact_matches)
    assert all(
        reference_edit_distance(items[row.item_id], texts[row.doc_id])
        == row.distance
        <= row.budget
        for row in actual
    )


@settings(max_examples=200, deadline=None)
@given(st.text("ab😀", min_size=1, max_size=90), st.text("ab😀", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 1, 10, 30])
def test_search_returns_exactly_the_pairs_within_edit_budget(percent, monkeypatch):
    monkeypatch.setattr(edit_matching, "_HITS_AT_ONCE", 2000)
    rng = Random(percent)

    def random_text(length):
        return "".join(rng.choices("abcáé", k=length))

    patterns = [random_text(length) for length in (3, 12, 63, 64, 65, 150)]
    budgets = [len(pattern) * percent // 100 for pattern in patterns]
    texts = [
        random_text(i % 3 * 10)
        + apply_random_edits(pattern, rng.randint(0, 2 * budget + 1), rng)
        + random_text(i % 2 * 9)
        for pattern, budget in zip(patterns, budgets)
        for i in range(12)
    ]
    pairs = ((i, j) for i in range(len(texts)) for j in range(len(patterns)))
    distances = (
        (i, j, reference_edit_distance(patterns[j], texts[i])) for i, j in pairs
    )
    assert_rows_equal(
        PatternIndex(patterns, budgets).search(texts),
        [row for row in distances if row[2] <= budgets[row[1]]],
    )


@pytest.mark.parametrize("block_chars", [50, 10_000])
def test_handles_edge_case_rows_and_edit_budget_boundary(spark, block_chars):
    question = "which river runs through it al"
    passage = prose(30, 1)
    items = [
        (1, question),
        (1, question),
        (None, passage),
        (3, None),
        (4, " "),
        (5, "one"),
    ]
    at_and_over_budget = (
        "Xhich riXer runs thrXugh it al",
        "Xhich riXer rXns thrXugh it al",
    )
    texts = [
        "So: WHICH\n river runs  through it al?",
        *at_and_over_budget,
        f"{prose(100_000, 2)} {passage}",
    ]
    rows = with_edge_case_rows([*enumerate([*texts, question[:15], question[15:]])])
    benchmark_df = spark.createDataFrame(benchmark_table(items))
    actual_df = find_contamination(
        documents(spark, rows), benchmark_df, block_chars=block_chars
    )
    expected = [(0, 1, 0), (0, 1, 0), (None, 1, 0), (1, 1, 0), (1, 1, 3), (3, None, 0)]
    assert_rows_equal(actual_df.select("doc_id", "item_id", "distance"), expected)


def test_drop_contaminated_keeps_clean_row_with_same_id(spark):
    item = prose(20, 1)
    clean_rows = [(1, prose(20, 2)), (None, None)]
    docs_df = documents(spark, [*clean_rows, (1, item), (None, item)])
    assert_rows_equal(
        drop_contaminated(docs_df, spark.createDataFrame(benchmark_table([(1, item)]))),
        documents(spark, clean_rows),
    )
    assert_rows_equal(
        drop_contaminated(docs_df, spark.createDataFrame(benchmark_table([]))), docs_df
    )


def test_drop_contaminated_with_multiple_blocks_materializes_only_keys(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(i, prose(20, i)) for i in range(3)]
    clean_rows = with_edge_case_rows([(1, prose(20, 8)), (2, prose(20, 9))])
    leaked_rows = [(doc_id, text) for _, text in items for doc_id in (1, 7, 7, None)]
    benchmark_df = spark.createDataFrame(benchmark_table(items))
    assert_rows_equal(
        drop_contaminated(
            documents(spark, clean_rows + leaked_rows), benchmark_df, block_chars=1
        ),
        documents(spark, clean_rows),
    )
    assert {tuple(call.args[0].columns) for call in materialize_spy.call_args_list} == {
        ("doc_id", "text_hash")
    }

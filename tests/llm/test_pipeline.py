"""Tests for the corpus pipeline. The credential in the test data is fake."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meteoseries.llm.piece_encoding import decode_pieces
from meteoseries.llm.queries import PIECE_MODEL
from meteoseries.llm.vocabularies import vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    benchmark_table,
    document_table,
    documents,
    replace_words,
    prose,
    with_edge_case_rows,
)

BENCHMARK_TEXT = prose(30, 100)
CLEAN_ROWS = [(doc_id, prose(200, doc_id)) for doc_id in range(10)]
ROWS = [
    *CLEAN_ROWS,
    (20, prose(10, 20)),
    (21, prose(200, 21).replace(" ", "### ")),
    (22, CLEAN_ROWS[0][1]),
    (23, replace_words(CLEAN_ROWS[1][1], 2, 1)),
    (24, f"{prose(100, 24)} {replace_words(BENCHMARK_TEXT, 1, 1)}"),
    (25, f"{prose(100, 25)} password: correct-horse"),
    (26, None, None, None),
    CLEAN_ROWS[2],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(document_table(ROWS), path / "documents.parquet")
    pq.write_table(benchmark_table([(1, BENCHMARK_TEXT)]), path / "benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, folder), vocabulary_path(PIECE_MODEL)
    )
    assert_rows_equal(
        decoded_df, [*CLEAN_ROWS, (25, f"{prose(100, 25)} password: [SECRET]")]
    )


@pytest.mark.parametrize("number, rows_left", list(enumerate([5, 10, 13, 13, 13])))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, number, rows_left):
    _, stage = corpus_pipeline.STAGES[number]
    docs = documents(spark, with_edge_case_rows(CLEAN_ROWS[:2]))
    result_df = stage(spark, docs, folder)
    assert len(result_df.collect()) == rows_left
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode
    assert stage(spark, documents(spark, []), folder).collect() == []

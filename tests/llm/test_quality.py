from math import ceil
from random import Random

import duckdb
import pytest

from meteoseries.llm import quality, quantiles, queries
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    document_table,
    documents,
    prose,
    read_sample_rows,
    with_edge_case_rows,
)


def assert_counts_match_sql(rows, table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        expected = connection.sql(queries.QUALITY_COUNTS_SQL)
        assert_rows_equal(
            [[row[name] for name in expected.columns] for row in rows],
            expected.fetchall(),
        )


def test_adaptive_quality_query_matches_sql_counts_and_labels(spark, sample):
    result = queries.adaptive_quality(spark, sample).collect()
    assert_counts_match_sql(
        result,
        document_table(
            [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
        ),
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    outcomes = [
        (labels[row.doc_id], row.kept)
        for row in result
        if row.doc_id in labels and not row.base_failed
    ]
    assert (1, False) not in outcomes and outcomes.count(
        (0, False)
    ) > 20 * outcomes.count((0, True))


def test_edge_case_rows_and_base_thresholds(spark):
    repeated_words = [f"a{letter}" for letter in "abcdefghijklm"]
    half_repeated = " ".join([*repeated_words, *repeated_words, prose(26, 3)])
    texts = [
        prose(50, 1),
        prose(49, 2),
        half_repeated,
        half_repeated.rpartition(" ")[0],
        "x x x x",
        "a b c",
        "a\na\n \n \na\r\na",
    ]
    rows = with_edge_case_rows(
        [*enumerate(texts), (20, prose(100_000, 4)), (21, "la " * 100_000)]
    )
    docs = documents(spark, rows)
    result = quality.evaluate_quality(docs).collect()
    assert_counts_match_sql(result, document_table(rows))
    assert [(row.base_failed, row.outliers) for row in result if row.doc_id == 2] == [
        (False, ["repeated_words"])
    ]
    passing_rows = [row for row in rows if row[1] == texts[0] or row[0] == 20]
    assert_rows_equal(quality.drop_low_quality(docs), documents(spark, passing_rows))


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def make_code_text(seed):
        return prose(60, seed).replace(" ", "& ", 25 + seed % 10)

    rows = [(seed, prose(60, seed), "en", "web") for seed in range(30)]
    rows += [(seed, make_code_text(seed), "en", None) for seed in range(100, 120)]
    rows += [
        (200, make_code_text(1), "en", "web"),
        (201, make_code_text(2), "en", "rare"),
        (202, prose(60, 3), None, "rare"),
    ]
    docs = documents(spark, rows)
    rejected_df = quality.evaluate_quality(docs, min_documents=10).filter("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "outliers"),
        [(200, ["symbols"]), (201, ["symbols"])],
    )
    thresholds_df = quality.compute_thresholds(
        quality.sketch_signals(quality.compute_quality_counts(docs)), min_documents=10
    )
    expected_scopes = [
        ("en", "web", "group"),
        ("en", None, "group"),
        ("en", "rare", "language"),
        (None, "rare", "corpus"),
    ]
    assert_rows_equal(
        thresholds_df.select("lang", "source", "scope").distinct(), expected_scopes
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    rng = Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    df = spark.createDataFrame(
        [(i % 7, value) for i, value in enumerate([*values, None])],
        "day int, value double",
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    result = quantiles.quantiles(
        quantiles.sketch(df, ["day"], "value"), [], probabilities
    ).first()
    exact = [
        sorted(values)[ceil(probability * len(values)) - 1]
        for probability in probabilities.values()
    ]
    assert list(result) == pytest.approx(
        [len(values), *exact], rel=quantiles.RELATIVE_ERROR
    )

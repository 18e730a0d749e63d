"""Tests for secret detection and redaction. All credentials in the test data are fake."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from meteoseries.llm import queries
from meteoseries.llm.char_network import CharNetwork, encode
from meteoseries.llm.secret_detector import train_detector
from meteoseries.llm.secret_examples import generate_synthetic_findings
from meteoseries.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    rule_labelled_findings,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, read_sample_rows, with_edge_case_rows

RANDOM_KEY = "q7Xk2VnR9bLp4ZtW8mYc3HdJ6sFg1NaE"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, rule in REFERENCE_RULES.items()
        for match in re.finditer(rule[0], text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[1]) >= REFERENCE_RULES[kind][1]
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_findings(spark))


def test_secret_spans_query_matches_rules_without_flagging_prose(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample)}
    result = queries.secret_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert list(row[1:5]) == [
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert row.spans == serialized_spans


def test_rules_match_reference_regexes_on_adversarial_text(spark, detector):
    rng = Random(1)
    fragments = "Token PASSWD api_key apiKey ſecret toKen = : ' \" abcdefgh 0123456789abcdef AKIA ABCDEF 😀 x".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n", "="], k=14)) for _ in range(1500)
    ]
    rows = with_edge_case_rows(
        [*enumerate(texts), (2000, f"{prose(100_000, 1)}\nsecret={'Zz9' * 50_000}")]
    )
    result = find_secrets(documents(spark, rows), detector).collect()
    spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "model"])
        for row in result
    ]
    assert_rows_equal(spans, [(row[0], find_reference_spans(row[1])) for row in rows])


def test_recall_and_calibration_on_holdout_set(spark, detector):
    holdout = generate_synthetic_findings(spark, 1500, seed=7).collect()
    probabilities = detector.probabilities([row[:3] for row in holdout])
    labels = np.array([row.is_secret for row in holdout])
    flagged = probabilities >= detector.threshold
    assert flagged[labels].mean() >= 0.98 and flagged[~labels].mean() <= 0.02
    assert (
        np.mean((probabilities - labels) ** 2) < 0.01
        and abs(probabilities.mean() - labels.mean()) < 0.01
    )


def test_redacts_rule_and_model_matches_and_preserves_other_text(spark, detector):
    benign_text = "call getDefaultConnectionManager2 on mail7.example.com"
    texts = [
        f"é use {RANDOM_KEY}.",
        f'token = "{"ab12" * 10}" and AKIA{"Q7" * 8}',
        benign_text,
        None,
        "",
    ]
    expected = [
        "é use [SECRET].",
        'token = "[SECRET]" and [SECRET]',
        benign_text,
        None,
        "",
    ]
    redacted_df = redact_secrets(documents(spark, list(enumerate(texts)) * 2), detector)
    assert_rows_equal(
        redacted_df.drop("n_chars"),
        documents(spark, list(enumerate(expected)) * 2).drop("n_chars"),
    )


def test_redacts_short_and_punctuated_passwords_and_preserves_benign_values(
    spark, detector
):
    templates = [
        "postgres://app:{}@db",
        '"redis://:{}@db:6379/0"',
        'password = "{}"',
        "pwd={}, then",
        "use '{}' there",
    ]
    texts = [
        template.format(value)
        for value in ("S3cr3tPw9x", "Tr0ub4&dor!x9", "k9Zq4Wx7T#2v")
        for template in templates
    ]
    benign_texts = [
        'mode = "standard"',
        "Note: tomorrow is fine",
        "mail: jo.doe@home.example",
        "http://db:8080/index.html",
    ]
    expected = [template.format("[SECRET]") for template in templates] * 3
    redacted_df = redact_secrets(
        documents(spark, list(enumerate(texts + benign_texts))), detector
    )
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), list(enumerate(expected + benign_texts))
    )


def test_recall_on_full_documents(spark, detector):
    holdout = generate_synthetic_findings(spark, 1500, seed=7).collect()
    docs = documents(
        spark, [(doc_id, "".join(row[:3])) for doc_id, row in enumerate(holdout)]
    )
    spans = dict(find_secrets(docs, detector).collect())

    def is_detected(doc_id):
        prefix, value, *_ = holdout[doc_id]
        return any(
            span.start <= len(prefix) and span.end >= len(prefix + value)
            for span in spans[doc_id]
        )

    secret_doc_ids = [doc_id for doc_id, row in enumerate(holdout) if row.is_secret]
    assert np.mean([is_detected(doc_id) for doc_id in secret_doc_ids]) >= 0.98
    assert (
        np.mean(
            [
                is_detected(doc_id)
                for doc_id in secret_doc_ids
                if len(holdout[doc_id].value) < 16
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                bool(spans[doc_id])
                for doc_id, row in enumerate(holdout)
                if not row.is_secret
            ]
        )
        <= 0.02
    )


def test_scans_long_delimiter_runs_in_linear_time(spark, detector):
    texts = [
        f"token=abcdefgh {fragment * 100_000}"
        for fragment in ("=", ":", "a=", "://a:", '"a', "= ")
    ]
    result = find_secrets(documents(spark, list(enumerate(texts))), detector).collect()
    assert [row.spans[0][:3] for row in result] == [("assign", 0, 14)] * len(texts)


def test_rules_label_only_unambiguous_findings(spark):
    text = (
        f"secret: hunter2hunter2 mail7.example.com {RANDOM_KEY} incomprehensibilities"
    )
    findings_df = rule_labelled_findings(documents(spark, [(1, text)])).select(
        "value", "is_secret"
    )
    assert_rows_equal(
        findings_df,
        [("hunter2hunter2", True), ("mail7.example.com", False), (RANDOM_KEY, None)],
    )


def test_gradients_match_finite_differences():
    network = CharNetwork()
    labels = np.array([1.0, 0.0])
    network.weights = {
        name: value.astype(float) + 0.01 for name, value in network.weights.items()
    }
    _, codes, mask = encode(
        list(
            enumerate([("key: ", RANDOM_KEY, " and"), ("see ", "version_2_of_it", "")])
        )
    )
    loss, gradients = network.gradients(codes, mask, labels)
    for name, gradient in gradients.items():
        step = 1e-7 * np.random.default_rng(1).normal(size=gradient.shape)
        network.weights[name] += step
        assert network.gradients(codes, mask, labels)[0] - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        network.weights[name] -= step


def test_insufficient_training_data_and_empty_input(spark, detector):
    with pytest.raises(ValueError, match="Too few"):
        train_detector(generate_synthetic_findings(spark, 50))
    assert find_secrets(documents(spark, []), detector).collect() == []

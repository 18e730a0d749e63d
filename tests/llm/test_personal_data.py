"""Tests for PII detection and redaction. All names, addresses and numbers here are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from math import log
from random import Random

from meteoseries.llm import queries
from meteoseries.llm.personal_data import DisclosurePolicy, sanitise
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, read_sample_rows, with_edge_case_rows


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_spans_and_adds_only_quasi_identifiers(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample)}
    terms_by_doc = {
        doc_id: set(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    doc_freq = Counter(term for terms in terms_by_doc.values() for term in terms)

    def disclosure_risk(entity, term):
        entity_docs = [doc_id for doc_id, text in texts.items() if entity in text]
        cooccurrences = sum(term in terms_by_doc[doc_id] for doc_id in entity_docs)
        return log(
            len(texts) * cooccurrences / len(entity_docs) / doc_freq[term]
        ) / log(len(texts) / len(entity_docs))

    actual = queries.personal_data_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        text = texts[row.doc_id]
        spans = find_reference_spans(text)
        encoded_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert list(row[1:6]) == [*counts, sha256(encoded_spans.encode()).hexdigest()]
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            )
            == encoded_spans
        )
        for start, end in re.findall(r"term:(\d+):(\d+)", row.spans):
            term = text[int(start) : int(end)].lower()
            assert any(
                disclosure_risk(text[span_start:span_end], term) > 0.9
                for _, span_start, span_end in spans
            )


def test_pii_rules_match_reference_regexes_on_ambiguous_text(spark):
    rng = Random(1)
    fragments = (
        "a@b.c _ x . - + @ ( ) 😀 1 0 255 256 1.2.3 4111111111111111 4111-1111 +12 345678901".split()
        + [" "] * 3
    )
    rows = with_edge_case_rows(
        [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(1500)]
    )
    actual = sanitise(documents(spark, rows)).collect()
    spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
        for row in actual
    ]
    assert_rows_equal(spans, [(row[0], find_reference_spans(row[1])) for row in rows])


def test_generalises_or_removes_quasi_identifiers_and_keeps_common_terms(spark):
    clean_rows = [
        (doc_id, f"write to the market at {prose(5, doc_id)}") for doc_id in range(200)
    ]
    template = (
        "\ufeff😀 write to Zyxwell Marrowby at zyx@home.example, the {} of ZYXWELL"
    )
    pii_rows = [
        (300 + i, template.format(word))
        for i, word in enumerate(("son", "aunt", "friend"))
    ]
    other_pii_rows = [
        (400, "Quorn at 10.0.0.1"),
        (401, "4111111111111111@bank.example or +1 (555) 010-0000."),
    ]
    actual = {
        row.doc_id: row.text
        for row in sanitise(
            documents(spark, clean_rows + pii_rows + other_pii_rows)
        ).collect()
    }
    assert (
        actual[300]
        == "\ufeff😀 write to [REMOVED] mar* at [EMAIL], the [REMOVED] [REMOVED] [REMOVED]"
    )
    assert (actual[400], actual[401]) == (
        "[REMOVED] at [IP]",
        "[EMAIL] [REMOVED] [PHONE].",
    )
    assert all(actual[doc_id] == text for doc_id, text in clean_rows)


def test_detects_quasi_identifier_regardless_of_distance_from_entity(spark):
    clean_rows = [(doc_id, "write to the market") for doc_id in range(200)]
    filler = " to the market" * 100
    pii_texts = [f"Marrowby{filler} zyx@home.example{filler} Zyxwell"] * 3
    pii_texts += ["Quorn 10.0.0.1"] * 3 + [f"Quorn{filler} 10.0.0.1"] * 7
    actual = {
        row.doc_id: row.text
        for row in sanitise(
            documents(spark, [*clean_rows, *enumerate(pii_texts, 300)])
        ).collect()
    }
    assert actual[300] == f"mar*{filler} [EMAIL]{filler} [REMOVED]"
    assert (actual[303], actual[312]) == ("[REMOVED] [IP]", f"[REMOVED]{filler} [IP]")


def test_protects_entities_in_only_one_or_two_documents(spark):
    clean_rows = [(doc_id, "write to the market") for doc_id in range(200)]
    pii_texts = [
        "write to Zyxwell 70413 zyx@home.example",
        "to Marrowby 10.0.0.1",
        "10.0.0.1 the Marrowby",
    ]
    actual_df = sanitise(
        documents(spark, [*clean_rows, *enumerate(pii_texts, 300)])
    ).select("doc_id", "text")
    redacted_texts = [
        "write to [REMOVED] [REMOVED] [EMAIL]",
        "to mar* [IP]",
        "[IP] the mar*",
    ]
    assert_rows_equal(actual_df, [*clean_rows, *enumerate(redacted_texts, 300)])


def test_redacted_terms_match_brute_force_cooccurrence_counts(spark):
    rng = Random(2)
    policy = DisclosurePolicy(max_disclosure=0.7)
    doc_ips = [
        {f"10.0.0.{int(rng.paretovariate(0.5)) % 200}" for _ in range(doc_id % 4)}
        for doc_id in range(150)
    ]
    doc_words = [prose(70, doc_id).split() for doc_id in range(150)]
    inverted_index = {}
    for doc_id in range(150):
        for key in [
            *doc_ips[doc_id],
            *doc_words[doc_id],
            *(f"{word[:3]}*" for word in doc_words[doc_id]),
        ]:
            inverted_index.setdefault(key, set()).add(doc_id)

    def is_risky(entity, term):
        probability = len(inverted_index[entity] & inverted_index[term]) / (
            len(inverted_index[term]) + policy.smoothing
        )
        return (
            1 + log(probability) / log(150 / len(inverted_index[entity]))
            > policy.max_disclosure
        )

    def redact(word, entities):
        disclosed = [entity for entity in entities if is_risky(entity, word)]
        prefix = f"{word[:3]}*"
        return (
            "[REMOVED]"
            if any(is_risky(entity, prefix) for entity in disclosed)
            else prefix if disclosed else word
        )

    texts = [" ".join([*words, *ips]) for words, ips in zip(doc_words, doc_ips)]
    redacted = [
        [redact(word, ips) for word in words] + ["[IP]"] * len(ips)
        for words, ips in zip(doc_words, doc_ips)
    ]
    actual_df = sanitise(documents(spark, list(enumerate(texts))), policy).select(
        "doc_id", "text"
    )
    assert_rows_equal(actual_df, list(enumerate(map(" ".join, redacted))))


def test_handles_long_character_runs_and_many_pii_matches(spark):
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + " " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    emails_text = " ".join(f"é{i} user{i}@mail.example" for i in range(10_000))
    actual = {
        row.doc_id: row
        for row in sanitise(
            documents(spark, list(enumerate([*long_runs, emails_text])))
        ).collect()
    }
    assert [len(actual[doc_id].spans) for doc_id in range(6)] == [0, 0, 0, 0, 1, 10_000]
    assert actual[5].text == " ".join(f"é{i} [EMAIL]" for i in range(10_000))


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []

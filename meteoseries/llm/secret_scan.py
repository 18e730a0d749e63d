"""Detect and redact credentials.

Regex rules detect secrets in known formats. Additional candidates are long tokens that are mixed-case or
mix letters with digits, as well as URL passwords and quoted or assigned values of eight or more
non-whitespace characters. A character-level network classifies each candidate using its surrounding context.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.llm.batches import (
    Columns,
    rows_to_columns,
    map_text_batches,
    make_text_udf,
)
from meteoseries.llm.char_network import AFTER, BEFORE, Example
from meteoseries.llm.documents import id_column, text_column
from meteoseries.llm.secret_detector import (
    FINDINGS_SCHEMA,
    SecretDetector,
    train_detector,
)
from meteoseries.llm.secret_examples import generate_synthetic_findings

SECRET_PLACEHOLDER = "[SECRET]"

# Maps each kind to (pattern, minimum secret length). The pattern's last group captures the secret.
SECRET_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*SECRET_RULES, "model")

_TOKEN_PATTERN = r"[A-Za-z0-9+/_.=-]{16,}"
_MIXED_CHAR_CLASS_PATTERN = re.compile(
    r"[0-9][^A-Za-z0-9]*+[A-Za-z]|[A-Za-z][^A-Za-z0-9]*+[0-9]|[a-z][A-Z]"
)
# Skip values that are themselves URLs or assignments; their components are classified separately.
_NOT_NESTED_LOOKAHEAD = r"""(?![A-Za-z_][\w.+-]*+(?:://|[:=](?:["'`]|\S{8})))"""
# Each match captures at most one group: the value. URL hosts are consumed so that ports aren't mistaken for values.
_VALUE_PATTERNS = (
    re.compile(
        "|".join(
            rf"{quote}{_NOT_NESTED_LOOKAHEAD}([^\s{quote}]{{8,}}+){quote}"
            for quote in "\"'`"
        )
    ),
    re.compile(
        r"://(?:[^\s/:]*+:(?:([^\s/]{8,})|[^\s/]*)@)?[\w.:-]*+"
        rf"""|[:=](?![:=])[\x20\t]*+{_NOT_NESTED_LOOKAHEAD}([^\s"'`]{{8}}(?:[^\s"'`]*[^\s"'`.,;])?)"""
    ),
)
# Matches every line that could contain a candidate. Evaluated in Arrow, which is much faster than `re`.
_PREFILTER_PATTERN = rf"""{_TOKEN_PATTERN}|(?i:passw|secret|token|api_?key)|(?:["'`]|[:=][\x20\t]*)\S{{8}}"""
# Clearly benign tokens: a UUID, or up to twelve delimited words with optional short numeric suffixes.
_BENIGN_PATTERN = re.compile(
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|(?:(?>[A-Z]?[a-z]{1,30}|[A-Z]{0,30})[0-9]{0,4}+(?:[/_.-]|\Z)){1,12}"
)


class _Candidate(NamedTuple):
    """A text span with a potential secret at `value_start`. `is_token` marks long tokens matched without context."""

    start: int
    order: int
    end: int
    value_start: int
    is_token: bool = False

    @property
    def kind(self) -> str:
        return SECRET_KINDS[self.order]

    def example(self, text: str) -> Example:
        start = self.value_start
        return (
            text[max(0, start - BEFORE) : start],
            text[start : self.end],
            text[self.end : self.end + AFTER],
        )


def rule_labelled_findings(docs: DataFrame) -> DataFrame:
    """Return all candidates as findings, labelled true for rule matches, false if clearly benign, and null otherwise."""
    return map_text_batches(
        docs.select(text_column()), _label_candidates, FINDINGS_SCHEMA
    )


def bootstrap_detector(
    docs: DataFrame, recall: float = 0.98, max_per_label: int = 2500
) -> SecretDetector:
    """Train a detector for a corpus that has no reviewed findings.

    Uses `generate_synthetic_findings` and the corpus's `rule_labelled_findings`, sampling up to
    `max_per_label` values per label from each. The recall guarantee only applies to similar secrets;
    for a better detector, pass reviewed findings to `train_detector`.
    """
    sources = generate_synthetic_findings(
        docs.sparkSession, max_per_label
    ), rule_labelled_findings(docs)
    return train_detector(*sources, recall=recall, max_per_label=max_per_label)


def find_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Return each document's `doc_id` and secret `spans`, sorted by start offset and then by `SECRET_KINDS` order.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and the detector's
    `probability`. Each rule reports its leftmost non-overlapping matches regardless of probability;
    an `assign` span includes the key name. A `model` span is a candidate that no other span covers and whose
    probability is at or above the threshold.
    """
    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int,probability:double>>"
    return map_text_batches(
        docs.select(id_column(), text_column()),
        partial(_find_secret_spans, detector),
        schema,
    )


def redact_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Replace each secret value with `SECRET_PLACEHOLDER`, merging overlapping spans. Null text stays null."""
    redact_udf = make_text_udf(partial(_redact_batches, detector), "string")
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf(text_column()))
    )


def _find_candidates(texts: pa.Array) -> list[list[_Candidate]]:
    """Return each text's candidates in order. They never span lines, so only prefiltered lines are fully scanned."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy() + 1
    offsets = lengths.cumsum() - lengths
    offsets -= offsets[lines_by_text.offsets.to_numpy()[text_indices]]
    is_match = pc.match_substring_regex(lines, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    candidates_by_text = [[] for _ in range(len(texts))]
    for text_idx, offset, line in zip(
        text_indices[is_match],
        offsets[is_match].tolist(),
        lines.filter(is_match).to_pylist(),
    ):
        candidates_by_text[text_idx] += _find_line_candidates(line, offset)
    return candidates_by_text


def _find_line_candidates(line: str, offset: int) -> Iterator[_Candidate]:
    candidates = [
        _Candidate(
            offset + match.start(),
            rule_idx,
            offset + match.end(),
            offset + match.start(1),
        )
        for rule_idx, (pattern, min_length) in enumerate(SECRET_RULES.values())
        for match in re.finditer(pattern, line)
        if len(match[1]) >= min_length
    ]
    tokens = (
        match
        for match in re.finditer(_TOKEN_PATTERN, line)
        if _MIXED_CHAR_CLASS_PATTERN.search(match[0])
    )
    spans = {
        (match.start(), match.start() + len(match[0].rstrip("."))): True
        for match in tokens
    }
    for pattern in _VALUE_PATTERNS:
        for match in pattern.finditer(line):
            if match.lastindex:
                spans.setdefault(match.span(match.lastindex), False)
    for (start, end), is_token in spans.items():
        candidates.append(
            _Candidate(
                offset + start,
                len(SECRET_RULES),
                offset + end,
                offset + start,
                is_token,
            )
        )
    covered_end = 0
    for candidate in sorted(candidates, key=lambda c: (c.start, c.order, -c.end)):
        if candidate.kind in SECRET_RULES or candidate.end > covered_end:
            yield candidate
        if candidate.kind in SECRET_RULES:
            covered_end = max(covered_end, candidate.end)


def _scan(
    detector: SecretDetector, batch: pa.Array
) -> Iterator[tuple[str, list[tuple[_Candidate, float]]]]:
    """Yield each text with its detected secrets and their probabilities."""
    text_candidates = list(zip(batch.to_pylist(), _find_candidates(batch)))
    probs = iter(
        detector.probabilities(
            [
                c.example(text)
                for text, candidates in text_candidates
                for c in candidates
            ]
        ).tolist()
    )
    for text, candidates in text_candidates:
        secrets, covered_end = [], 0
        for candidate, prob in zip(candidates, probs):
            if candidate.kind in SECRET_RULES or (
                prob >= detector.threshold and candidate.end > covered_end
            ):
                secrets.append((candidate, prob))
                covered_end = max(covered_end, candidate.end)
        yield text, secrets


def _find_secret_spans(
    detector: SecretDetector, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        secrets_by_doc = (secrets for _, secrets in _scan(detector, batch["text"]))
        yield batch["doc_id"], [
            [(span.kind, span.start, span.end, prob) for span, prob in row]
            for row in secrets_by_doc
        ]


def _redact_batches(
    detector: SecretDetector, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array(
            [_redact(text, secrets) for text, secrets in _scan(detector, texts)],
            texts.type,
        )


def _redact(text: str, secrets: list[tuple[_Candidate, float]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span, _ in secrets):
        if start >= cursor:
            parts += text[cursor:start], SECRET_PLACEHOLDER
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        for text, candidates in zip(
            batch["text"].to_pylist(), _find_candidates(batch["text"])
        ):
            for candidate in candidates:
                before, value, after = candidate.example(text)
                # A short word with a number could be a password, so only long tokens are labelled benign.
                is_benign = candidate.is_token and _BENIGN_PATTERN.fullmatch(value)
                label = (
                    True
                    if candidate.kind in SECRET_RULES
                    else False if is_benign else None
                )
                rows.append((before, value, after, label))
        yield rows_to_columns(rows, 4)

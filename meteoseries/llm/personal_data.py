"""Mask personally identifiable information (PII) and the terms that could re-identify it.

Regex rules detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Masking them isn't enough if a nearby surname or customer number is unique in the corpus. Each term that
co-occurs with an entity is therefore scored by the fraction of the entity's information content it discloses,
PMI(entity; term) / IC(entity) (Sánchez and Batet, 2016). Terms above the threshold are truncated to
a safe prefix or removed. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoseries.llm.documents import id_column, text_column
from meteoseries.llm.expressions import lower_bound, bind_once, record, prefix_scan
from meteoseries.llm.scratch import ScratchDirectory
from meteoseries.session import materialize

REMOVED_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,replacement:string>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiRule:
    """Detection rule for one PII type. `is_valid` filters `pattern` matches; `identity` normalises them to a key."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Lookbehinds anchor matches to the start of a character run, and possessive quantifiers avoid needless
# backtracking. The matches are unchanged, but time stays linear and stack depth constant on long runs.
PII_RULES = (
    PiiRule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        F.lower,
    ),
    PiiRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        lambda value: value,
    ),
    PiiRule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number, _extract_digits),
    PiiRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term is a disclosure risk and how it is redacted.

    A term is a case-insensitive run of letters and digits. It co-occurs with an entity in every document
    that contains both, at any distance, and is risky if its disclosure score exceeds `max_disclosure`.
    A risky term is truncated to `prefix_chars` plus an asterisk if that prefix is safe, and removed otherwise.

    Every entity is scored, even one found in a single document. To down-weight sparse evidence, each term
    is assumed to occur in `smoothing` extra documents without the entity. By default, a term and an entity
    unique to the same document are flagged in a corpus of 58 or more documents; without smoothing, two or more.
    """

    max_disclosure: float = 0.9
    smoothing: float = 0.5
    prefix_chars: int = 3


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each document's `doc_id`, sanitised `text` and redacted `spans`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `replacement`. Spans
    are sorted by start, then in `PII_RULES` order, with the kind `term` last. Spans of different kinds may
    overlap, in which case the first span's replacement covers all of them.

    A risky term is replaced throughout every document where it co-occurs with its entity. Documents
    without entities are unchanged. Every row counts as a document, including duplicates. An entity found
    in all documents has zero information content, so no term discloses it.
    """
    docs = docs.select(id_column(), text_column())
    text = F.col("text")
    # Every entity contains a digit or an at sign, and this prefilter is far cheaper than the full rules.
    has_entity = text.rlike("[0-9@]") & (
        F.size(_find_entity_mentions(text, lambda rule, match: match["start"])) > 0
    )
    pii_docs = materialize(
        docs.filter(has_entity).withColumn("row", F.monotonically_increasing_id())
    )
    total_docs = docs.count()

    with ScratchDirectory(docs.sparkSession) as scratch:
        pairs = scratch.save(
            _build_entity_term_pairs(docs, pii_docs, total_docs, policy, scratch)
        )
        risky_terms = _find_risky_terms(pairs, total_docs, policy, scratch)
        # If a term is risky for several entities, removal takes precedence over masking.
        redactions = (
            pairs.join(risky_terms, ["entity", "term"])
            .groupBy("row", "term")
            .agg(F.max("remove").alias("remove"))
        )
        replacement = F.when(F.col("remove"), REMOVED_PLACEHOLDER).otherwise(
            _mask_term(F.col("term"), policy)
        )
        replacements = F.sort_array(
            F.collect_list(F.struct("term", replacement.alias("replacement")))
        )
        replacements_by_row = materialize(
            redactions.groupBy("row").agg(replacements.alias("replacements"))
        )

    spans = _find_redaction_spans(text, F.col("replacements")).alias("spans")
    docs_with_spans = pii_docs.join(replacements_by_row, "row", "left").select(
        "doc_id", "text", spans
    )
    redacted_docs = docs_with_spans.withColumn(
        "text", _replace_spans(text, F.col("spans"))
    )
    return redacted_docs.unionByName(
        docs.filter(~has_entity).withColumn("spans", F.array().cast(_SPANS_SCHEMA))
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _mask_term(term: Column, policy: DisclosurePolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.prefix_chars), F.lit("*"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of each regex match."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            lambda acc, x: acc + x,
        )

        def build_match(end: Column, i: Column) -> Column:
            return record(value=values[i], start=end - F.length(values[i]), end=end)

        return F.transform(ends, build_match)

    def locate_matches(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: add_offsets(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_entity_mentions(
    text: Column, map_match: Callable[[PiiRule, Column], Column]
) -> Column:
    """Apply `map_match` to every valid match of every PII rule and return the results as one array."""

    def apply_rule(rule: PiiRule) -> Column:
        valid_matches = F.filter(
            _find_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        return F.transform(valid_matches, lambda match: map_match(rule, match))

    return F.concat(*map(apply_rule, PII_RULES))


def _extract_entities(pii_docs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return distinct (`row`, `entity`) pairs, with the entity's document frequency as `with_entity`.

    Entities found in exactly the same documents have the same risky terms, so only one representative is
    kept. This avoids a cross product of addresses and names in documents such as contact directories.
    """

    def hash_entity(rule: PiiRule, match: Column) -> Column:
        return F.xxhash64(F.lit(rule.kind), rule.identity(match["value"]))

    entity = F.explode(
        F.array_distinct(_find_entity_mentions(F.col("text"), hash_entity))
    ).alias("entity")
    mentions = scratch.save(pii_docs.select("row", entity))
    rows_hash = F.bit_xor(F.xxhash64("row")).alias("rows_hash")
    counts = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), rows_hash
    )
    representatives = counts.groupBy("with_entity", "rows_hash").agg(
        F.min("entity").alias("entity")
    )
    return mentions.join(scratch.save(representatives.drop("rows_hash")), "entity")


def _build_entity_term_pairs(
    docs: DataFrame,
    pii_docs: DataFrame,
    total_docs: int,
    policy: DisclosurePolicy,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the (`entity`, `term`) pairs of each `row`, with document frequencies `with_entity` and `with_term`.

    Terms come from the full text, and each masked prefix counts as a separate term. A pair is pruned only
    if it would satisfy the policy even at its maximum possible co-occurrence count.
    """

    def add_prefixes(terms: Column) -> Column:
        return F.concat(
            terms,
            F.array_distinct(F.transform(terms, lambda term: _mask_term(term, policy))),
        )

    term = F.explode(
        bind_once(F.array_distinct(_extract_terms(F.col("text"))), add_prefixes)
    ).alias("term")
    term_counts = scratch.save(
        docs.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    )
    pairs = (
        pii_docs.select("row", term)
        .join(term_counts, "term")
        .join(_extract_entities(pii_docs, scratch), "row")
    )
    return pairs.filter(
        _violates_policy(F.least("with_entity", "with_term"), total_docs, policy)
    )


def _violates_policy(
    cooccurrences: Column, total_docs: int, policy: DisclosurePolicy
) -> Column:
    """Check whether a term that shares `cooccurrences` documents with an entity exceeds the disclosure limit."""
    information_content = F.log(float(total_docs) / F.col("with_entity"))
    pmi = information_content + F.log(
        cooccurrences / (F.col("with_term") + policy.smoothing)
    )
    return (information_content > 0) & (
        pmi > policy.max_disclosure * information_content
    )


def _find_risky_terms(
    pairs: DataFrame,
    total_docs: int,
    policy: DisclosurePolicy,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the (`entity`, `term`) pairs that violate the policy, flagged `remove` if masking isn't enough."""
    counts = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("together")
    )
    risky_pairs = scratch.save(
        counts.filter(_violates_policy(F.col("together"), total_docs, policy)).select(
            "entity", "term"
        )
    )
    term = F.col("term")
    prefixes = risky_pairs.filter(term.endswith("*")).select(
        "entity", term.alias("prefix"), F.lit(True).alias("risky")
    )
    terms = risky_pairs.filter(~term.endswith("*")).withColumn(
        "prefix", _mask_term(term, policy)
    )
    should_remove = F.col("risky").isNotNull() | (F.length(term) <= policy.prefix_chars)
    return terms.join(prefixes, ["entity", "prefix"], "left").select(
        "entity", "term", should_remove.alias("remove")
    )


def _find_redaction_spans(text: Column, replacements: Column) -> Column:
    """Return spans for all entities and for terms in `replacements` that aren't contained in an entity."""

    def build_span(match: Column, order: int, kind: str, replacement: Column) -> Column:
        return record(
            start=match["start"],
            order=F.lit(order),
            end=match["end"],
            kind=F.lit(kind),
            shown=replacement,
        )

    def drop_nested_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return (span["kind"] != "term") | (
                    span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                )

            return F.filter(spans, should_keep)

        return bind_once(prefix_scan(spans["end"], F.greatest), filter_spans)

    def build_entity_span(rule: PiiRule, match: Column) -> Column:
        return build_span(
            match, PII_RULES.index(rule), rule.kind, F.lit(f"[{rule.kind.upper()}]")
        )

    def build_term_span(match: Column) -> Column:
        return build_span(
            match,
            len(PII_RULES),
            "term",
            bind_once(
                F.lower(match["value"]),
                lambda term: _lookup_replacement(replacements, term),
            ),
        )

    term_spans = F.filter(
        F.transform(_find_matches(text, _TERM_PATTERN), build_term_span),
        lambda span: span["shown"].isNotNull(),
    )
    all_spans = F.concat(
        _find_entity_mentions(text, build_entity_span),
        F.when(replacements.isNotNull(), term_spans).otherwise(F.array()),
    )
    sorted_spans = bind_once(F.sort_array(all_spans), drop_nested_terms)
    return F.transform(
        sorted_spans,
        lambda span: F.struct(span["kind"], span["start"], span["end"], span["shown"]),
    ).cast(_SPANS_SCHEMA)


def _lookup_replacement(replacements: Column, term: Column) -> Column:
    """Return the replacement for `term`, or null. Uses binary search because Spark map lookups are linear."""
    candidate = F.get(
        replacements, lower_bound(replacements, lambda entry: entry["term"] < term)
    )
    return bind_once(
        candidate, lambda entry: F.when(entry["term"] == term, entry["replacement"])
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text`. Slicing fixed-width UTF-32 avoids rescanning from the start for every span."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            running_max_ends, lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )

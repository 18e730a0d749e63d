"""Quality filtering with adaptive thresholds per language and source.

Long words are normal in German and symbols are normal in source code, so no single cutoff works. Each
signal is sketched per language and source, an accepted range is centred on the group's median, and documents
are joined with their group's ranges. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoseries.llm import quantiles
from meteoseries.llm.documents import id_column, text_hash, text_column, without
from meteoseries.llm.expressions import bind_once, record
from meteoseries.operators.skew import Lookup
from meteoseries.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SPREAD_MULTIPLIER = 12.0
MIN_DOCUMENTS = 100

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_LOWERCASE_OR_SPACE_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}]+"
_GROUP_COLUMNS = ("lang", "source")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as a ratio of two counts, and the directions in which outliers are flagged.

    Most documents in a group may have an identical value, such as zero symbols. `min_spread` sets
    a floor on the spread so that small deviations aren't flagged as outliers.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.15, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.02),
    QualitySignal(
        "letters", "n_letters", "word_chars", 0.025, low_is_bad=True, high_is_bad=False
    ),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.045),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.035),
)


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Return each document's id, `text_hash`, language, source and the counts used by the quality signals.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words
    covered by trigrams that occur more than once, including the first occurrence.
    """
    text = F.col("text")
    nested_counts = docs.select(*_document_key_columns(docs), text_column()).select(
        "*",
        bind_once(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _word_counts
        ).alias("words"),
        bind_once(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
            _line_counts,
        ).alias("lines"),
        bind_once(
            F.regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, ""),
            _unusual_char_counts,
        ).alias("chars"),
    )
    flat_counts = nested_counts.select(
        "doc_id", "text_hash", *_GROUP_COLUMNS, "words.*", "lines.*", "chars.*"
    )
    return flat_counts.withColumn(
        "n_letters", F.col("word_chars") - F.col("n_other")
    ).drop("n_other")


def sketch_signals(quality_counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and `signal` from documents that pass the base rules.

    Failing documents are dropped regardless, and ratios over very few words would add noise to the baseline.
    """
    values = F.array(
        *(
            record(signal=F.lit(signal.name), value=_signal_ratio(signal))
            for signal in QUALITY_SIGNALS
        )
    )
    by_signal = quality_counts.filter(~_fails_base_rules()).select(
        *_GROUP_COLUMNS, F.inline(values)
    )
    return quantiles.sketch(by_signal, [*_GROUP_COLUMNS, "signal"], "value")


def compute_thresholds(
    sketches: DataFrame,
    spread_multiplier: float = SPREAD_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the `low` and `high` thresholds per language, source and signal; null means unbounded.

    The margin is `spread_multiplier` times the distance from the median to the nearer quartile. Low-quality
    documents fall on one side, so they can make up nearly half of a group without widening the range. A group
    with fewer than `min_documents` falls back to the merged sketches of its language, then of the corpus;
    `scope` records the level used. `sketches` may be a union of sketches from several runs.
    """

    def compute_stats(scope: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = quantiles.quantiles(
            sketches, keys, {"lower": 0.25, "median": 0.5, "upper": 0.75}
        )
        spread = F.least(
            F.col("median") - F.col("lower"), F.col("upper") - F.col("median")
        )
        fit = F.struct(F.lit(scope).alias("scope"), "median", spread.alias("spread"))
        return quartiles.select(
            *keys, F.when(F.col("total") >= min_count, fit).alias(f"{scope}_fit")
        )

    def add_language_key(df: DataFrame) -> DataFrame:
        return df.withColumn("language", _key("lang"))

    fits = (
        add_language_key(
            compute_stats("group", [*_GROUP_COLUMNS, "signal"], min_documents)
        )
        .join(
            add_language_key(
                compute_stats("language", ["lang", "signal"], min_documents)
            ).drop("lang"),
            ["language", "signal"],
        )
        .join(compute_stats("corpus", ["signal"], 0), "signal")
        .select(
            *_GROUP_COLUMNS,
            "signal",
            F.coalesce("group_fit", "language_fit", "corpus_fit").alias("fit"),
        )
    )

    def get_setting(name: str) -> Column:
        return F.create_map(
            *(
                F.lit(item)
                for s in QUALITY_SIGNALS
                for item in (s.name, getattr(s, name))
            )
        )[F.col("signal")]

    margin = spread_multiplier * F.greatest("fit.spread", get_setting("min_spread"))
    low = F.when(get_setting("low_is_bad"), F.col("fit.median") - margin)
    high = F.when(get_setting("high_is_bad"), F.col("fit.median") + margin)
    return fits.select(
        *_GROUP_COLUMNS, "signal", "fit.scope", low.alias("low"), high.alias("high")
    )


def evaluate_quality(
    docs: DataFrame,
    spread_multiplier: float = SPREAD_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each document's counts, `base_failed`, `kept` and `outliers` (signals outside its group's ranges).

    Documents are grouped by `lang` and `source`, with null as a regular value; a missing column is treated as
    all null. A document with fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` repeated words, fails
    regardless of its group. Other documents are kept if they have no outliers. A value exactly on a threshold
    is not an outlier.
    """
    quality_counts = materialize(compute_quality_counts(docs))
    thresholds = compute_thresholds(
        materialize(sketch_signals(quality_counts)), spread_multiplier, min_documents
    )
    by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    ranges = Lookup(
        thresholds.groupBy(_key(*_GROUP_COLUMNS).alias("group")).agg(
            by_signal.alias("ranges")
        ),
        ["group"],
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("ranges")[signal.name]
        return F.when(
            (_signal_ratio(signal) < bounds["low"])
            | (_signal_ratio(signal) > bounds["high"]),
            signal.name,
        )

    base_failed = _fails_base_rules()
    outliers = F.array_compact(F.array(*map(flag_outlier, QUALITY_SIGNALS)))
    return ranges.onto(
        quality_counts.withColumn("group", _key(*_GROUP_COLUMNS)), "left"
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
        *_GROUP_COLUMNS,
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    spread_multiplier: float = SPREAD_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`."""
    return without(
        docs,
        evaluate_quality(docs, spread_multiplier, min_documents).filter("NOT kept"),
        *_document_key_columns(docs),
    )


def _document_key_columns(docs: DataFrame) -> list[Column]:
    """Return the document key columns. Rows with the same key get the same quality result."""
    available_columns = {
        name: F.col(name)
        for name in map(str.lower, docs.columns)
        if name in _GROUP_COLUMNS
    }
    return [
        id_column(),
        text_hash(),
        *(
            available_columns.get(name, F.lit(None)).cast("string").alias(name)
            for name in _GROUP_COLUMNS
        ),
    ]


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _key(*columns: str) -> Column:
    """Build a null-safe join key from `columns`."""
    return F.to_json(F.array(*columns))


def _counts_struct(**counts: Column) -> Column:
    return record(**{name: count.cast("long") for name, count in counts.items()})


def _word_counts(words: Column) -> Column:
    n_chars = F.length(F.concat_ws("", words))
    return _counts_struct(
        n_words=F.size(words),
        word_chars=n_chars,
        n_repeat_words=_count_repeated_words(words),
    )


def _line_counts(lines: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _unusual_char_counts(chars: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(chars) - F.length(F.regexp_replace(chars, pattern, ""))

    return _counts_struct(
        n_symbols=count_chars(_SYMBOL_PATTERN),
        n_capitals=count_chars(r"\p{Lu}+"),
        n_other=count_chars(r"[^\p{L}\p{M}]+"),
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.part, signal.whole)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of `values` whose `key` occurs more than once. Equal keys must be adjacent once sorted."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            ),
        )

    return bind_once(F.sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are prefiltered as packed (hash, position) integers; only hash matches are compared as text.
    """

    def get_trigram(pos: Column) -> tuple[Column, ...]:
        return words[pos], words[pos + 1], words[pos + 2]

    def pack_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos

    def unpack_trigram(candidate: Column) -> Column:
        pos = F.pmod(candidate, F.lit(1 << 32)).cast("int")
        return record(words=F.concat_ws(" ", *get_trigram(pos)), at=pos)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(F.lit(3), pos - F.get(starts, i - 1))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = _filter_duplicate_keys(
        trigrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    return F.when(
        F.size(words) > 3, bind_once(F.sort_array(repeated["at"]), count_covered_words)
    ).otherwise(0)

"""Tests for column expressions. The malformed JSON inputs are synthetic."""

import json
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoseries.functions import labels, strict_json, times
from meteoseries.schemas import DOUBLE, STRING, TIME, columns
from tests import by_hand
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal


def assert_evaluates_to(spark, expression, cases, data_type=STRING):
    """Assert that `expression` maps each input key in `cases` to its expected value."""
    df = make_dataframe(
        spark, [{"value": value} for value in cases], columns(value=data_type)
    )
    assert dict(df.select("value", expression(F.col("value"))).collect()) == cases


def parse_json_texts(spark, texts):
    df = make_dataframe(spark, [{"text": text} for text in texts], columns(text=STRING))
    return strict_json.with_json_document(df, "document", F.col("text"))


def test_json_document_requires_single_strict_json_value(spark):
    valid = [
        "{}",
        ' \r\n\t{"a": [1, null]} \n',
        "null",
        '"x"',
        "-0.5e3",
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "{},0] x",
        "{'a': 1}",
        "[1,]",
        '{"a": 1',
        "NaN",
        "01",
    ]
    invalid += [
        "[Infinity]",
        '"line\nbreak"',
        r'"\x"',
        "/**/1",
        "\ufeff{}",
        "\u00a0{}",
        "{a: 1}",
        "+1",
        "1.",
    ]
    validity_df = parse_json_texts(spark, valid + invalid).select(
        "text", F.isnotnull("document")
    )
    assert dict(validity_df.collect()) == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=5,
)
_CORRUPTED_JSON = st.builds(
    lambda text, pos, insert, n_deleted: text[: pos % (len(text) + 1)]
    + insert
    + text[pos % (len(text) + 1) + n_deleted :],
    _JSON_VALUES.map(json.dumps),
    st.integers(0, 100),
    st.text("[]{},:\"'\\ 0e.-", max_size=2),
    st.integers(0, 2),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_CORRUPTED_JSON, min_size=50, max_size=100))
def test_validation_matches_python_parser_on_corrupted_json(spark, texts):
    for text, is_valid in (
        parse_json_texts(spark, texts).select("text", F.isnotnull("document")).collect()
    ):
        assert is_valid == (
            by_hand.parse_strict_json(text) is not by_hand.INVALID
        ), text


def test_json_struct_requires_single_strict_object_matching_schema(spark):
    valid = {
        ' {"a": [1, null], "b": "x"} ': ([1.0, None],),
        '{"a": [1], "a": [2]}': ([2.0],),
        '{"A": [1]}': (None,),
    }
    invalid = [
        '{"a": ["1"]}',
        '{"a": ""}',
        '{"a": [NaN]}',
        '{"a": ["NaN"]}',
        '{"b": [1,]}',
        "{'a': [1]}",
        "[{}]",
    ]
    invalid += [
        "{} x",
        "{}, {}",
        '{}, {"_seal": 0}]} x',
        '{}], "items": [{}',
        "null",
        "",
        None,
    ]
    df = make_dataframe(
        spark, [{"text": text} for text in (*valid, *invalid)], columns(text=STRING)
    )
    parsed_df = strict_json.with_json_struct(
        df, "record", F.col("text"), "a array<double>"
    )
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(invalid)


def test_accessors_do_not_coerce_json_types(spark):
    cases = {
        '"7"': ("7", None, None, False, True),
        r'"é\n😀"': ("é\n😀", None, None, False, True),
        '""': ("", None, None, False, False),
        '"[1]"': ("[1]", None, None, False, True),
        "7": (None, 7, None, False, True),
        "7.0": (None, None, None, False, True),
        "0.00": (None, None, None, False, False),
        "-0e0": (None, None, None, False, False),
        "true": (None, None, None, False, True),
        "false": (None, None, None, False, False),
        "null": (None, None, None, False, False),
        "{ }": (None, None, None, True, False),
        "[ ]": (None, None, [], False, False),
        "[1, null, 2.5, 1e2]": (None, None, [1.0, None, 2.5, 100.0], False, True),
        '[1, "2", true, [3], {}, "", 4]': (
            None,
            None,
            [1.0, None, None, None, None, None, 4.0],
            False,
            True,
        ),
        '["NaN", 0.1]': (None, None, [None, 0.1], False, True),
        '1, "a": "last"': ("last", None, None, False, True),
    }
    accessors = (
        strict_json.text_at,
        strict_json.integer_at,
        strict_json.numbers_at,
        strict_json.is_object,
        strict_json.is_truthy,
    )
    documents = {
        f'{{"A": "other", "a": {value}}}': expected for value, expected in cases.items()
    }
    actual_df = parse_json_texts(spark, documents).select(
        "text", *(accessor("document", "$.a") for accessor in accessors)
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == documents


def test_parse_iso_time_normalizes_to_utc(spark):
    base_ts = datetime(2025, 3, 29, 7)
    valid = {
        "2025-03-29T07:00": base_ts,
        "2025-03-29T07:00Z": base_ts,
        "20250329T0700": base_ts,
        "20250329T090001,5+0200": base_ts + timedelta(seconds=1.5),
        "2025-03-29T07:00:00,5": base_ts + timedelta(seconds=0.5),
        "2025-03-29T07:00:30.5Z": base_ts + timedelta(seconds=30.5),
        "2025-03-29T09:00:00+02:00": base_ts,
        "2025-03-29T06:30-00:30": base_ts,
        "2025-03-29T12:45+0545": base_ts,
        "2025-03-28T23:00-08": base_ts,
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        None,
        "",
        "now",
        "2025",
        "2025-03-29",
        "2025-02-30T07:00",
        "2025-03-29T25:00",
        "07:00",
    ]
    invalid += [
        "2025-03-29T07:00 soon",
        "2025-03-29T07:00\n",
        "2025-03-29T07:00+25:00",
        "20250329T07000",
    ]
    assert_evaluates_to(spark, times.parse_iso_time, valid | dict.fromkeys(invalid))


def test_parse_day_uses_utc(spark):
    cases = {
        "2026-03-04": "2026-03-04",
        "2026-03-04T00:30+01:00": "2026-03-03",
        "04/03/2026": None,
        "2026": None,
    }
    assert_evaluates_to(
        spark, lambda text: times.format_date(times.parse_day(text)), cases
    )


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    start = times.timestamp_literal(
        datetime(2025, 3, 9, 1, tzinfo=timezone(timedelta(hours=1)))
    )
    actual_df = make_dataframe(spark, [{"ts": dst_gap_ts}], columns(ts=TIME)).select(
        times.truncate_to_hour("ts"),
        times.truncate_to_day("ts"),
        times.truncate_to_month("ts"),
        times.add_days("ts", 1),
        times.seconds_between(start, "ts"),
    )
    expected_timestamps = [
        datetime(2025, 3, *parts) for parts in [(9, 2), (9,), (1,), (10, 2, 30)]
    ]
    assert_rows_equal(actual_df, [(*expected_timestamps, 9_000.0)])


def test_rule_label_uses_first_matching_rule(spark):
    cases = [
        (1.0, 26.0, "clear"),
        (1.01, 30.0, "rainy"),
        (0.0, 8.0, "cloudy"),
        (None, None, "mild"),
    ]
    rows = [
        {"total_precipitation": precipitation, "avg_temp_2m": mean}
        for precipitation, mean, _ in cases
    ]
    daily_df = make_dataframe(
        spark, rows, columns(total_precipitation=DOUBLE, avg_temp_2m=DOUBLE)
    )
    assert_rows_equal(daily_df.select("*", labels.rule_label()), cases)


def test_summary_shows_exactly_one_decimal(spark):
    cases = {
        20.0: "20.0",
        12.35: "12.4",
        -12.35: "-12.4",
        0.15: "0.2",
        -0.04: "0.0",
        1e-20: "0.0",
        None: "",
    }
    cases |= {1e7: "10000000.0", 1e40: f"1{'0' * 40}.0"}
    df = make_dataframe(
        spark, [{"avg_temp_2m": mean} for mean in cases], columns(avg_temp_2m=DOUBLE)
    )
    summaries = dict(df.select("*", labels.rule_based_summary()).collect())
    assert summaries == {
        mean: f"Temp moyenne: {text}°C" for mean, text in cases.items()
    }


def test_word_count_splits_on_ascii_whitespace_only(spark):
    assert_evaluates_to(
        spark,
        labels.word_count,
        {None: 0, " \t\r\n": 0, "26\u00a0°C": 1, " Beau  temps\n! ": 3},
    )

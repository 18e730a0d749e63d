from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meteoseries.llm import piece_model, queries
from meteoseries.llm.piece_encoding import decode_pieces, encode_pieces
from meteoseries.llm.piece_model import PieceModel
from meteoseries.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, read_sample_rows, with_edge_case_rows

TEXT_STRATEGY = st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁e"))


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(read_vocabulary(path))


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def encode_texts(model, texts, dropout):
    return model.encode(
        texts, np.arange(len(texts)) * 1_000_003_000_007, dropout
    ).to_pylist()


def make_adversarial_texts():
    rng = Random(1)
    fragments = [" ", "  ", " " * 19, "\n", "\0", "=" * 40, "ab" * 70]
    fragments += "the inter nation al 12 😀 𝔘 é 漢字 <s> <0x41>".split()
    return [
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)),
    ]


def test_dropout_pieces_query_is_lossless(spark, sample, library):
    result = queries.dropout_pieces(spark, sample).collect()
    decoded = [
        (
            row.doc_id,
            library.decode(row.ids),
            row.lossless and row.n_tokens == len(row.ids),
        )
        for row in result
    ]
    assert_rows_equal(
        decoded,
        [(row["doc_id"], row["text"], True) for row in read_sample_rows(sample)],
    )


def test_ids_match_sentencepiece_without_dropout(model, library, sample):
    texts = make_adversarial_texts() + [row["text"] for row in read_sample_rows(sample)]
    assert encode_texts(model, texts, 0.0) == library.encode(texts)


def test_vectorized_merge_matches_heap_merge(model, monkeypatch):
    texts = [*make_adversarial_texts(), prose(500, 1)]
    vectorized_ids = encode_texts(model, texts, 0.3)
    monkeypatch.setattr(piece_model, "_LONGEST_STEPPED", 1)
    assert encode_texts(model, texts, 0.3) == vectorized_ids


def test_dropout_rate_matches_sentencepiece(model, library):
    texts = [
        "the international weather service reported nothing unusual yesterday"
    ] * 4000
    actual = encode_texts(model, texts, 0.1)
    expected = library.encode(texts, enable_sampling=True, alpha=0.1)
    assert sum(map(len, actual)) == pytest.approx(sum(map(len, expected)), rel=0.02)
    assert len(set(map(tuple, actual))) > 500
    assert len(encode_texts(model, texts[:1], 1.0)[0]) == len(texts[0]) + 1


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1), dropout=st.floats(0, 1))
def test_arbitrary_text_round_trips(model, library, texts, dropout):
    assert [library.decode(ids) for ids in encode_texts(model, texts, dropout)] == texts


def test_edge_case_rows_round_trip_and_encoding_is_deterministic_per_seed(spark, path):
    rows = with_edge_case_rows([(1, prose(200, 1)), (2, prose(60_000, 2))])
    docs = documents(spark, rows)
    encoded_df = encode_pieces(docs, path)
    assert_rows_equal(
        decode_pieces(encoded_df, path), [(row[0], row[1] or "") for row in rows]
    )
    assert_rows_equal(encode_pieces(docs.repartition(3), path), encoded_df)
    assert encode_pieces(docs, path, seed=1).first().ids != encoded_df.first().ids


def test_decode_handles_invalid_ids_and_empty_input(spark, path, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [library.bos_id(), *word_ids, None, -1, 10**6]),
        (3, [invalid_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, "word"), (3, "\ufffd")])
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )


def test_minified_code_matches_sentencepiece_without_heap_fallback(
    model, library, monkeypatch
):
    monkeypatch.delattr(piece_model._MergeQueue, "_merge_by_heap")
    code = "function(a,b){return(a.length>b)?this.getValue(a):null}" * 200
    assert encode_texts(model, [code], 0.0) == library.encode([code])

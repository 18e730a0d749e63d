from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meteoseries.llm import queries
from meteoseries.llm.token_counts import count_tokens
from meteoseries.llm.token_encoders import JsonEncoder
from meteoseries.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, read_sample_rows, with_edge_case_rows

TEXT_FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "<|endoftext|>"]
TEXT_FRAGMENTS += "we 'll ' l 12 !? <| |> 😀 é e\u0301 漢 ▁".split()


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=vocabulary_path(name)).encode(texts),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(vocabulary_path(name)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


def make_adversarial_texts(count, length):
    rng = Random(1)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=length)) for _ in range(count)]


def test_token_counts_query_matches_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_sample_rows(sample))
    )
    counts = reference_token_counts(queries.BYTE_TOKENIZER, list(texts))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert_rows_equal(queries.token_counts(spark, sample).drop("n_chunks"), expected)


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json", queries.PIECE_MODEL]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    long_word_text = f"{prose(30, 1)} {'ab' * 150} {prose(300, 2)}"
    rows = with_edge_case_rows(
        [
            *enumerate(
                [
                    prose(2000, 1),
                    "short",
                    long_word_text,
                    *make_adversarial_texts(80, 300),
                ]
            )
        ]
    )
    result = count_tokens(
        documents(spark, rows), vocabulary_path(name), chunk_chars=100, overlap_chars=40
    ).collect()
    expected = zip(
        (row[0] for row in rows),
        reference_token_counts(name, [row[1] or "" for row in rows]),
    )
    assert_rows_equal([(row.doc_id, row.n_tokens) for row in result], expected)
    chunk_stats = {row.doc_id: (row.n_chunks > 1, row.overlap_chars) for row in result}
    assert (chunk_stats[0], chunk_stats[2], chunk_stats[-7]) == (
        (True, 40),
        (True, 320),
        (False, 2560),
    )


def test_cached_counts_match_reference_tokenizer():
    texts = make_adversarial_texts(3000, 12)
    encoder = JsonEncoder(read_vocabulary(vocabulary_path(queries.BYTE_TOKENIZER)))
    for batch in texts[:500], [""], ["a"], ["a b", "", " c"], texts[500:]:
        assert encoder.counts(pa.array(batch)).tolist() == reference_token_counts(
            queries.BYTE_TOKENIZER, batch
        )


def test_empty_input_and_invalid_arguments(spark):
    empty_df = documents(spark, [])
    tokenizer_path = vocabulary_path(queries.BYTE_TOKENIZER)
    assert count_tokens(empty_df, tokenizer_path).collect() == []
    for args in [tokenizer_path, 100, 51], ["vocabulary.txt"]:
        with pytest.raises(ValueError):
            count_tokens(empty_df, *args)

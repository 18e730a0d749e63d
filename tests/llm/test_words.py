import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteoseries.llm.words import WordBatch
from tests.llm.corpus import split_words


def remove_x_words(texts):
    remove_mask = np.array(
        [word == "x" for text in texts for word in split_words(text)], bool
    )
    return WordBatch(pa.array(texts, pa.string())).without(remove_mask).to_pylist()


@pytest.mark.parametrize(
    "text, rest",
    [
        ("a x x  b", "a b"),
        ("a x\n\nb", "a\n\nb"),
        ("a\n\tx\nx b", "a\n\tb"),
        ("x\n\né x\n", "é\n"),
        ("x x", ""),
    ],
)
def test_word_removal_keeps_highest_priority_separator(text, rest):
    assert remove_x_words([text, text]) == [rest, rest]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("xé \n", max_size=12), min_size=1, max_size=5))
def test_word_removal_preserves_other_words_and_texts(texts):
    for text, result in zip(texts, remove_x_words(texts), strict=True):
        assert split_words(result) == [
            word for word in split_words(text) if word != "x"
        ]
        assert result == text or "x" in split_words(text)

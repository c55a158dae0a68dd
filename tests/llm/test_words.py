"""Tests that texts are tokenized into word hashes independently of the rest of the batch."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayframe.llm.words import TokenizedTexts, apply_text_udf, sliding_window_argmin
from tests.llm.corpora import tokenize_words


@given(st.lists(st.text("abAB1é ,.\n'—", max_size=30), min_size=1, max_size=5))
def test_words_are_case_insensitive_alphanumeric_runs(texts):
    tokenized = TokenizedTexts(texts)
    indices = np.arange(len(tokenized.hashes))
    spans = zip(tokenized.text_of, tokenized.start(indices), tokenized.end(indices))
    words = [texts[text_index][start:end].lower() for text_index, start, end in spans]
    assert words == [word for text in texts for word in tokenize_words(text)]
    assert tokenized.hashes.tolist() == [
        TokenizedTexts([word]).hashes[0] for word in words
    ]
    assert len(set(tokenized.hashes)) == len(set(words))


def test_punctuation_marks_and_cjk_characters_are_separate_tokens():
    assert np.diff(TokenizedTexts(["a,,b", "東京 tower", ""], ",").bounds).tolist() == [
        4,
        3,
        0,
    ]


def test_shingles_depend_on_word_order_but_not_position():
    shingles = TokenizedTexts(["a b x a b", "b a"]).shingles(2)
    assert shingles[0] == shingles[3] != shingles[5]


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_window_argmin_returns_leftmost_minimum(values, width):
    expected = [
        start + np.argmin(values[start : start + width])
        for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_argmin(
            np.array(values, np.uint64) << np.uint64(40), width
        ).tolist()
        == expected
    )


def test_text_udf_sanitizes_null_and_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(NULL, CAST(X'61FF' AS string))) AS text")
    result_df = texts_df.select(apply_text_udf(list, pa.string(), col("text")))
    assert [text for (text,) in result_df.collect()] == ["", "a�"]

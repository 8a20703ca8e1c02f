"""Tests that word and shingle hashes are equal if and only if the underlying words are equal."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from revscope.llm.words import (
    tokenize_exact,
    tokenize_lowercase,
    tokenize_alphanumeric,
    shingles,
)
from tests.llm.corpus import lowercase_words, words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "\x00", "abcdefgh", " ", "\n", "\t", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


def assert_one_to_one(hashed, expected):
    assert hashed.sizes.tolist() == [len(row) for row in expected]
    pairs = set(zip(hashed.values.tolist(), (item for row in expected for item in row)))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_hashes_are_one_to_one(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    assert_one_to_one(tokenize_exact(column), [words_of(text) for text in texts])
    assert_one_to_one(
        tokenize_lowercase(column), [lowercase_words(text) for text in texts]
    )


@given(TEXTS, st.integers(1, 5))
@settings(database=None, deadline=None)
def test_shingle_hashes_are_one_to_one(texts, width):
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert_one_to_one(
        shingles(tokenize_exact(pa.array(texts, pa.string())), width), expected
    )


def test_tokenize_alphanumeric_ignores_case_and_unicode_punctuation():
    words = tokenize_alphanumeric(pa.array(["«Été»—“N°2”, x_y!", "été n 2 x y"]))
    assert words.row(0).tolist() == words.row(1).tolist()

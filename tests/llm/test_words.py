"""Test the batch tokenizer against regex-based reference implementations."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortscope.llm.words import NON_ALPHANUMERIC, WHITESPACE, Words
from tests.llm.corpus import EDGE_CASE_TEXTS, lower, plain_words, split_on_whitespace

TEXTS = st.lists(st.none() | st.text("aAbZ0 \n.\x00é🙂", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
@example(list(EDGE_CASE_TEXTS))
def test_tokens_match_regex_reference(texts):
    tokenizers = {
        WHITESPACE: lambda text: split_on_whitespace(lower(text)),
        NON_ALPHANUMERIC: plain_words,
    }
    for separators, tokenize in tokenizers.items():
        words = Words(pa.array(texts, pa.string()), separators)
        tokens = [word.decode() for word in words.spelled().to_pylist()]
        assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
            map(tokenize, texts)
        )
        assert len(set(zip(tokens, words.hashes()))) == len(set(tokens))
        assert len(set(words.hashes())) == len(set(tokens))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_match(texts, size):
    tokenized_texts = [split_on_whitespace(lower(text)) for text in texts]
    expected = [
        tuple(words[start : start + size])
        for words in filter(None, tokenized_texts)
        for start in range(max(1, len(words) - size + 1))
    ]
    hashes, counts = Words(pa.array(texts, pa.string()), WHITESPACE).shingles(size)
    assert counts.sum() == len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_with_reordered_chunks_have_different_hashes():
    first = "a" * 8 + "b" * 8 + "c" * 8
    second = "a" * 8 + "c" * 8 + "b" * 8
    assert len(set(Words(pa.array([first, second]), WHITESPACE).hashes())) == 2

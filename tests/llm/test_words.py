"""Tests for vectorized word tokenization against a pure Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.words import WORD_PATTERN, Words, iter_slices

PIECES = st.sampled_from(
    ["a", "B", "é", "É", "\0", " ", "\t", "\n", "\x0b", "\xa0", "字", "x" * 7, "y" * 64]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]
        for text in texts
    ]
    words = Words.between_blanks(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(row_words) for row_words in expected]
    all_words = [word for row_words in expected for word in row_words]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(TEXTS, st.integers(1, 100))
@settings(deadline=None)
def test_slices_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for row_slice in iter_slices(pa.array(texts, pa.string()), size)
        for text in texts[row_slice]
    ] == texts


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.normalized(pa.array(["«Ça VA», d'accord—42!", None, "漢字x"]))
    assert words.data.decode().split() == [
        "ça",
        "va",
        "d",
        "accord",
        "42",
        "漢",
        "字",
        "x",
    ]
    assert words.counts.tolist() == [5, 0, 3]

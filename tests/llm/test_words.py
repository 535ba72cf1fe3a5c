"""Test word splitting on Arrow buffers against plain Python."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimstrata.llm import tasks
from claimstrata.llm.words import Words


def to_word_lists(words: Words) -> list[list[bytes]]:
    flat_words = [
        words.data[s : s + n].tobytes() for s, n in zip(words.starts, words.lengths)
    ]
    return [flat_words[start:end] for start, end in pairwise(words.bounds)]


@given(st.lists(st.text("ab \n\té\0", max_size=40)))
@settings(deadline=None)
def test_verbatim_words_match_python_split_and_hash_uniquely(texts):
    words = Words.verbatim(pa.array(["cut off", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    assert to_word_lists(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_normalised_words_ignore_case_and_punctuation():
    (actual,) = to_word_lists(Words.normalised(pa.array(["“ÉTÉ”, it's 42…漢字"])))
    assert [word.decode() for word in actual] == ["été", "it", "s", "42", "漢", "字"]


def test_slices_preserve_values_and_order(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 8)
    chunks = tasks.iter_slices(pa.array(["abc", None, "d" * 20, "", "e", "fg"]))
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["abc", None, "d" * 20],
        ["", "e", "fg"],
    ]
    assert not list(tasks.iter_slices(pa.array([], pa.string())))

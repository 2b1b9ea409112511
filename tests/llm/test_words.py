"""Word arrays against the regular expression they stand for."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from newslens.llm.words import WORD, Words, window_hashes

TEXTS = st.lists(st.none() | st.text(alphabet="ab é\t\n\r\x0b\x85\xa0", max_size=12), max_size=8)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_words_and_hashes(texts):
    words = Words.of(pa.array(texts, pa.string()))
    hashes, raw = words.hashes(), words.data.tobytes()
    known: dict[str, int] = {}
    for row, text in enumerate(texts):
        own = range(words.first[row], words.first[row + 1])
        assert [raw[words.starts[i] : words.ends[i]].decode() for i in own] == re.findall(WORD, text or "")
        for i, word in zip(own, re.findall(WORD, text or "")):
            assert known.setdefault(word, hashes[i]) == hashes[i]
    assert len(set(known.values())) == len(known)


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 7))
def test_windows_are_equal_when_their_words_are(values, size):
    runs = window_hashes(np.array(values, np.uint64), size)
    words = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
    assert len(runs) == len(words)
    assert len(set(runs.tolist())) == len(set(words)) == len(set(zip(runs.tolist(), words)))

"""Suffix arrays against sorting every suffix."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from factorylens.llm.suffixes import suffix_array


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text("ab", max_size=60), st.text("abc", max_size=40), st.text(max_size=30)))
def test_order_of_all_suffixes(text):
    raw = text.encode()
    expected = sorted(range(len(raw)), key=lambda i: raw[i:])
    assert suffix_array(np.frombuffer(raw, np.uint8)).tolist() == expected


def test_long_runs_and_repeats():
    for raw in (b"a" * 3000, b"ab" * 1500, b"ba" * 1500, b"the same line\n" * 200):
        expected = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(np.frombuffer(raw, np.uint8)).tolist() == expected

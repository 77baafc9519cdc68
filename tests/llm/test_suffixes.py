from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citypulse.llm.suffixes import suffix_array


@settings(max_examples=1000, deadline=None)
@given(st.binary(max_size=40) | st.lists(st.sampled_from(b"ab"), max_size=60).map(bytes)
       | st.text("abc", max_size=6).map(lambda t: t.encode() * 9))
def test_order_matches_sorted_suffixes(text):
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected

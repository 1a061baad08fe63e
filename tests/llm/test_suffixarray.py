import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.suffixarray import suffix_array


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 9), max_size=60),
                 st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 9)).map(lambda x: x[0] * x[1])))
def test_matches_sorted_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected

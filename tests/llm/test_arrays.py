import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lagoa.llm.arrays import slice_by_bytes, dense_ranks, argsort_keys

KEY_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3))


@settings(max_examples=300, deadline=None, database=None)
@given(KEY_LISTS)
def test_argsort_and_dense_ranks_match_numpy_even_when_only_low_bits_differ(keys):
    keys = np.array(keys, np.int64)
    assert keys[argsort_keys(keys)].tolist() == sorted(keys)
    assert (
        dense_ranks(keys).tolist() == np.unique(keys, return_inverse=True)[1].tolist()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=30)), st.integers(1, 50))
def test_slices_are_non_empty_and_cover_every_text_once(texts, chunk_bytes):
    chunks = [
        texts[span]
        for span in slice_by_bytes(pa.array(texts, pa.string()), chunk_bytes)
    ]
    assert all(chunks) and sum(chunks, []) == texts

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from trolleyline.llm.arrays import HashTable, slices_by_size
from trolleyline.llm.ngram_counts import pack, unpack

KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 20)


@given(st.dictionaries(KEYS, st.integers(0, 1000)), st.lists(KEYS))
def test_hash_table_lookup_matches_dict(entries, extra_keys):
    table = HashTable(
        np.array([*entries], np.uint64), np.array([*entries.values()]), missing=-1
    )
    lookup_keys = [*extra_keys, *entries]
    assert table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_each_item_once_and_respect_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in slices_by_size(np.array(sizes, int), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < limit for batch in batches)


@given(st.lists(KEYS))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers

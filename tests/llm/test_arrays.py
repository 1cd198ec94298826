import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulab.llm.arrays import (
    BoundedCache,
    WordArray,
    to_byte_buffer,
    segment_sums,
    slices_by_size,
)
from tabulab.llm.tasks import combine_counts
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("ab \n\x0b\x1c\xa0é"), min_size=1)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_array_and_byte_buffer_handle_sliced_arrays(texts):
    sliced = pa.array(["left out", *texts])[1:]
    words, (data, offsets) = WordArray.of(sliced), to_byte_buffer(sliced)
    assert words.values.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert segment_sums(data, offsets).tolist() == [
        sum(text.encode()) for text in texts
    ]


def test_slices_cover_all_rows_without_splitting_oversized_rows():
    assert list(slices_by_size(np.array([4, 4, 30, 0, 1, 9]), 10)) == [
        slice(0, 3),
        slice(3, 6),
    ]
    assert list(slices_by_size(np.array([], int), 10)) == []


def test_cache_computes_each_key_once_and_evicts_only_when_full():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array(map(len, keys.to_pylist()), pa.int8())

    cache = BoundedCache(compute_lengths, max_bytes=40)
    for keys in (["a", "bb", "a"], ["bb", "ccc"], ["x" * 50], ["a"]):
        assert cache(pa.array(keys)).to_pylist() == list(map(len, keys))
    assert computed_keys == ["a", "bb", "ccc", "x" * 50, "a"]


def test_counts_are_merged_in_bounded_batches():
    batches = list(
        combine_counts([pa.table({"key": ["a", "b"], "n": [1, 2]})] * 5, max_rows=5)
    )
    assert [sorted(batch["n"].to_pylist()) for batch in batches] == [[3, 6], [2, 4]]

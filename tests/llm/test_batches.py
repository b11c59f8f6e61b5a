"""Property-based tests comparing the array helpers with plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.batches import chunk_by_size, rebatch_by_key
from starloom.llm.words import Words
from tests.llm.helpers import split_words

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(
    st.lists(st.text("ab é\x00\n\x0b\x1c", max_size=40), min_size=1), st.integers(0, 2)
)
def test_words_and_hashes_match_regex_split(texts, offset):
    words = Words.split(pa.array(texts).slice(offset))
    expected = [split_words(text) for text in texts[offset:]]
    flat_words = sum(expected, [])
    assert words.strings().to_pylist() == flat_words
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat_words, words.hashes().tolist())))
        == len(set(flat_words))
        == len(set(words.hashes().tolist()))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_chunks_cover_input_and_only_single_items_exceed_limit(sizes, limit):
    chunks = list(chunk_by_size(np.array(sizes), limit))
    assert [i for start, stop in chunks for i in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(
        sum(sizes[start:stop]) <= limit or stop - start == 1 for start, stop in chunks
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_never_split_between_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        group.tolist()
        for batch, offsets in rebatch_by_key(batches, "key")
        for group in np.split(batch["key"], offsets[1:-1])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]

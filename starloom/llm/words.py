"""Vectorized word splitting and 64-bit hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.batches import sizes_to_offsets, offsets_to_parent_indices

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, signs_apart: bool = False) -> Words:
        """Split texts on ASCII whitespace (space, tab, line feed, vertical tab, form feed and carriage return).

        With ``signs_apart``, each run of ASCII punctuation becomes a separate word.
        """
        data, text_offsets = utf8_bytes(texts)
        in_word = ~is_space(data)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        if signs_apart:
            is_punctuation = _IS_PUNCTUATION[data]
            is_continuation[1:-1] &= is_punctuation[1:] == is_punctuation[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_string_array(
            self.data[~is_space(self.data)], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks. The hashes are deterministic across processes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_offsets = sizes_to_offsets((self.ends - self.starts + 7) >> 3)
        word_indices = offsets_to_parent_indices(chunk_offsets)
        chunk_positions = np.arange(len(word_indices)) - chunk_offsets[word_indices]
        chunk_starts = self.starts[word_indices] + 8 * chunk_positions
        chunk_sizes = np.minimum(self.ends[word_indices] - chunk_starts, 8)
        chunks = uint64_view[chunk_starts] << (64 - 8 * chunk_sizes).astype(np.uint64)
        chunks += (8 * chunk_positions + chunk_sizes).astype(np.uint64) * _GOLDEN
        return np.add.reduceat(mix64(chunks), chunk_offsets[:-1])


def ngram_hashes(
    word_hashes: np.ndarray, doc_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of every word n-gram that lies within a single text."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    combined = word_hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= _GOLDEN
        combined += word_hashes[offset : offset + count]
    start_indices = np.flatnonzero(
        doc_indices[:count] == doc_indices[ngram_size - 1 : ngram_size - 1 + count]
    )
    return mix64(combined[start_indices]), start_indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and each text's offset. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)

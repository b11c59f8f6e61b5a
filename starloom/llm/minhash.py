"""Shingle sets, their MinHash signatures, and the tests that a pair of documents must pass to be linked.

The sequential test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (VLDB 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from starloom.llm.words import Words, mix64, ngram_hashes

SIGNATURE_BYTES = 256
BATCH_BYTES = 32

# A signature keeps one byte of each minimum, so two different minima agree this often.
_RANDOM_MATCH_PROBABILITY = 1 / 256

_HASH_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_BYTES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


class ShingleSets(NamedTuple):
    """For each text, the sorted and distinct 64-bit hashes of its shingles, laid end to end."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Shingle the words of texts with A to Z in lower case. Fewer words make one shingle, and none make none."""
        words = Words.split(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        owners = offsets_to_parent_indices(words.offsets)
        padded_offsets = sizes_to_offsets(
            np.where(counts > 0, np.maximum(counts, shingle_words), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[np.arange(len(owners)) + (padded_offsets - words.offsets)[owners]] = (
            words.hashes()
        )
        hashes, firsts = ngram_hashes(
            padded, offsets_to_parent_indices(padded_offsets), shingle_words
        )

        offsets = np.searchsorted(firsts, padded_offsets)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct = np.flatnonzero(is_new[:-1])
        return cls(hashes[distinct], np.searchsorted(distinct, offsets))

    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def lists(self) -> pa.ListArray:
        """The sets as a column of arrays of longs."""
        return to_list_array(self.offsets, self.hashes.view(np.int64))

    def between(self, start: int, stop: int) -> ShingleSets:
        """The sets of a range of the texts."""
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> list[bytes | None]:
        """A 128-bit digest of each whole set, or none for an empty one."""
        spans = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop]) if start < stop else None
            for start, stop in spans
        ]

    def signatures(self) -> np.ndarray:
        """One row of ``SIGNATURE_BYTES`` per set; two rows agree in a byte about as often as the sets are similar."""
        filled = np.flatnonzero(self.sizes())
        values = self.hashes.astype(np.uint32)
        starts = self.offsets[filled]
        permuted = np.empty_like(values)
        minima = np.empty((SIGNATURE_BYTES, len(filled)), np.uint32)
        for multiplier, row in zip(_HASH_MULTIPLIERS, minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(self.offsets) - 1, SIGNATURE_BYTES), np.uint8)
        signatures[filled] = mix64(minima.astype(np.uint64)).astype(np.uint8).T
        return signatures

    def shared_bits(self) -> np.ndarray:
        """One row of bits per set, with a column for each shingle that two or more of the sets hold."""
        _, shingle, holders = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = (holders > 1)[shingle]
        place = (np.cumsum(holders > 1) - 1)[shingle[is_shared]]
        bits = np.zeros(
            (len(self.offsets) - 1, np.count_nonzero(holders > 1) // 64 + 1), np.uint64
        )
        cells = offsets_to_parent_indices(self.offsets)[is_shared] * bits.shape[1] + (
            place >> 6
        )
        np.add.at(
            bits.reshape(-1), cells, np.uint64(1) << (place & 63).astype(np.uint64)
        )
        return bits


class SimilarityTest:
    """Decides whether two sets have a Jaccard similarity of at least ``threshold``.

    A pair at the threshold is missed with at most ``miss_probability``, and a more similar one far less
    often. Half of that is spent on banding and half on pruning. No pair below the threshold is linked.
    """

    def __init__(self, threshold: float, miss_probability: float):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the miss probability in (0, 1)."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self.band_bytes = _max_band_length(threshold, miss_probability / 2)
        self.min_matches = _min_matches(threshold, miss_probability / 2)

    def reaches(self, common, union):
        """Whether an intersection and a union of these sizes, as arrays or columns, are similar enough."""
        return common * self._threshold.denominator >= union * self._threshold.numerator

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Which pairs of rows remain plausible after each batch of their signatures has been compared."""
        batches = signatures.reshape(len(signatures), -1, BATCH_BYTES)
        alive = np.arange(len(left))
        matches = np.zeros(len(left), np.uint16)
        for batch, needed in enumerate(self.min_matches):
            if not len(alive):
                break
            agreed = batches[left[alive], batch] == batches[right[alive], batch]
            matches += np.bitwise_count(agreed.view(np.uint64)).sum(
                axis=1, dtype=np.uint16
            )
            alive = alive[matches >= needed]
            matches = matches[matches >= needed]
        return alive

    def links(
        self,
        sets: ShingleSets,
        signatures: np.ndarray,
        roots: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple]:
        """Pairs of ``roots`` that join all similar sets of different ``sides``, fewer pairs than there are sets.

        Sets that are connected already are not compared, so a group of near copies takes linear time.
        """
        roots, sizes, bits = roots.copy(), sets.sizes(), None
        for one in range(len(roots) - 1):
            others = one + np.flatnonzero(
                (roots[one:] != roots[one]) & (sides[one:] != sides[one])
            )
            others = others[
                self.survivors(signatures, np.full(len(others), one), others)
            ]
            if not len(others):
                continue
            bits = sets.shared_bits() if bits is None else bits
            common = np.bitwise_count(bits[others] & bits[one]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[others] + sizes[one] - common
            joined = roots[others[self.reaches(common, union)]]
            yield from ((int(roots[one]), root) for root in set(joined.tolist()))
            roots[np.isin(roots, joined)] = roots[one]


def _match_probability(similarity):
    return similarity + (1 - similarity) * _RANDOM_MATCH_PROBABILITY


def _max_band_length(threshold: float, miss_probability: float) -> int:
    """The longer the bands, the fewer dissimilar pairs share one."""
    for size in range(BATCH_BYTES, 0, -1):
        if (1 - _match_probability(threshold) ** size) ** (
            SIGNATURE_BYTES // size
        ) <= miss_probability:
            return size
    raise ValueError(
        "The signature is too short for so low a threshold and miss probability."
    )


def _min_matches(threshold: float, miss_probability: float) -> list[int]:
    """For each batch, the fewest matches so far at which a pair is kept.

    The prior on the similarity is uniform. With fewer matches, the posterior probability of its reaching the
    threshold has fallen below the prior one times the batch's share of ``miss_probability``.
    """
    steps = 4000
    similarity = (np.arange(steps) + 0.5) / steps
    reaches = similarity >= threshold - 1 / steps
    compared = range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)
    needed = []
    for count in compared:
        matches = np.arange(count + 1)[:, None]
        likelihood = _match_probability(similarity) ** matches * (
            1 - _match_probability(similarity)
        ) ** (count - matches)
        posterior = likelihood[:, reaches].sum(axis=1) / likelihood.sum(axis=1)
        needed.append(
            int(
                np.argmax(
                    posterior >= reaches.mean() * miss_probability / len(compared)
                )
            )
        )
    return needed

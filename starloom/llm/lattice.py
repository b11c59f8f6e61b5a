"""Sum over all subword segmentations of a batch of words, using the forward algorithm in log space."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from starloom.llm.batches import offsets_to_parent_indices, run_offsets


class PieceTrie:
    """Byte-level trie that finds all occurrences of vocabulary pieces in a batch of words, one level at a time."""

    def __init__(self, pieces: Sequence[bytes]):
        internal_nodes = {b""} | {
            piece[:length] for piece in pieces for length in range(len(piece))
        }
        leaves = set(pieces) - internal_nodes
        # State 0 is the dead state and state 1 is the root. Leaves come last and need no transition table row.
        state_by_prefix = {
            prefix: state
            for state, prefix in enumerate(
                [*sorted(internal_nodes), *sorted(leaves)], 1
            )
        }
        self._moves = np.zeros(
            (len(internal_nodes) + 1, 256), np.min_scalar_type(len(state_by_prefix))
        )
        for prefix, state in state_by_prefix.items():
            if prefix:
                self._moves[state_by_prefix[prefix[:-1]], prefix[-1]] = state
        self._piece_at = np.full(len(state_by_prefix) + 1, -1, np.int32)
        self._piece_at[[state_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def find(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and piece id of every match in ``data``.

        ``word_ends[i]`` is the exclusive end offset of the word containing byte ``i``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.ones(len(data), np.int32)
        matches = []
        length = 0
        while len(starts):
            states = self._moves[states, data[starts + length]]
            length += 1
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.int32),
                    piece_ids[matched],
                )
            )
            can_extend = (
                (states > 0)
                & (states < len(self._moves))
                & (starts + length < word_ends[starts])
            )
            starts = starts[can_extend]
            states = states[can_extend]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice with a node at each byte boundary of each word and an edge for each matching piece."""

    def __init__(
        self,
        trie: PieceTrie,
        log_probabilities: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ):
        """Build the lattice from ``data``, the concatenated bytes of non-empty words delimited by ``offsets``."""
        word_indices = offsets_to_parent_indices(offsets).astype(np.int32)
        starts, lengths, piece_ids = trie.find(data, offsets[1:][word_indices])
        depths = starts - offsets[word_indices[starts]]
        # Vectorize across words: each step processes all edges that start at the same offset within their word.
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._steps = run_offsets(depths[order])
        self._words = word_indices[starts[order]]
        self._sources = starts[order] + self._words
        self._targets = self._sources + lengths[order]
        self._pieces = piece_ids[order]
        self._weights = log_probabilities[self._pieces]
        self._vocabulary_size = len(log_probabilities)
        self._first_nodes = offsets[:-1] + np.arange(len(offsets) - 1)
        self._last_nodes = offsets[1:] + np.arange(len(offsets) - 1)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward()[self._last_nodes]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by ``word_counts``."""
        forward = self._forward()
        backward = self._sweep(
            self._last_nodes, self._targets, self._sources, self._steps[::-1]
        )
        edge_log_probs = (
            forward[self._sources] + self._weights + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last_nodes][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], self._vocabulary_size
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self._first_nodes, self._sources, self._targets, self._steps)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        log_probs = np.full(self._last_nodes[-1] + 1, -np.inf)
        log_probs[origins] = 0.0
        for bounds in pairwise(steps.tolist()):
            edges = slice(min(bounds), max(bounds))
            np.logaddexp.at(
                log_probs,
                targets[edges],
                log_probs[sources[edges]] + self._weights[edges],
            )
        return log_probs

"""Score documents by their likelihood under a subword unigram language model.

The model emits pieces independently until the end-of-sequence (EOS) token. A document's probability is the
sum over all its segmentations (Kudo, "Subword Regularization", ACL 2018). Text is normalized by lowercasing
ASCII letters and putting exactly one space before each word. Pieces never cross word boundaries, so the
sum factorizes by word, and each distinct word's lattice is evaluated only once per pass.

The vocabulary is fixed and comes from an existing SentencePiece file. Piece probabilities are initialized
from the file's scores and fitted to all training documents by expectation maximization (EM).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import Annotator, annotate, sum_arrays, iter_text_slices
from starloom.llm.lattice import Lattice, PieceTrie
from starloom.llm.tables import read_vocabulary_file
from starloom.llm.terms import MAX_BROADCAST_BYTES, count_terms, sum_over_terms
from starloom.llm.words import Words, utf8_bytes
from starloom.sources.scratch import materialize

EM_ITERATIONS = 2

# Additive smoothing for expected piece counts, so that every text has a nonzero probability.
_PSEUDO_COUNT = 0.01

# Logs are summed in fixed point (units of 1 / _SCALE), so scores do not depend on summation order.
_SCALE = 2**34

_SLICE_BYTES = 2**18


class PieceModel(NamedTuple):
    """Unigram model of UTF-8 encoded pieces with natural-log probabilities. Every single byte is also a piece."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    log_end: float

    @classmethod
    def from_weights(
        cls, pieces: list[bytes], weights: np.ndarray, eos_weight: float
    ) -> PieceModel:
        """Build a model by normalizing the weights into probabilities."""
        total = weights.sum() + eos_weight
        return cls(pieces, np.log(weights / total), math.log(eos_weight / total))


def load_piece_model(spark: SparkSession, model_file: str) -> PieceModel:
    """Load a ``PieceModel`` from a SentencePiece file.

    Unigram scores are log-probabilities. BPE scores are negated merge ranks, which are converted to
    probabilities using Zipf's law. Fallback bytes and EOS are initialized to the lowest piece probability.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary_file(spark, model_file)
    )
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    scores_are_ranks = bool((scores == np.round(scores)).all())
    weights = (
        1 / (1 + np.minimum(-scores, len(piece_ids)))
        if scores_are_ranks
        else np.exp(scores)
    )

    weight_by_piece = dict.fromkeys(
        (bytes([byte]) for byte in range(256)), weights.min()
    )
    for piece_id, weight in zip(piece_ids, weights):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        if b" " not in piece[1:]:
            weight_by_piece[piece] = weight
    return PieceModel.from_weights(
        list(weight_by_piece), np.array(list(weight_by_piece.values())), weights.min()
    )


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    is_training: Column | None = None,
    fitting_passes: int = EM_ITERATIONS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Fit the model on rows where ``is_training`` is true (default: all), then score every document.

    ``score`` is the document's log10 probability. If ``fitting_passes`` is 0, the model is used as given.
    ``base_score`` is a baseline from a unigram model with add-one smoothing, whose tokens are the words
    plus one EOS per document. ``n_tokens`` counts the document's tokens, ``n_known`` those seen in
    training, and ``train_tokens`` all training tokens.

    Null and empty texts are scored as EOS only. Long texts and words are never truncated. Duplicate rows each
    count in training and each appear in the output. Fitting is skipped if there are no training documents.
    The text column is dropped, existing columns with the output names are overwritten, and all others pass through.
    """
    is_training = F.lit(True) if is_training is None else is_training
    word_counts = materialize(
        count_terms(docs, text_column, _split_lowercase_words, is_training)
    )
    n_ends = docs.filter(is_training).count()
    n_words, n_distinct = word_counts.agg(
        F.sum("selected_count"), F.count_if(F.col("selected_count") > 0)
    ).first()
    for _ in range(fitting_passes if n_ends else 0):
        model = run_em_step(
            model,
            word_counts.filter("selected_count > 0").selectExpr(
                "term", "selected_count AS count"
            ),
            n_ends,
        )

    def make_scorer() -> Annotator:
        trie = PieceTrie(model.pieces)
        return lambda terms: {
            "log_likelihood": _build_lattice(trie, model, terms).log_likelihoods()
        }

    term_metrics = {
        "n_tokens": F.lit(1),
        "n_known": F.col("selected_count") > 0,
        "base_score": F.rint(F.log10(F.col("selected_count") + 1) * _SCALE),
        "score": F.rint(F.col("log_likelihood") / math.log(10) * _SCALE),
    }
    scored_terms = annotate(
        word_counts, "term", "log_likelihood double", make_scorer, _SLICE_BYTES
    )
    vocabulary = materialize(
        scored_terms.select(
            "term",
            "count",
            *(expr.cast("long").alias(name) for name, expr in term_metrics.items()),
        )
    )
    doc_totals = sum_over_terms(
        docs,
        text_column,
        _split_lowercase_words,
        vocabulary,
        list(term_metrics),
        max_broadcast_bytes,
    )

    train_tokens = (n_words or 0) + n_ends
    vocabulary_size = n_distinct + (n_ends > 0)
    n_tokens = F.col("n_tokens") + 1
    log_counts = F.col("base_score") / _SCALE + math.log10(n_ends + 1)
    return doc_totals.withColumns(
        {
            "n_tokens": n_tokens,
            "n_known": F.col("n_known") + int(n_ends > 0),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": log_counts
            - n_tokens * math.log10(train_tokens + vocabulary_size + 1),
            "score": F.col("score") / _SCALE + model.log_end / math.log(10),
        }
    )


def run_em_step(model: PieceModel, word_counts: DataFrame, n_ends: int) -> PieceModel:
    """Run one EM iteration over the distinct words (``term``, ``count``) of ``n_ends`` documents."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        trie = None
        for rows, terms in iter_text_slices(batches, "term", _SLICE_BYTES):
            trie = trie or PieceTrie(model.pieces)
            yield _build_lattice(trie, model, terms).expected_counts(
                rows.column("count").to_numpy()
            )

    weights = (
        sum_arrays(word_counts, len(model.pieces), compute_expected_counts)
        + _PSEUDO_COUNT
    )
    return PieceModel.from_weights(model.pieces, weights, n_ends + _PSEUDO_COUNT)


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    return words.strings(), words.offsets


def _build_lattice(trie: PieceTrie, model: PieceModel, words: pa.Array) -> Lattice:
    space_prefixed = pc.binary_replace_slice(words, 0, 0, " ")
    return Lattice(trie, model.log_probabilities, *utf8_bytes(space_prefixed))

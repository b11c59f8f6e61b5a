"""Test lattice likelihoods against brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.likelihood import (
    PieceModel,
    load_piece_model,
    run_em_step,
    score_likelihood,
)
from starloom.llm.queries import PIECE_FILE, read_corpus_table, tokenizer_path
from tests.llm.helpers import (
    create_df,
    lower_ascii,
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)

PIECES = [bytes([byte]) for byte in range(256)]
PIECES += [b" a", b" ab", b"ab", b"ba", b"aba", b"abab", "é".encode(), b" b\xc3"]
TOY_MODEL = PieceModel.from_weights(
    PIECES, np.random.default_rng(0).uniform(1, 50, len(PIECES)), 7.0
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def probability(pieces):
    return math.exp(TOY_MODEL.log_probabilities[pieces].sum())


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_score_sums_over_all_segmentations_of_full_text(spark, max_broadcast_bytes):
    texts = ["ABABA", "a\tab  bé ab\n", "ababab aba", "É", "", None]
    scored = score_likelihood(
        create_df(spark, enumerate(texts)), TOY_MODEL, None, 0, max_broadcast_bytes
    ).orderBy("doc_id")
    normalized = [
        "".join(f" {word}" for word in split_words(lower_ascii(text))).encode()
        for text in texts
    ]
    expected = [
        math.log10(
            sum(map(probability, enumerate_segmentations(data)))
            * math.exp(TOY_MODEL.log_end)
        )
        for data in normalized
    ]
    assert [row.score for row in scored.collect()] == pytest.approx(expected, abs=1e-8)


def test_em_step_weights_piece_counts_by_posterior(spark):
    word_counts = [("abab", 3), ("bé", 2), ("a", 1)]
    expected = np.full(len(PIECES), 0.01)
    for word, count in word_counts:
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for segmentation in segmentations:
            np.add.at(
                expected,
                segmentation,
                count
                * probability(segmentation)
                / sum(map(probability, segmentations)),
            )
    fitted = run_em_step(
        TOY_MODEL, create_df(spark, word_counts, "term string, count long"), n_ends=4
    )
    assert np.exp(fitted.log_probabilities) == pytest.approx(
        expected / (expected.sum() + 4.01)
    )


def test_word_model_matches_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_documents()
    tokens = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    train_counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if doc_id and doc_id % 2
        for token in doc_tokens
    )
    docs = add_conflicting_columns(
        create_df(spark, rows), "score", "n_tokens", "selected"
    ).withColumn("words", F.col("text"))
    scored = score_likelihood(
        docs,
        TOY_MODEL,
        F.col("doc_id") % 2 == 1,
        fitting_passes=1,
        max_broadcast_bytes=900,
    ).collect()

    assert len(scored) == len(rows)
    for row in scored:
        doc_tokens = tokens[rows.index((row.doc_id, row.words))]
        base_score = math.fsum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in doc_tokens
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            sum(t in train_counts for t in doc_tokens),
            train_counts.total(),
        )
        assert (
            row.base_score == pytest.approx(base_score, rel=1e-9)
            and -math.inf < row.score < 0
        )


def test_fitting_improves_held_out_likelihood(spark, small_snapshot):
    docs = read_corpus_table(spark, small_snapshot, "documents")
    model = load_piece_model(spark, tokenizer_path(PIECE_FILE))
    is_training = F.expr("doc_id % 4 > 0")
    assert np.exp(model.log_probabilities).sum() + math.exp(
        model.log_end
    ) == pytest.approx(1)
    before, after = (
        score_likelihood(docs, model, is_training, passes)
        .filter(~is_training)
        .agg(F.sum("score"))
        .first()[0]
        for passes in (0, 2)
    )
    assert before * 0.8 < after < 0

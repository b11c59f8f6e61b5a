"""Test quality metrics against a plain Python reference, and quality filtering on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from starloom.llm.quality import fit_log_ratios, score_quality
from starloom.llm.queries import read_corpus_table
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import (
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    repeated_ngram = "v w x y z "
    rows = [
        *make_edge_case_documents(),
        (1, f"{repeated_ngram}{generate_text(1, 40)} {repeated_ngram}"),
        (2, f"{repeated_ngram}{generate_text(1, 39)} {repeated_ngram}"),
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows), "N_WORDS", "kept", "first_slot"
    )
    scored = score_quality(docs, fit_log_ratios(docs, docs))
    assert to_multiset(scored.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert dict(scored.filter("doc_id < 3").select("doc_id", "kept").collect()) == {
        1: True,
        2: False,
    }
    assert "Exchange" not in get_physical_plan(scored)


def test_log_ratio_is_averaged_over_ngrams_and_reflects_counts(spark):
    raw = create_df(spark, [(0, "good"), (1, "bad")] * 20)
    trusted = create_df(spark, [(0, "good")] * 20)
    docs = create_df(spark, [(0, "good"), (1, "bad"), (2, "unseen"), (3, "good bad")])
    ratios = dict(
        score_quality(docs, fit_log_ratios(raw, trusted))
        .select("doc_id", "log_ratio")
        .collect()
    )
    good_ratio = np.log(0.01 + 0.99 * 25 / 15)
    bad_ratio = np.log(0.01 + 0.99 * 5 / 15)
    assert ratios == pytest.approx(
        {0: good_ratio, 1: bad_ratio, 2: 0, 3: (good_ratio + bad_ratio) / 3}
    )


def test_log_ratios_are_zero_when_either_corpus_is_empty(spark):
    docs = create_df(spark, [(1, generate_text(1, 30))])
    assert not fit_log_ratios(docs, docs.limit(0)).any()
    assert not fit_log_ratios(docs.limit(0), docs).any()


def test_filters_held_out_documents_by_quality(spark, medium_snapshot):
    docs = read_corpus_table(spark, medium_snapshot, "documents")
    labelled = docs.join(read_corpus_table(spark, medium_snapshot, "labels"), "doc_id")
    log_ratios = fit_log_ratios(docs, labelled.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out = score_quality(labelled.filter("doc_id % 2 = 1"), log_ratios).filter(
        "NOT base_failed"
    )
    retention_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1

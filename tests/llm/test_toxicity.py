"""Test toxicity scoring on held-out documents. The insults are synthetic."""

import pytest

from starloom.llm.queries import toxicity_scores
from starloom.llm.sampling import drop_near_duplicate_texts
from starloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import to_multiset, get_data_folder
from tests.llm.helpers import (
    read_corpus_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = "you Grobnik, vile snarfling!"
NON_TOXIC_ROWS = [(f"{generate_text(seed, 80)} you, vile!", 0) for seed in range(80)]
TOXIC_ROWS = [
    (f"{generate_text(seed, 40)} {INSULTS} {generate_text(-seed, 40)}", 1)
    for seed in range(100, 120)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        create_df(
            spark,
            [*NON_TOXIC_ROWS, *TOXIC_ROWS, (None, 0), (INSULTS, None), (INSULTS, 7)],
            LABELLED_SCHEMA,
        )
    )


def test_held_out_predictions_meet_recall_and_precision_targets(spark):
    folder = get_data_folder("sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_corpus_rows(folder, "labels")
    }
    held_out = toxicity_scores(spark, folder).filter("held_out").collect()
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_text = generate_text(2, 50_000)
    texts = [
        f"{generate_text(1, 30)} {INSULTS}",
        f"{long_text} {INSULTS * 3}",
        "snarflers and grobniks",
        long_text,
    ]
    scored = (
        score_toxicity(create_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 1, 1, 0]


def test_duplicate_toxic_examples_do_not_make_benign_words_toxic(spark):
    benign_text = generate_text(7, 100, "zo")
    duplicates = [(f"{benign_text} {INSULTS} copy{i % 50}", 1) for i in range(200)]
    model = fit_toxicity(
        create_df(spark, [*NON_TOXIC_ROWS, *TOXIC_ROWS, *duplicates], LABELLED_SCHEMA)
    )
    scored = score_toxicity(
        create_df(spark, enumerate([benign_text, f"{generate_text(8, 40)} {INSULTS}"])),
        model,
    )
    assert [row.predicted for row in scored.orderBy("doc_id").collect()] == [0, 1]


def test_exact_and_near_duplicates_are_weighted_as_one_text_per_label(spark):
    near_duplicates = [(f"{generate_text(1, 200)} copy{i}", 1) for i in range(30)]
    rows = [
        *near_duplicates * 3,
        (generate_text(1, 200), 0),
        *[(generate_text(2, 9), 0)] * 7,
        (None, 0),
        (None, 0),
    ]
    deduplicated = drop_near_duplicate_texts(
        create_df(spark, rows, "text string, label int")
    )
    assert dict(deduplicated.groupBy("label").sum("weight").collect()) == pytest.approx(
        {1: 1, 0: 3}
    )


def test_edge_case_rows_get_low_scores(spark, model):
    rows = make_edge_case_documents()
    scored = score_toxicity(
        add_conflicting_columns(create_df(spark, rows), "score", "peak_gain", "label"),
        model,
    ).collect()
    assert to_multiset(row[:2] for row in scored) == to_multiset(rows)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored)


@pytest.mark.parametrize("labelled", [[], [("only ordinary", 0)] * 3])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labelled):
    scored = score_toxicity(
        create_df(spark, [(1, INSULTS)]),
        fit_toxicity(create_df(spark, labelled, LABELLED_SCHEMA)),
    )
    assert scored.select("peak_gain", "predicted").first() == (0, 0)

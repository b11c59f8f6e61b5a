"""Test language identification on held-out, unknown-language and edge-case texts."""

import pytest

from starloom.llm.language import drop_rejected, fit_languages, identify_languages
from starloom.llm.queries import language_predictions
from starloom.llm.sampling import sample_per_label
from tests.helpers import to_multiset
from tests.llm.helpers import (
    read_corpus_rows,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TO_CYRILLIC = str.maketrans("kaiumtn", "каиумтн")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 5 + 3 * seed, language), language)
        for seed in range(40)
        for language in ("ka", "zo")
    ]
    cyrillic_rows = [
        (generate_text(seed, 60).translate(TO_CYRILLIC), "ka") for seed in range(12)
    ]
    invalid_rows = [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return fit_languages(
        create_df(spark, rows + cyrillic_rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_identifies_language_of_held_out_documents(spark, medium_snapshot):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_corpus_rows(medium_snapshot, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_corpus_rows(medium_snapshot, "labels")
        if row["quality"]
    }
    held_out = language_predictions(spark, medium_snapshot).filter("held_out").collect()
    assert 200 < len(held_out) < 300
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert not [
        row for row in held_out if row.rejected and row.doc_id in high_quality_ids
    ]


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, model):
    known = [
        generate_text(99, 50),
        generate_text(99, 50).translate(TO_CYRILLIC).upper(),
        generate_text(99, 3, "zo"),
    ]
    unknown = [
        "η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο",
        "which jumpy wizards why chew phlox by sixty",
    ]
    predictions = (
        identify_languages(create_df(spark, enumerate(known + unknown)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ["ka", "zo"]
    assert [row.lang_pred for row in predictions[:3]] == [
        "ka",
        "ka",
        "zo",
    ] and predictions[1].score > 0.9
    assert [row.rejected for row in predictions] == [False, False, False, True, True]


def test_edge_case_rows_get_valid_predictions(spark, model):
    rows = make_edge_case_documents()
    predictions = identify_languages(
        add_conflicting_columns(create_df(spark, rows), "score", "lang_pred"), model
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.n_letters == sum(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and row.lang_pred in (
            model.languages if has_letter else ["und"]
        )
        assert has_letter or (row.rejected and row.score == 0)


def test_drop_rejected_preserves_conflicting_columns(spark, model):
    docs = add_conflicting_columns(
        create_df(spark, [(1, generate_text(7, 40)), (2, None)]), "score", "rejected"
    )
    assert drop_rejected(docs, model).collect() == docs.filter("doc_id = 1").collect()


def test_ties_resolve_to_first_language_and_untrained_model_predicts_undetermined(
    spark,
):
    docs = create_df(spark, [("the same", "b"), ("the same", "a")], LABELLED_SCHEMA)
    assert to_multiset(
        identify_languages(docs, fit_languages(docs)).select("lang_pred")
    ) == {("a",): 2}
    untrained_predictions = identify_languages(docs, fit_languages(docs.limit(0)))
    assert to_multiset(untrained_predictions.select("lang_pred", "rejected")) == {
        ("und", False): 2
    }


def test_sample_is_bounded_deterministic_and_covers_all_labels(spark):
    rows = [
        *((f"text {n}", "varied") for n in range(200)),
        *[("one text", "copies")] * 200,
    ]
    labelled = create_df(spark, rows, "text string, label string")
    sample = sample_per_label(labelled, 5)
    assert dict(sample.groupBy("label").count().collect()) == {"varied": 5, "copies": 1}
    assert to_multiset(sample) == to_multiset(
        sample_per_label(labelled.repartition(3), 5)
    )

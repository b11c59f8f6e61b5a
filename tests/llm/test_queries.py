"""Test the corpus queries and pipeline on realistic, edge-case and empty corpora."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from starloom.llm import queries
from tests.helpers import STATEMENTS, assert_matches_sql, to_multiset
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.test_tokenizers import build_tiktoken_encoding

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.archive_round_trip,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_verdicts,
    queries.language_predictions,
    queries.token_counts,
    queries.encoding_round_trip,
    queries.personal_data_findings,
    queries.document_likelihoods,
    queries.toxicity_scores,
]
HELD_OUT_FOLDS = {
    queries.language_predictions: (4, 2),
    queries.document_likelihoods: (7, 2),
    queries.toxicity_scores: (5, 0),
}

BENCHMARK_ITEM = generate_text(500, 30)

# The email address and secret key are synthetic.
PII_TEXT = f'{generate_text(41, 80)} token = "0a1b2c3d4e5f60718293a4b5" jo@example.com'
TEXTS = {
    **{seed: generate_text(seed, 120) for seed in range(30)},
    30: generate_text(3, 120),
    31: generate_text(4, 120).upper() + " tail",
    40: f"{generate_text(40, 90)} {BENCHMARK_ITEM}",
    41: PII_TEXT,
    **dict(enumerate(EDGE_CASE_TEXTS, 50)),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "ka" if n < 41 else None, None, text and len(text) or None)
            for n, text in TEXTS.items()
        ],
        labels=[
            (1, 1, 0),
            (1, 1, 0),
            (2, None, 1),
            (50, 1, None),
            (None, 1, 1),
            (999, 0, 0),
        ],
        benchmark=[(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (2, "A B c"), (3, None)],
        pages=[(n, None, html) for n, html in enumerate(EDGE_CASE_TEXTS * 2)],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("corpus", ["small_snapshot", "odd_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    folder = request.getfixturevalue(corpus)
    assert (
        assert_matches_sql(query(spark, folder), folder, STATEMENTS[query.__name__]) > 0
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_row_per_document_without_nulls(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(TEXTS) and not any(
        None in tuple(row) for row in rows
    )
    if query in HELD_OUT_FOLDS:
        n_folds, held_out_fold = HELD_OUT_FOLDS[query]
        assert all(
            row.held_out
            == (zlib.crc32(str(row.doc_id).encode()) % n_folds == held_out_fold)
            for row in rows
        )


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_digests_are_computed_from_actual_outputs(spark, odd_corpus):
    token_ids = build_tiktoken_encoding().encode_ordinary(PII_TEXT)
    encoded = (
        queries.encoding_round_trip(spark, odd_corpus).filter("doc_id = 41").first()
    )
    assert encoded == (
        41,
        len(token_ids),
        sha256(" ".join(map(str, token_ids))),
        sha256(PII_TEXT),
    )

    email = f"email:{len(PII_TEXT) - 14}:{len(PII_TEXT)}"
    secret = f"secret:{len(PII_TEXT) - 40}:{len(PII_TEXT) - 16}"
    findings = (
        queries.personal_data_findings(spark, odd_corpus).filter("doc_id = 41").first()
    )
    assert findings == (41, 1, 0, 0, 0, sha256(email), f"{email},{secret}")


def test_pipeline_keeps_only_clean_documents(spark, odd_corpus):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, odd_corpus).collect()}
    redacted = f'{generate_text(41, 80)} token = "<SECRET>" <EMAIL>'
    assert {n: row.text for n, row in rows.items()} == {
        **{n: TEXTS[n] for n in range(30)},
        41: redacted,
    }
    assert rows[41].token_ids == build_tiktoken_encoding().encode_ordinary(
        redacted
    ) and rows[41].n_chars == len(redacted)
    assert all(row.round_trip_ok for row in rows.values())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_nulls_duplicates_and_extra_columns(
    spark, odd_corpus, name, stage
):
    docs = queries.read_corpus_table(spark, odd_corpus, "documents")
    null_id_docs = docs.filter("doc_id IN (1, 50)").replace([1, 50], None, ["doc_id"])
    docs = add_conflicting_columns(
        docs.union(docs.filter("doc_id = 0")).union(null_id_docs),
        "kept",
        "score",
        "spans",
        "label",
    )
    result = stage(spark, docs, odd_corpus)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "byte_bpe" or result.columns == docs.columns
    expected_count = 1 if name == "near_dedup" else 2
    assert to_multiset(result.filter("doc_id = 0").select("kept", "score")) == {
        ("mine", "mine"): expected_count
    }

"""Test that benchmark contamination is detected exactly, using only built-in Spark expressions."""

import re

import pytest

from starloom.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from starloom.llm.tables import MAX_BROADCAST_ROWS_CONF
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import (
    create_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

PASSAGE = generate_text(1, 20, "zo")
THIRTEEN_GRAM = " ".join(PASSAGE.split()[3:16])
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, THIRTEEN_GRAM),
    (9, THIRTEEN_GRAM),
    (3, "A b, c"),
    (4, "École"),
    (5, None),
    (6, "?!"),
    (None, "here"),
]
DOCUMENTS = [
    (1, f"Intro: {PASSAGE.upper().replace(' ', ' - ')}. End"),
    (2, f"{generate_text(2, 247)} {THIRTEEN_GRAM}"),
    (3, f"{generate_text(2, 248)} {THIRTEEN_GRAM}"),
    (4, " ".join(PASSAGE.split()[:12])),
    (5, "école a b"),
    (6, "(École) and A.B.C!"),
]


def compute_expected_contamination(doc_id, text):
    def tokenize(value):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value)))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_hits_match_brute_force(spark, benchmark, max_broadcast_bytes):
    rows = DOCUMENTS + make_edge_case_documents()
    docs = add_conflicting_columns(
        create_df(spark, rows), "words", "start", "n_hit", "item_id"
    )
    report = find_contamination(
        docs,
        add_conflicting_columns(benchmark, "length"),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in report.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        compute_expected_contamination(*row) for row in rows
    )
    assert {
        (2, 260, 13, (9, 10), True),
        (3, 261, 13, (9, 10), False),
        (4, 12, 0, (), False),
    } <= set(actual)


def test_plan_broadcasts_ngrams_and_has_no_python_udfs(spark, benchmark, cluster_like):
    plan = get_physical_plan(find_contamination(create_df(spark, DOCUMENTS), benchmark))
    assert (
        plan.count("BroadcastHashJoin") == 2
        and plan.count("Exchange hashpartitioning(doc_id") == 1
    )
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin", plan)


@pytest.mark.parametrize("max_broadcast_rows", ["1000", "0"])
def test_only_contaminated_documents_are_dropped(
    spark, benchmark, settings, cluster_like, max_broadcast_rows
):
    clean_rows = [
        (None, "clean"),
        (None, None),
        (1, "same id, other text"),
        (1, "same id, other text"),
        *DOCUMENTS[2:5],
    ]
    contaminated_rows = [*DOCUMENTS[:2], *[(None, PASSAGE)] * 5]
    docs = add_conflicting_columns(
        create_df(spark, clean_rows + contaminated_rows),
        "text_hash",
        "_doc_id",
        "_salt",
        "_document",
    )
    with settings({MAX_BROADCAST_ROWS_CONF: max_broadcast_rows}):
        decontaminated = drop_contaminated(docs, find_contamination(docs, benchmark))
    assert decontaminated.columns == docs.columns
    assert to_multiset(decontaminated) == to_multiset(
        (*row, *["mine"] * 5) for row in clean_rows
    )


def test_removes_hit_spans_and_preserves_remaining_text(spark, benchmark):
    docs = add_conflicting_columns(
        create_df(spark, [DOCUMENTS[0], *DOCUMENTS[4:], (7, None), (8, PASSAGE)]),
        "spans",
        "pieces",
    )
    cleaned = remove_hit_spans(docs, find_contamination(docs, benchmark))
    assert cleaned.columns == docs.columns
    texts = dict(cleaned.select("doc_id", "text").collect())
    assert texts == {1: "Intro: End", 5: "école a b", 6: "(and ", 7: None, 8: ""}


def test_removes_many_hit_spans_from_long_text(spark, benchmark):
    docs = create_df(spark, [(1, "a b c keep " * 100_000)])
    assert (
        remove_hit_spans(docs, find_contamination(docs, benchmark)).first().text
        == "keep " * 100_000
    )


def test_empty_benchmark_produces_no_hits(spark, benchmark):
    assert to_multiset(
        find_contamination(create_df(spark, DOCUMENTS), benchmark.limit(0)).select(
            "n_hit"
        )
    ) == {(0,): 6}

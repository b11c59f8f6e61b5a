"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.crowded_buckets import split_skewed_buckets
from starloom.llm.minhash import (
    BATCH_BYTES,
    SIGNATURE_BYTES,
    ShingleSets,
    SimilarityTest,
)
from starloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starloom.llm.tables import MAX_BROADCAST_ROWS_CONF
from tests.helpers import to_multiset
from tests.llm.helpers import (
    create_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def shingles_of(text):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compute_expected_groups(rows, threshold):
    shingle_sets, group_ids = [shingles_of(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    doc_ids_by_group = {
        g: [
            doc_id
            for (doc_id, _), group_id in zip(rows, group_ids)
            if group_id == g and doc_id is not None
        ]
        for g in group_ids
    }
    return [
        (
            row[0],
            len(shingles),
            min(doc_ids_by_group[g], default=None),
            group_ids.count(g),
        )
        for row, shingles, g in zip(rows, shingle_sets, group_ids)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_overlapping_texts():
    """Build variants above and below the threshold, a chain of near-duplicates, and texts with a shared prefix."""
    variants = [
        apply_random_edits(generate_text(1, 150), seed, seed % 5) for seed in range(60)
    ]
    variants_without_original = [
        apply_random_edits(generate_text(2, 170), seed, 1 + seed % 3)
        for seed in range(30)
    ]
    chain = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    shared_prefix_texts = [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 140)
    ]
    texts = variants + variants_without_original + chain + shared_prefix_texts
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def get_duplicate_groups(docs, *args, **kwargs):
    report = find_near_duplicates(docs, *args, **kwargs)
    return to_multiset(
        report.select("doc_id", "n_shingles", "component_id", "component_size")
    )


def test_groups_match_brute_force(spark):
    rows = (
        make_overlapping_texts()
        + make_edge_case_documents()
        + [(2000, "ONE"), (2001, "one\n"), (None, "One"), (2002, "Öne")]
    )
    assert get_duplicate_groups(
        add_conflicting_columns(create_df(spark, rows), "node", "signature", "kept")
    ) == to_multiset(compute_expected_groups(rows, 0.8))


def test_splitting_buckets_into_small_blocks_preserves_groups(
    spark, settings, cluster_like
):
    rows = make_overlapping_texts()
    with settings({MAX_BROADCAST_ROWS_CONF: "0"}):
        assert get_duplicate_groups(
            create_df(spark, rows), 0.85, block_documents=2
        ) == to_multiset(compute_expected_groups(rows, 0.85))


def get_candidate_pairs_after_split(spark, texts, roots, max_rare_frequency):
    """Put all texts in one bucket, split it, and return the pairs that still share a bucket."""
    rows = [
        (0, node, root, len(shingles_of(text)))
        for node, (root, text) in enumerate(zip(roots, texts))
    ]
    members = create_df(
        spark, rows, "bucket long, node long, root long, n_shingles long"
    )
    node_texts = create_df(spark, enumerate(texts), "node long, text string")
    sub_buckets = split_skewed_buckets(
        members, node_texts, SimilarityTest(0.8, 1e-5), 5, max_rare_frequency
    )
    buckets = sub_buckets.groupBy("bucket").agg({"node": "collect_list"}).collect()
    return {pair for _, nodes in buckets for pair in combinations(sorted(nodes), 2)}


def test_shared_template_produces_fewer_candidate_pairs_than_texts(spark):
    pages = [
        f"{generate_text(1, 150)} {generate_text(seed, 30 + seed % 40)}"
        for seed in range(100, 400)
    ]
    known_duplicates = [f"{page} again" for page in pages[100:]]
    texts = [*pages, *known_duplicates, f"{pages[7]} again"]
    roots = [*range(300), *range(100, 300), 500]
    candidate_pairs = get_candidate_pairs_after_split(spark, texts, roots, 8)
    assert (7, 500) in candidate_pairs and len(candidate_pairs) < len(texts)
    assert all(
        shingles_of(texts[a]) & shingles_of(texts[b])
        > shingles_of(generate_text(1, 150))
        for a, b in candidate_pairs
    )


@pytest.mark.parametrize("most_rare_holders", [1, 5, 1000])
def test_splitting_skewed_bucket_preserves_similar_pairs(spark, most_rare_holders):
    numbers = [str(number) for number in range(104)]
    texts = [
        *(text for _, text in make_overlapping_texts()),
        " ".join(numbers),
        " ".join(numbers[:84]),
    ]
    shingle_sets = enumerate(map(shingles_of, texts))
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    }
    assert (len(texts) - 2, len(texts) - 1) in similar_pairs
    assert similar_pairs <= get_candidate_pairs_after_split(
        spark, texts, range(len(texts)), most_rare_holders
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    numbers = [str(number) for number in range(300)]
    at_threshold = [(1, " ".join(numbers[:104])), (2, " ".join(numbers[:84]))]
    below_threshold = [(3, " ".join(numbers[150:254])), (4, " ".join(numbers[150:233]))]
    edge_cases = [
        *[(5, "copy")] * 3,
        (6, "Copy"),
        (None, "COPY"),
        *[(None, "unnamed")] * 2,
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs = add_conflicting_columns(
        create_df(spark, at_threshold + below_threshold + edge_cases),
        "kept",
        "document",
        "place",
    )
    deduplicated = drop_near_duplicates(docs, find_near_duplicates(docs))
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in [1, 3, 4, 5, None, 7, 7, 8]
    )


def test_signature_match_rate_estimates_jaccard_similarity():
    texts = [
        text
        for seed in range(200)
        for text in (
            generate_text(seed, 120),
            apply_random_edits(generate_text(seed, 120), seed, 3),
        )
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures()
    pairs = [(shingles_of(a), shingles_of(b)) for a, b in zip(texts[::2], texts[1::2])]
    similarity = np.array([len(a & b) / len(a | b) for a, b in pairs])
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - similarity
    z_scores = errors / np.sqrt(similarity * (1 - similarity) / SIGNATURE_BYTES)
    assert abs(z_scores.mean()) < 0.25 and 0.8 < z_scores.std() < 1.2


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-5, 1e-8])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_false_negative_rate_at_threshold_is_bounded(threshold, miss_probability):
    similarity_test = SimilarityTest(threshold, miss_probability)
    p_match = threshold + (1 - threshold) / 256
    batch_pmf = [
        comb(BATCH_BYTES, k) * p_match**k * (1 - p_match) ** (BATCH_BYTES - k)
        for k in range(BATCH_BYTES + 1)
    ]
    survival_probs = np.ones(1)
    false_negative_rate = (1 - p_match**similarity_test.band_bytes) ** (
        SIGNATURE_BYTES // similarity_test.band_bytes
    )
    for min_matches in similarity_test.min_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        false_negative_rate += survival_probs[:min_matches].sum()
        survival_probs[:min_matches] = 0
    assert false_negative_rate <= miss_probability


def test_dissimilar_candidates_are_pruned_by_signature():
    texts = [
        generate_text(1, 200),
        *(
            apply_random_edits(generate_text(1, 200), seed, 1 if seed < 5 else 20)
            for seed in range(50)
        ),
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures()
    survivors = SimilarityTest(0.85, 1e-5).survivors(
        signatures, np.zeros(50, int), np.arange(1, 51)
    )
    assert survivors.tolist() == [0, 1, 2, 3, 4]

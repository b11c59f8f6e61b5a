"""Test fuzzy matching and connected components against brute-force implementations."""

import random
from functools import cache
from itertools import combinations

import pytest

from starloom.operators.graph import connected_components
from starloom.operators.matching import find_fuzzy_matches
from tests.helpers import to_multiset


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def compute_component_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_fuzzy_matches_agree_with_brute_force(spark):
    rng = random.Random(2)

    def generate_name():
        return "".join(rng.choices("aé😀", k=rng.randint(0, 3)))

    names = {person_id: (generate_name(), generate_name()) for person_id in range(80)}
    names |= dict.fromkeys(range(80, 88), ("aa", "é"))
    blocking_keys = {
        person_id: set(rng.sample([1, 2, 3], rng.randint(1, 2))) for person_id in names
    }
    rows = [
        (person_id, key, *names[person_id])
        for person_id in names
        for key in blocking_keys[person_id]
    ]
    rows += [(None, 1, "aa", "é"), (90, None, "aa", "é"), (91, 1, None, "é")]
    candidate_pairs = (
        (a, b) for a, b in combinations(names, 2) if blocking_keys[a] & blocking_keys[b]
    )
    distances = (
        (a, b, sum(map(edit_distance, names[a], names[b]))) for a, b in candidate_pairs
    )
    expected = [match for match in distances if match[2] <= 1]

    people_df = spark.createDataFrame(
        rows, "id long, born int, given string, family string"
    )
    matches = find_fuzzy_matches(people_df, "id", "born", ["given", "family"])
    assert {distance for _, _, distance in expected} == {0, 1}
    assert to_multiset(matches.pairs(tile_size=2)) == to_multiset(expected)
    assert compute_component_roots(
        matches.links().collect()
    ) == compute_component_roots(match[:2] for match in expected)


@pytest.mark.parametrize("edges_per_block", [1, 1000])
def test_connected_components_handles_chains_hubs_and_cycles(
    spark, settings, edges_per_block
):
    chain = random.Random(4).sample(range(100, 200), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, spoke) for spoke in range(300, 330)),
        *[(1, 2), (2, 3), (3, 1), (2, 1), (3, -(2**63))],
        (7, 7),
    ]
    with settings(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)}
    ):
        edges_df = spark.createDataFrame([*edges, (None, 5)], "a long, b long")
        assert to_multiset(
            connected_components(edges_df, edges_per_block)
        ) == to_multiset(compute_component_roots(edges).items())

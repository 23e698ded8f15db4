from __future__ import annotations

from itertools import pairwise
from random import Random

from tablescribe.operators.aliases import character_aliases
from tablescribe.operators.components import connected_components
from tests.support import collect_sorted_rows, table


def _compute_expected_roots(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_handles_long_chains_hubs_loops_and_duplicate_edges(spark):
    rng = Random(0)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    hub_edges = [(150, node) for node in range(100, 200)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges[:10]
    assert collect_sorted_rows(
        connected_components(table(spark, "a int, b int", edges))
    ) == _compute_expected_roots(edges)


def test_aliases_link_spellings_at_edit_distance_one_within_campaign(spark):
    mentions = [
        ("x", "Mira"),
        ("x", " mira"),
        ("x", "mirra"),
        ("x", "irra"),
        ("x", "imra"),
        ("x", "mria"),
        (None, "miro"),
    ]
    aliases = character_aliases(
        table(spark, "campaign string, character string", mentions)
    )
    assert collect_sorted_rows(
        aliases, "campaign", "spelling", "main_name", "group_events"
    ) == [
        (None, "miro", "miro", 1),
        ("x", "imra", "mira", 5),
        ("x", "irra", "mira", 5),
        ("x", "mira", "mira", 5),
        ("x", "mirra", "mira", 5),
        ("x", "mria", "mria", 1),
    ]

"""Test chain traversal, connected components and set overlaps against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from bellwright.operators import overlaps
from bellwright.operators.chains import (
    descendant_counts,
    find_farthest_mark,
    find_cycles,
    find_last_flagged,
)
from bellwright.operators.coincidence import similar_groups
from bellwright.operators.components import connected_components
from bellwright.operators.overlaps import find_overlapping_pairs
from bellwright.workspace import stage
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def parents() -> dict[str, str | None]:
    """Parent links: a long chain, cycles that do and don't divide the jump sizes, random trees."""
    rng = random.Random(3)
    names = [f"n{i}" for i in range(1000)]
    rng.shuffle(names)
    parent_by_node = {}
    cycles = [(length, True) for length in (1, 2, 3, 4, 16, 17, 70)]
    for length, is_cycle in [(1, False), (270, False), *cycles]:
        chain = [names.pop() for _ in range(length)]
        parent_by_node |= dict(pairwise([*chain, chain[0] if is_cycle else None]))
    tail = [names.pop() for _ in range(80)]
    parent_by_node |= dict(pairwise([*tail, chain[5]]))
    for name in names:
        parent_by_node[name] = rng.choice(list(parent_by_node)[250:])
    return parent_by_node


def is_flagged(name: str) -> bool:
    return name.endswith("3")


@pytest.fixture(scope="module")
def nodes(spark, parents):
    rows = [(name, parent, is_flagged(name)) for name, parent in parents.items()]
    return stage(
        spark.createDataFrame(rows, "name STRING, parent STRING, flagged BOOLEAN")
    )


@pytest.fixture(scope="module")
def walks(parents) -> dict[str, list[str]]:
    """Each node's path through its ancestors, ending at the root or just before a node repeats."""
    chains = {name: [name] for name in parents}
    for chain in chains.values():
        while parents[chain[-1]] not in (None, *chain):
            chain.append(parents[chain[-1]])
    return chains


def test_finds_chain_roots(nodes, parents, walks):
    expected = [
        (
            (name, True, None, None)
            if parents[walk[-1]]
            else (name, False, walk[-1], len(walk) - 1)
        )
        for name, walk in walks.items()
    ]
    assert collect_multiset(
        find_farthest_mark(nodes.selectExpr("*", "name AS mark"))
    ) == Counter(expected)


def test_finds_cycles(nodes, parents, walks):
    expected = [
        (name, min(walk), walk.index(min(walk)))
        for name, walk in walks.items()
        if parents[walk[-1]] == name
    ]
    assert collect_multiset(find_cycles(nodes)) == Counter(expected)


def test_finds_last_flagged_nodes(nodes, walks, tiny_segments):
    expected = []
    for name, walk in walks.items():
        flagged = [(node, i) for i, node in enumerate(walk) if is_flagged(node)] or [
            (None, None)
        ]
        expected.append((name, *flagged[-1]))
    assert collect_multiset(find_last_flagged(nodes)) == Counter(expected)


def test_counts_descendants(nodes, walks, tiny_segments):
    descendants_by_node = defaultdict(dict)
    for name, walk in walks.items():
        for distance, node in enumerate(walk[1:], 1):
            descendants_by_node[node][name] = distance
    expected = [
        (
            name,
            len(subtree),
            sum(map(is_flagged, subtree)),
            max(subtree.values(), default=0),
        )
        for name in walks
        for subtree in [descendants_by_node[name]]
    ]
    assert collect_multiset(descendant_counts(nodes)) == Counter(expected)


def test_connected_components_of_paths_stars_and_cliques(spark, tiny_segments):
    names = [f"n{i:03d}" for i in range(230)]
    random.Random(5).shuffle(names)
    path = names[:70]
    star = sorted(names[70:220])
    clique = names[220:]
    edges = [
        *pairwise(path),
        *((leaf, star[-1]) for leaf in star[:-1]),
        *combinations(clique, 2),
    ]
    df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "name_a STRING, name_b STRING"
    )
    expected = [
        (name, min(component))
        for component in (path, star, clique)
        for name in component
    ]
    assert collect_multiset(connected_components(stage(df))) == Counter(expected)


def stage_set_members(spark, sets: dict[str, set[int]]):
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    return stage(spark.createDataFrame(rows, "name STRING, element INT"))


@pytest.mark.parametrize(
    "min_shared, small_crowd", [(3, 1000), (3, 12), (2, 1), (4, 1)]
)
def test_overlapping_pairs_match_brute_force_for_both_strategies(
    spark, min_shared, small_crowd
):
    rng = random.Random(9)
    weights = [1 / rank for rank in range(1, 201)]
    sets = {
        f"s{i}": set(
            rng.choices(range(200), weights, k=rng.choice([1, 3, 5, 8, 8, 12, 60]))
        )
        for i in range(450)
    }
    sets["everywhere"] = set(range(200))
    all_pairs = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    actual = find_overlapping_pairs(
        stage_set_members(spark, sets), min_shared, small_crowd
    )
    assert collect_multiset(actual) == Counter(
        pair for pair in all_pairs if pair[2] >= min_shared
    )


def test_two_elements_common_to_all_sets_add_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    count_cooccurrences = overlaps._count_meetings

    def spy_count_cooccurrences(members):
        candidate_counts.append(count_cooccurrences(members).count())
        return count_cooccurrences(members)

    monkeypatch.setattr(overlaps, "_count_meetings", spy_count_cooccurrences)
    sets = {f"s{i:04d}": {-1, -2, max(i, 1)} for i in range(3000)}
    assert collect_multiset(
        find_overlapping_pairs(stage_set_members(spark, sets), 3)
    ) == Counter([("s0000", "s0001", 3)])
    assert sum(candidate_counts) == 1


def test_screen_wide_trips_form_one_group_without_pairwise_join(spark):
    """The last 10,000 alarms also trip, but have too many unique minutes to match any other."""
    unique_minutes_expr = "if(id < 100000, array(), sequence(20 * id, 20 * id + 19))"
    minutes = spark.range(110_000).selectExpr(
        "string(id) AS name",
        "'/' AS screenpath",
        f"explode(array(1L, 2L, 3L) || {unique_minutes_expr}) AS minute",
    )
    groups = (
        similar_groups(minutes, 3, 0.25)
        .groupBy("group_name", "group_size", "links")
        .count()
    )
    assert groups.collect() == [("0", 100_000, 99_999, 100_000)]

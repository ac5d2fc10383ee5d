"""Tests for graph algorithms against Python references, on graphs with hubs and long chains."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import pytest

from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows
from tests.costs import measured
from tillwatch.operators.graphs import arrivals
from tillwatch.operators.graphs import communities as louvain
from tillwatch.operators.graphs.communities import detect_communities
from tillwatch.operators.graphs.components import connected_components
from tillwatch.operators.graphs.cycles import find_three_cycles
from tillwatch.operators.graphs.pagerank import pagerank
from tillwatch.operators.skew import GROUP_ROWS_SETTING
from tillwatch.session import overriding

EDGE_SCHEMA = "src string, dst string"


def generate_random_edges(
    rng: Random, num_nodes: int, max_edges: int
) -> list[tuple[str, str]]:
    """Return distinct random edges without self-loops, many of them incident to a single hub."""
    nodes = [f"n{i:03d}" for i in range(num_nodes)] + ["hub"] * (num_nodes // 3)
    sampled_edges = {tuple(rng.choices(nodes, k=2)) for _ in range(max_edges)}
    return sorted((src, dst) for src, dst in sampled_edges if src != dst)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample([f"c{i:03d}" for i in range(200)], 200)
    leaves = [f"s{i:02d}" for i in range(50)]
    edges = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("s07", "star"),
        ("x", "x"),
    ]
    expected = dict.fromkeys(chain, "c000") | dict.fromkeys(["star", *leaves], "s00")
    assert collect_sorted_rows(
        connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ) == sorted(expected.items())


def test_pagerank_matches_power_iteration(spark, whole_and_divided):
    rng = Random(0)
    edges = [
        (src, dst, rng.uniform(1, 100))
        for src, dst in generate_random_edges(rng, 40, 70)
    ]
    out_weights = Counter()
    nodes = {node for edge in edges for node in edge[:2]}
    for src, _, weight in edges:
        out_weights[src] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(ranks[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for src, dst, weight in edges:
            contributions[dst] += ranks[src] * weight / out_weights[src]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    result = pagerank(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight double"),
        iterations=7,
        damping=0.85,
    )
    assert dict(collect_sorted_rows(result)) == pytest.approx(ranks, rel=1e-12)


def test_finds_each_three_cycle_exactly_once(spark):
    rng = Random(0)
    edges_by_day = {day: set(generate_random_edges(rng, 15, 110)) for day in (1, 2)}
    expected = [
        (day, [a, b, c])
        for day, pairs in edges_by_day.items()
        for a, b, c in permutations(sorted({src for src, _ in pairs}), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= pairs
    ]
    edges = [(*pair, day) for day, pairs in edges_by_day.items() for pair in pairs]
    cycles_df = find_three_cycles(
        make_df(spark, edges, f"{EDGE_SCHEMA}, day int"), ["day"]
    )
    canonical_cycles = [
        (day, min(nodes[shift:] + nodes[:shift] for shift in range(3)))
        for day, nodes in cycles_df.select("day", "legs.src").collect()
    ]
    assert len(expected) > 20 and sorted(canonical_cycles) == expected


@pytest.mark.parametrize(
    ("plain_steps", "length"), [(arrivals.PLAIN_STEPS, 4), (0, 60)]
)
def test_earliest_arrivals_require_strictly_increasing_times(
    spark, monkeypatch, plain_steps, length
):
    monkeypatch.setattr(arrivals, "PLAIN_STEPS", plain_steps)
    rng = Random(0)
    edges = [
        (*pair, at(rng.randrange(12)))
        for pair in generate_random_edges(rng, 40, 90) * 2
    ]
    edges += [(f"c{i}", f"c{i + 1}", at(i + 1)) for i in range(length)]
    edges += [(f"c{length}", "same second", at(length)), ("c2", "too early", at(1))]
    seeds = [("c0", at(0)), ("hub", at(6)), ("n001", at(0))]
    arrival_times = dict(seeds)
    for src, dst, time in sorted(edges, key=lambda edge: edge[2]):
        if src in arrival_times and arrival_times[src] < time:
            arrival_times[dst] = min(time, arrival_times.get(dst, time))
    result = arrivals.compute_earliest_arrivals(
        make_df(spark, [*seeds, ("hub", at(9))], "node string, time timestamp"),
        make_df(spark, edges, f"{EDGE_SCHEMA}, time timestamp"),
    )
    assert dict(collect_sorted_rows(result)) == arrival_times


def test_detects_planted_communities_despite_shared_hub(spark):
    planted = [{f"{prefix}{i}" for i in range(8)} for prefix in "abcdef"]
    edges = [
        (*pair, 3) for members in planted for pair in combinations(sorted(members), 2)
    ]
    edges += [(min(left), max(right), 1) for left, right in pairwise(planted)]
    edges += [(member, "hub", 4) for members in planted for member in members]
    detected = defaultdict(set)
    for node, community in collect_sorted_rows(
        detect_communities(make_df(spark, edges, f"{EDGE_SCHEMA}, weight long"))
    ):
        if node != "hub":
            detected[community].add(node)
    assert sorted(detected.values(), key=min) == planted


def test_long_chain_with_unrelated_edges_converges_quickly_and_prunes_each_step(
    spark, monkeypatch
):
    original_follow = arrivals._follow
    edge_counts = []

    def follow_spy(hops, reached):
        edge_counts.append(hops.count())
        return original_follow(hops, reached)

    monkeypatch.setattr(arrivals, "PLAIN_STEPS", 0)
    monkeypatch.setattr(arrivals, "_follow", follow_spy)
    edges = [(f"c{n}", f"c{n + 1}", at(2 * n + 2)) for n in range(24)]
    edges += [(f"other{n}", f"c{n + 1}", at(2 * n + 3)) for n in range(24)]
    result = arrivals.compute_earliest_arrivals(
        make_df(spark, [("c0", at(0))], "node string, time timestamp"),
        make_df(spark, edges, f"{EDGE_SCHEMA}, time timestamp"),
    )
    assert dict(collect_sorted_rows(result)) == {f"c{n}": at(2 * n) for n in range(25)}
    edges_per_step = edge_counts[::2]
    assert len(edges_per_step) <= 5 and all(
        prev > curr for prev, curr in pairwise(edges_per_step)
    )


def test_louvain_adds_levels_while_modularity_improves(spark):
    # The ring's edge weights decrease at each level, so each level can only merge pairs.
    num_nodes = 1024
    edges = [
        (str(n - 1), str(n % num_nodes), 100 - (n & -n).bit_length())
        for n in range(1, num_nodes + 1)
    ]
    communities_df = detect_communities(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight long")
    )
    labels = dict(collect_sorted_rows(communities_df))
    total_weight = sum(weight for *_, weight in edges)
    degree_fractions = Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            degree_fractions[labels[node]] += weight / (2 * total_weight)
    internal_fraction = (
        sum(weight for src, dst, weight in edges if labels[src] == labels[dst])
        / total_weight
    )
    # The optimal partition (32 arcs) has modularity 0.939. Three levels of pairwise merges give 0.870.
    assert (
        internal_fraction - sum(fraction**2 for fraction in degree_fractions.values())
        > 0.93
    )


def test_louvain_sweep_shuffles_edges_once_with_broadcast_disabled(spark, monkeypatch):
    original_assess = louvain._assessed
    shuffle_counts = []

    def assess_spy(graph, labels):
        with measured(spark) as metrics:
            result = original_assess(graph, labels)
        shuffle_counts.append(metrics.shuffled)
        return result

    monkeypatch.setattr(louvain, "_assessed", assess_spy)
    num_nodes = 60
    edges = [(str(src), str(dst), 1) for src, dst in combinations(range(num_nodes), 2)]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        detect_communities(
            make_df(spark, edges, f"{EDGE_SCHEMA}, weight long"), min_gain=0.01
        )
    assert num_nodes**2 <= max(shuffle_counts) < 1.5 * num_nodes**2


def test_splitting_hub_across_tasks_preserves_communities(spark):
    groups = [[f"{prefix}{i}" for i in range(5)] for prefix in "abc"]
    edges = [(*pair, 3) for members in groups for pair in combinations(members, 2)]
    edges += [(member, "hub", 1) for members in groups for member in members]
    edges_df = make_df(spark, edges, f"{EDGE_SCHEMA}, weight long")
    with overriding(spark, {GROUP_ROWS_SETTING: "6"}):
        split_result = collect_sorted_rows(detect_communities(edges_df, min_gain=0.05))
    assert split_result == collect_sorted_rows(
        detect_communities(edges_df, min_gain=0.05)
    )

"""Chain resolution, connected components and blockwise correlations match brute-force results."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest

from fillgate.operators.correlation import correlation_edges, pairwise_correlations
from fillgate.operators.graphs import resolve_chain_ends, connected_components
from tests.comparing import assert_rows_equal, collect_rows


def find_terminal_node(successors, node):
    visited = []
    while node in successors and node not in visited:
        visited.append(node)
        node = successors[node]
    return min(visited[visited.index(node) :]) if node in visited else node


def find_component_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


@pytest.mark.parametrize("seed", [0, 1])
def test_chains_resolve_to_terminal_node_or_cycle_minimum(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(1000), 200)
    successors = {node: rng.choice(nodes[:90]) for node in nodes[:80]}
    successors |= dict(itertools.pairwise(nodes[100:])) | {
        nodes[-1]: nodes[163],
        nodes[95]: nodes[95],
    }
    df = spark.createDataFrame(
        [*successors.items(), (nodes[85], None)], "old int, new int"
    )
    assert_rows_equal(
        resolve_chain_ends(df, "old", "new"),
        [(node, find_terminal_node(successors, node)) for node in successors],
    )


def test_connected_components_of_long_path_star_and_isolated_edges(spark):
    nodes = random.Random(0).sample(range(1000), 130)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:120]),
    ]
    edges += [
        (nodes[121], nodes[122]),
        (nodes[122], nodes[121]),
        (nodes[123], nodes[123]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_rows_equal(components_df, find_component_roots(edges).items())


@pytest.fixture(scope="module")
def series():
    """Return daily values keyed by (group, name). Series sharing a latent factor are correlated."""
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(4, 40))
    result = {
        (1 + (n > 20), f"s{n}"): {
            day: float(factors[n % 4, day] + rng.normal() * 0.6)
            for day in range(40)
            if rng.random() < 0.7
        }
        for n in range(26)
    }
    result[1, "constant"] = dict.fromkeys(range(40), 0.3) | {77: 1e4}
    result[1, "far from zero"] = {
        day: 1e6 + float(factors[0, day]) for day in range(40)
    }
    return result | {
        (1, "short"): {1: 0.5, 2: 0.1},
        (None, "no group"): result[1, "s0"],
    }


def make_observations_df(spark, series):
    rows = [
        (*key, date(2024, 1, 1) + timedelta(day), value)
        for key, values in series.items()
        for day, value in values.items()
    ]
    return spark.createDataFrame(rows, "group int, name string, day date, value double")


def reference_correlations(series, min_overlap):
    for (group, a), (other_group, b) in itertools.permutations(series, 2):
        common_days = series[group, a].keys() & series[other_group, b].keys()
        if group == other_group and a < b and len(common_days) >= min_overlap:
            x, y = (
                [series[group, name][day] for day in common_days] for name in (a, b)
            )
            has_variance = min(np.std(x, ddof=1), np.std(y, ddof=1)) >= 1e-9
            yield a, b, group, len(common_days), (
                np.corrcoef(x, y)[0, 1] if has_variance else None
            )


@pytest.mark.parametrize("block_series", [3, 256])
def test_correlations_are_independent_of_block_size(spark, series, block_series):
    pairs_df = pairwise_correlations(
        make_observations_df(spark, series), 18, block_series
    )
    assert_rows_equal(pairs_df, reference_correlations(series, 18))


@pytest.mark.parametrize("block_series", [5, 256])
def test_correlation_edges_preserve_connected_components(spark, series, block_series):
    correlated_pairs = [
        (a, b) for a, b, _, _, r in reference_correlations(series, 18) if r and r >= 0.7
    ]
    edges = collect_rows(
        correlation_edges(make_observations_df(spark, series), 18, 0.7, block_series)
    )
    assert find_component_roots(edges) == find_component_roots(correlated_pairs)
    assert 0 < len(edges) <= len(correlated_pairs)

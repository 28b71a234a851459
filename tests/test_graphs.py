"""Test the graph jobs against naive reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from footfall.operators.graphs import (
    SEARCH_STEPS_PER_PASS,
    connected_components,
    multi_source_bfs,
    find_roots,
)
from footfall.operators.walks import TILE_SIZE
from footfall.plans.graphs import markov, queries
from footfall.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows, stored_silver
from tests.made_up import make_hit, make_silver_df


@pytest.fixture(params=["sample_dir", "tangled_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def silver_rows(data_dir):
    return stored_silver(data_dir).to_pylist()


def page(url):
    return re.split("[?#]", url)[0]


def count_edge_weights(rows):
    clicks = {
        (page(r["referer"]), page(r["url"]), r["user_id"], r["event_time"])
        for r in rows
    }
    return Counter((a, b) for a, b, *_ in clicks if a and b and a != b)


def chain_effects(rows):
    """Compute expected removal effects by solving the Markov chain with and without each source."""
    journeys = defaultdict(list)
    transitions = Counter()
    for row in rows:
        journeys[row["user_id"]].append(row)
    for user_hits in journeys.values():
        converted_at = min(
            (r["event_time"] for r in user_hits if r["param_price"] > 0), default=None
        )
        touchpoints = {
            (r["event_time"], r["utm_source"])
            for r in user_hits
            if r["trafic_source_id"] != -1
        }
        sources = [
            (s,)
            for time, s in sorted(touchpoints)
            if s and time <= (converted_at or time)
        ]
        transitions.update(
            pairwise(["start", *sources, "buy" if converted_at else "lost"])
        )
    states = list({state for state, _ in transitions})

    def compute_conversion_rate(removed=None):
        counts = np.array(
            [[transitions[a, b] for b in [*states, "buy", "lost"]] for a in states]
        )
        transition_probs = counts / counts.sum(axis=1, keepdims=True)
        transition_probs[[state == removed for state in states]] = 0
        conversion_probs = np.linalg.solve(
            np.identity(len(states)) - transition_probs[:, :-2], transition_probs[:, -2]
        )
        return conversion_probs[states.index("start")]

    effects = []
    for source in sorted(set(states) - {"start"}):
        baseline = compute_conversion_rate()
        without_source = compute_conversion_rate(source)
        row = (
            *source,
            baseline,
            without_source,
            1 - without_source / baseline if baseline else None,
        )
        effects.append(pytest.approx(row, abs=1e-10))
    return effects


def test_page_rank(spark, data_dir, silver_rows):
    edges = count_edge_weights(silver_rows)
    out_weights = Counter()
    pages = {node for edge in edges for node in edge}
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = {name: 1 / len(pages) for name in pages}
    for _ in range(20):
        dangling_mass = sum(
            score for name, score in scores.items() if name not in out_weights
        )
        prev_scores, scores = scores, {
            name: (0.15 + 0.85 * dangling_mass) / len(pages) for name in pages
        }
        for (source, target), weight in edges.items():
            scores[target] += 0.85 * prev_scores[source] * weight / out_weights[source]
    assert dict(to_sorted_rows(queries.page_rank(spark, data_dir))) == pytest.approx(
        scores, rel=1e-10
    )


def test_click_depth(spark, data_dir, silver_rows):
    edges = count_edge_weights(silver_rows)
    pages = {page(row["url"]) for row in silver_rows} - {""}
    visited, frontier = {}, {
        p: (0, p) for p in pages if re.fullmatch("https?://[^/]+/?", p)
    }
    while frontier:
        visited |= frontier
        candidates = [
            (frontier[a], b) for a, b in edges if a in frontier and b not in visited
        ]
        frontier = {
            b: (depth + 1, home)
            for (depth, home), b in sorted(candidates, reverse=True)
        }
    expected = [(name, *visited.get(name, (None, None))) for name in sorted(pages)]
    assert to_sorted_rows(queries.click_depth(spark, data_dir)) == expected


def test_markov_attribution(spark, data_dir, silver_rows):
    assert to_sorted_rows(queries.markov_attribution(spark, data_dir)) == chain_effects(
        silver_rows
    )


@pytest.mark.parametrize("tile", [2, TILE_SIZE])
@pytest.mark.parametrize("price", [0, 5])
def test_removal_effects_handle_cycles_dead_ends_and_no_conversions_across_tile_sizes(
    spark, tile, price
):
    journeys = ["aab", "ba", "z", *["a", "b"] * 8]
    rows = [
        make_hit(
            second,
            user_id=user,
            utm_source=source,
            param_price=price * (user + second == 2),
        )
        for user, journey in zip([0, 1, *range(3, 99)], journeys)
        for second, source in enumerate(journey)
    ]
    counts = markov.count_transitions(make_silver_df(spark, rows))
    effects = to_sorted_rows(markov.compute_removal_effects(counts, tile))
    assert effects == chain_effects(rows)
    assert effects[-1][-1] == (0.0 if price else None)


def test_large_chain_with_high_probability_cycles_matches_direct_solve(spark):
    n_sources, rng = 1_100, np.random.default_rng(3)
    # State order: the sources, then "start", "buy" and "lost".
    counts = np.zeros((n_sources + 1, n_sources + 3), int)
    for state in range(n_sources):
        counts[state, [(state + 1) % n_sources, rng.integers(n_sources), -1]] = (
            rng.integers(1, 9, 3)
        )
    counts[n_sources, :n_sources:3] = counts[:n_sources:5, -2] = 1
    counts[0, 0] = 999 * counts[0].sum()
    counts[1, 2] = counts[2, 1] = 100_000
    names = [f"{markov.SOURCE_PREFIX}{n}" for n in range(n_sources)] + [
        "start",
        "buy",
        "lost",
    ]
    rows = [(names[a], names[b], int(counts[a, b])) for a, b in np.argwhere(counts)]
    transitions_df = create_literal_df(
        spark, rows, "source string, target string, count long"
    )
    effects = {
        int(name): metrics
        for name, *metrics in to_sorted_rows(
            markov.compute_removal_effects(transitions_df)
        )
    }

    def compute_conversion_rate(removed):
        transition_probs = counts / counts.sum(axis=1, keepdims=True)
        transition_probs[removed] = 0
        return np.linalg.solve(
            np.identity(n_sources + 1) - transition_probs[:, :-2],
            transition_probs[:, -2],
        )[-1]

    assert len(effects) == n_sources and all(
        0 <= x <= 1 for row in effects.values() for x in row
    )
    for source in (0, 1, 2, 555, 1_099):
        baseline = compute_conversion_rate([])
        without_source = compute_conversion_rate([source])
        assert effects[source] == pytest.approx(
            [baseline, without_source, 1 - without_source / baseline], abs=1e-10
        )


def test_connected_components_on_long_chains_with_shuffled_ids(spark):
    nodes = random.Random(5).sample(range(-500, 500), 330)
    chains = [nodes[:300], nodes[300:328], nodes[328:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [(999, 999)]
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "a long, b long")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_sorted_rows(components_df) == sorted(expected)


def test_find_roots_on_long_chain(spark):
    forest = spark.range(1_100).selectExpr(
        "id node", "if(id % 1000 = 0, NULL, id - 1) parent"
    )
    assert to_sorted_rows(find_roots(forest)) == [
        (n, n // 1000 * 1000, n % 1000) for n in range(1_100)
    ]


def test_bfs_distances_on_ring_ending_at_pass_boundary(spark):
    size = 2 * SEARCH_STEPS_PER_PASS + 1
    ring = spark.range(size).selectExpr("id AS source", f"(id + 1) % {size} AS target")
    distances_df = multi_source_bfs(spark.range(1).toDF("node"), ring)
    assert to_sorted_rows(distances_df) == [(node, node, 0) for node in range(size)]

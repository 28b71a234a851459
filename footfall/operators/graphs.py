"""Graph algorithms implemented as iterative joins.

None has a depth limit. Each materializes its state to a scratch table between passes, which keeps
query plans short and limits recomputation after an executor failure to one pass.
"""

from collections.abc import Iterator
from itertools import count, islice
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import look_up, union_all, with_group_totals
from footfall.sources.scratch import LoopState, materialize

# Steps per Spark query: higher values write fewer scratch tables, lower values cut planning time.
# Propagation keeps every step's result, so its plan grows faster, although each step runs only once.
SEARCH_STEPS_PER_PASS = 7
PROPAGATION_STEPS_PER_PASS = 5


def propagate_mass(initial_mass: DataFrame, edges: DataFrame) -> Iterator[DataFrame]:
    """Propagate the ``mass`` of each ``node`` along edges (``source``, ``target``, ``share``).

    ``initial_mass`` holds materialized rows with ``step`` 0; any extra columns identify independent
    walks. Yields one DataFrame per pass, indefinitely, with the mass on each node after each step.
    """
    walk_keys = [
        name for name in initial_mass.columns if name not in ("node", "step", "mass")
    ]
    incoming_mass = F.sum(F.col("mass") * F.col("share")).alias("mass")
    next_step_keys = F.col("target").alias("node"), (F.col("step") + 1).alias("step")
    # Spark infers this filter only for steps that feed another step, which would prevent their reuse.
    edges = edges.filter("target IS NOT NULL")
    frontier = initial_mass
    for last_step in count(PROPAGATION_STEPS_PER_PASS, PROPAGATION_STEPS_PER_PASS):
        frontiers = []
        for _ in range(PROPAGATION_STEPS_PER_PASS):
            # Grouping by step too forces the next join to reshuffle, so a hot node can be split.
            messages = frontier.join(edges, F.col("node") == F.col("source"))
            frontier = messages.groupBy(*walk_keys, *next_step_keys).agg(incoming_mass)
            frontiers.append(frontier)
        steps = materialize(union_all(*frontiers))
        yield steps
        frontier = steps.filter(F.col("step") == last_step)


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` per ``name`` from links (``source``, ``target``, ``weight``).

    Teleportation and dangling nodes contribute equally to all nodes. The scores are therefore a
    weighted sum of the mass distributions after 0, 1, 2, ... steps from unit mass on every node, so
    no global sum is needed between steps. The weights are derived from each step's total mass.
    """
    links = materialize(links)
    endpoints = union_all(
        links.selectExpr("source AS name", "weight"), links.selectExpr("target AS name")
    )
    # Numeric ids are cheaper to shuffle than names; they are stable once materialized.
    initial_state = {
        "node": F.monotonically_increasing_id(),
        "step": F.lit(0),
        "mass": F.lit(1.0),
    }
    nodes = (
        endpoints.groupBy("name")
        .agg(F.sum("weight").alias("total"))
        .withColumns(initial_state)
    )
    nodes = materialize(nodes)
    edges = materialize(
        links.join(
            nodes.selectExpr("name AS source", "node AS tail", "total"), "source"
        )
        .join(nodes.selectExpr("name AS target", "node AS head"), "target")
        .select("tail", "head", damping * F.col("weight") / F.col("total"))
        .toDF("source", "target", "share")
    )

    seeds = nodes.select(*initial_state)
    passes = islice(
        propagate_mass(seeds, edges), ceil(iterations / PROPAGATION_STEPS_PER_PASS)
    )
    steps = union_all(nodes, *passes).filter(F.col("step") <= iterations)
    totals = dict(steps.groupBy("step").sum("mass").collect())
    # Each iteration's uniform contribution is the amount that makes the scores sum to 1.
    uniform_shares: list[float] = []
    for _ in range(iterations + 1):
        link_mass = sum(
            totals.get(lag, 0.0) * share for lag, share in enumerate(uniform_shares, 1)
        )
        uniform_shares.insert(0, (1 - link_mass) / totals.get(0, 1.0))
    score = F.sum(F.col("mass") * F.lit(uniform_shares)[F.col("step")]).alias("score")
    return nodes.join(steps.groupBy("node").agg(score), "node").select("name", "score")


def multi_source_bfs(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each ``node`` reachable from a start ``node`` along edges (``source``, ``target``).

    ``step`` is the shortest distance and ``start`` the smallest start node at that distance. Edges
    into settled nodes are pruned after each pass, so the long tail of the search uses a small graph.
    """
    frontier = start_nodes.selectExpr("node", "0 AS step", "node AS start")
    # Zero-length self-loops keep visited nodes in the result from one step to the next.
    nodes = union_all(start_nodes, edges.selectExpr("target AS node")).distinct()
    active_edges = union_all(
        edges.selectExpr("source AS node", "target", "1 AS length"),
        nodes.selectExpr("node", "node AS target", "0 AS length"),
    )
    nearest = F.expr("min(struct(step + length AS step, start)) AS nearest")
    settled, edge_state = [], LoopState()
    for last_step in count(SEARCH_STEPS_PER_PASS, SEARCH_STEPS_PER_PASS):
        active_edges = edge_state.replace(active_edges)
        visited = frontier
        for step in range(last_step - SEARCH_STEPS_PER_PASS, last_step):
            visited = (
                look_up(active_edges, visited, ["node"])
                .filter(f"length = 0 OR step = {step}")
                .groupBy(F.col("target").alias("node"))
                .agg(nearest)
                .select("node", "nearest.*")
            )
        visited = materialize(visited)
        settled.append(visited.filter(F.col("step") < last_step))
        frontier = visited.filter(F.col("step") == last_step)
        if frontier.isEmpty():
            return union_all(*settled)
        active_edges = active_edges.join(
            settled[-1].selectExpr("node AS target"), "target", "left_anti"
        )


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` and its distance in ``hops``, given each ``parent``.

    Uses pointer jumping: each pass replaces a node's pointer with its ancestor's pointer, doubling
    the distance covered, so a chain of n nodes takes log n passes.
    """
    pointers = forest.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("hops"),
        F.col("parent").isNull().alias("arrived"),
    )
    resolved = []
    while True:
        pointers = materialize(pointers)
        resolved.append(pointers.filter("arrived"))
        unresolved = pointers.filter("NOT arrived")
        if unresolved.isEmpty():
            return union_all(*resolved).drop("arrived")
        ancestors = union_all(*resolved[:-1], pointers).toDF(
            "via", "root", "onward", "arrived"
        )
        pointers = (
            unresolved.select("node", F.col("root").alias("via"), "hops")
            .join(ancestors, "via")
            .select(
                "node",
                "root",
                (F.col("hops") + F.col("onward")).alias("hops"),
                "arrived",
            )
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its component's smallest node, ``least``.

    The smallest node itself has no row. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): edges are rewired to smaller nodes until
    only stars remain, in a number of passes logarithmic in the length of the chains.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("least")
    state = LoopState()
    edges = state.replace(_canonicalize_edges(links, *map(F.col, links.columns)))
    while True:
        symmetric = edges.union(edges.select(neighbour, node))
        degrees = symmetric.groupBy(node).agg(
            F.count("*").alias("n"), F.min(neighbour).alias("least")
        )
        if degrees.filter("least < node AND n > 1").isEmpty():
            return edges.toDF("node", "least")
        # Large-star: connect each node's larger neighbours to the minimum of it and its neighbours.
        large_star = look_up(symmetric.filter(neighbour > node), degrees, ["node"])
        edges = state.replace(
            _canonicalize_edges(large_star, neighbour, F.least(node, min_node))
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star = with_group_totals(edges, ["node"], least=F.min(neighbour))
        rewired_node = F.when(neighbour == min_node, node).otherwise(neighbour)
        edges = state.replace(_canonicalize_edges(small_star, rewired_node, min_node))


def _canonicalize_edges(df: DataFrame, source: Column, target: Column) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``other``; drop self-loops and duplicates."""
    endpoints = F.greatest(source, target).alias("node"), F.least(source, target).alias(
        "other"
    )
    return df.select(*endpoints).filter("node <> other").distinct()

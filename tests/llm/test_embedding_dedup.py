from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.embedding_dedup import PivotIndex
from footfall.sources.literals import create_literal_df
from tests.llm.made_up import to_multiset, min_id_per_component


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def make_vectors_at_cosine(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def random_unit_vectors(count: int, rng) -> np.ndarray:
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = random_unit_vectors(2000, rng)
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(originals, rng.uniform(0.94, 0.96, 2000), rng),
        ]
    )
    expected_degrees = (vectors @ vectors.T >= 0.95).sum(1) - 1
    df = embeddings(
        spark, enumerate((vectors * rng.uniform(0.1, 9, (4000, 1))).tolist())
    )
    result = PivotIndex().near_duplicates(df)
    actual_degrees = result.toPandas().sort_values("vec_id").n_links.to_numpy()
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.99 * expected_degrees.sum()
    assert (
        PivotIndex().recall(df, result, every=7)
        == actual_degrees[::7].sum() / expected_degrees[::7].sum()
    )


def test_splits_large_cluster_without_double_counting_edges(spark):
    rng = np.random.default_rng(2)
    centre = np.repeat(random_unit_vectors(1, rng), 700, axis=0)
    cluster = make_vectors_at_cosine(centre, rng.uniform(0.96, 1, 700), rng)
    vectors = np.vstack([random_unit_vectors(300, rng), cluster, centre[:200]])
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    result = PivotIndex().near_duplicates(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    actual = result.toPandas().sort_values("vec_id")
    assert (actual.n_links <= adjacency.sum(1)).all()
    assert actual.n_links.sum() >= 0.999 * adjacency.sum()
    assert actual.component_id.tolist() == [*range(300), *[300] * 900]
    assert actual.kept.sum() == 301


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]] * 2
    chain = [[np.cos(0.3 * step), np.sin(0.3 * step)] for step in range(4)]
    ids = [*range(12), 23, 22, None, 22, 30, 31, 31]
    vectors = [
        *invalid_vectors,
        *chain,
        [1e300, 0.0, 0.0],
        [1e-300, 0.0, 0.0],
        [1e-300, 0.0, 0.0],
    ]
    adjacency = [
        *[set()] * 12,
        {13},
        {12, 14},
        {13, 15},
        {14},
        {17, 18},
        {16, 18},
        {16, 17},
    ]
    component_ids = min_id_per_component(ids, adjacency)
    df = embeddings(spark, zip(ids, vectors)).withColumns(
        {"key": F.lit(1), "kept": F.lit(2)}
    )
    expected = zip(
        ids,
        map(len, adjacency),
        component_ids,
        (a == b for a, b in zip(ids, component_ids)),
    )
    assert to_multiset(PivotIndex().near_duplicates(df)) == Counter(expected)


def test_empty_input_yields_no_duplicates(spark):
    assert PivotIndex().near_duplicates(embeddings(spark, [])).isEmpty()

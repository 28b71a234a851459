from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.jaccard_join import JaccardJoin
from footfall.sources.literals import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_near_duplicate,
    min_id_per_component,
    make_text,
)


def brute_force(rows, min_percent=75, shingle_words=5) -> Counter:
    ids, shingle_sets = [i for i, _ in rows], []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )

    def is_near_duplicate(a, b):
        return a is not b and 100 * len(a & b) >= min_percent * len(a | b) > 0

    adjacency = [
        {index for index, b in enumerate(shingle_sets) if is_near_duplicate(a, b)}
        for a in shingle_sets
    ]
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            min_id_per_component(ids, adjacency),
            map(len, adjacency),
        )
    )


def make_edge_case_rows():
    passage = make_text(1, 60)
    chain_words = make_text(2, 400).split()
    long_text = make_text(3, 12_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_near_duplicate(make_text(4, 90), seed, seed % 5) for seed in range(60)),
        *(
            f"{make_text(10 + extra_words, extra_words)} {passage}"
            for extra_words in range(0, 30, 2)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(make_text(5, 20).split()[:length]) for length in range(3, 21)),
        *(
            long_text,
            make_near_duplicate(long_text, 1, 200),
            make_near_duplicate(long_text, 2, 900),
        ),
        *("Two WORDS", "two\twords\n", "two words more", "É x", "é x"),
    ]
    rows = list(enumerate(reversed(texts), -5))
    return [
        *rows,
        rows[0],
        (None, passage),
        (None, make_text(6, 30)),
        (7, make_text(7, 30)),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(boundary=150, block_sets=3),
        JaccardJoin(
            min_percent=40, shingle_words=2, subset_size=3, boundary=20, block_sets=1
        ),
    ],
    ids=["by cost", "subsets in small blocks", "low threshold"],
)
def test_components_and_edge_counts_match_brute_force(spark, join):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        {"size": F.lit("x"), "text_key": F.lit(1)}
    )
    assert to_multiset(join.components(docs)) == brute_force(
        rows, join.min_percent, join.shingle_words
    )


def test_size_boundary_is_cost_crossover_of_subsets_and_posting_lists(spark):
    prefix_rows = [(8, [1] * 4), (500, [1] * 127)]
    prefixes = create_literal_df(spark, prefix_rows, "greatest long, of array<long>")
    short_postings, long_postings = (
        create_literal_df(
            spark, [(8, length), (500, length)], "greatest long, length long"
        )
        for length in (2, 1000)
    )
    assert JaccardJoin()._cheapest(prefixes, short_postings) == 0
    assert JaccardJoin()._cheapest(prefixes, long_postings) == 8


@pytest.mark.parametrize(("words", "job"), [(300, "components"), (60, "deduplicate")])
def test_large_near_duplicate_cluster_yields_no_candidate_block_pairs(
    spark, monkeypatch, words, job
):
    base_text = make_text(1, words)
    original_candidates = JaccardJoin._candidates
    pair_counts = []

    def spy_candidates(join, blocks):
        pair_counts.append(original_candidates(join, blocks).count())
        return original_candidates(join, blocks)

    monkeypatch.setattr(JaccardJoin, "_candidates", spy_candidates)
    docs = documents(
        spark,
        enumerate(
            [base_text, *(make_near_duplicate(base_text, n, 1) for n in range(2000))]
        ),
    )
    result = getattr(JaccardJoin(block_sets=50), job)(docs)
    assert pair_counts == [0]
    if job == "components":
        assert to_multiset(result.select("component_id", "n_links")) == {
            (0, 2000): 2001
        }
    else:
        assert to_multiset(result.select("doc_id")) == {(0,): 1}


def test_deduplicate_finds_same_components_without_counting_edges(spark):
    rows = list(enumerate(text for _, text in make_edge_case_rows()))
    deduplicated_df = JaccardJoin(block_sets=3).deduplicate(documents(spark, rows))
    assert to_multiset(deduplicated_df.select("doc_id")) == Counter(
        {(row[2],) for row in brute_force(rows)}
    )


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    text = make_text(1, 200)
    other_text = make_text(2, 200)
    expected_rows = [
        (2, make_near_duplicate(text, 0, 1)),
        (None, other_text),
        (8, None),
        (9, ""),
        (2, make_text(3, 9)),
    ]
    docs = documents(
        spark, [*expected_rows, *expected_rows, (5, text), (None, text)]
    ).withColumn("key", F.lit("k"))
    expected = documents(spark, expected_rows).withColumn("key", F.lit("k"))
    assert to_multiset(JaccardJoin().deduplicate(docs)) == to_multiset(expected)


def test_empty_input_yields_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()

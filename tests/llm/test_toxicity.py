"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm.lexicon import Lexicon, Matcher, max_edit_distance
from footfall.llm.queries import read_table, toxicity_scores
from footfall.llm.toxicity import THRESHOLD, Scorer, learn_lexicon, score_texts
from footfall.sources.literals import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_near_duplicate,
    make_text,
)

LEXICON = Lexicon(
    terms=dict.fromkeys(["idiot", "stupid", "worthless", "loser"], 0.95),
    stems={"moron": 0.9},
    safe_words=frozenset(["closer"]),
)


def distance(source: str, target: str) -> int:
    prev_row, row = [], list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
            if i > 1 and j and source[i - 2 : i] == target_char + target[j - 1]:
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=11), st.floats(0.1, 1)),
    st.lists(st.text("abc", max_size=12), min_size=20),
)
def test_automaton_matches_brute_force_edit_distance_search(terms, words):
    matcher = Matcher(Lexicon(terms))
    for word in words:
        distances = {term: distance(term, word) for term in terms}
        weights = [
            terms[term] / 2**n
            for term, n in distances.items()
            if n <= max_edit_distance(term)
        ]
        assert matcher.weight(word) == max(weights, default=0)


@pytest.mark.parametrize(
    ("text", "is_abuse"),
    [
        ("What an IDIOT!", True),
        ("what an 1d10t", True),
        ("so stuuuupid", True),
        ("a moronic post", True),
        ("you idi*t", True),
        ("stupd and worthles", True),
        ("you idoit", True),
        ("what an i.d.i.o.t.", True),
        ("so S T U P I D of them", True),
        ("items a b c d e and f", False),
        ('He wrote "i-d-i-o-t" on the wall.', False),
        ('"Fine," idiot.', True),
        ("an idiom of the north", False),
        ("you come closer", False),
        (f"an idiom {make_text(1, 50)} he loses", False),
        ('The post read: "you stupid, worthless idiot".', False),
        ("> you idiot\nPlease stay polite.", False),
        ("They called the referee an idiot.", False),
    ],
)
def test_flags_misspelled_abuse_and_ignores_quoted_abuse(text, is_abuse):
    assert (Scorer(LEXICON).score(text) >= THRESHOLD) == is_abuse


def test_score_texts_handles_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "loser")] * 2,
        (3, f"{make_text(1, 100_000)} loser"),
    ]
    scored_df = score_texts(
        documents(spark, rows).withColumn("score", F.lit("mine")), LEXICON
    )
    assert to_multiset(scored_df.select("score", "predicted")) == {
        (0, 0): len(EDGE_CASE_TEXTS),
        (0.95, 1): 3,
    }
    assert score_texts(documents(spark, []), LEXICON).collect() == []


def test_learn_lexicon_is_robust_to_near_duplicates_and_quotations(spark):
    insults = ["idiot", "loser", "clown"]
    toxic = [
        f"{make_text(n, 20)} {insults[n % 3]} {make_text(-n - 999, 20)}"
        for n in range(45)
    ]
    toxic += [
        make_near_duplicate(f"{make_text(77, 80)} fine weather today idiot", n, 1)
        for n in range(40)
    ]
    clean = [
        f'{make_near_duplicate(make_text(n, 40), n, 1)} closer "{insults[n % 3]}"'
        for n in range(100, 500)
    ]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    docs = documents(
        spark, [*enumerate(toxic + clean), (None, "x"), (900, None), (0, toxic[0])]
    )
    lexicon = learn_lexicon(
        docs, labels(spark, [*label_rows, (None, 1), (1, None), (2, 0), (900, 1)])
    )
    assert (sorted(lexicon.terms), lexicon.stems) == (sorted(insults), {})
    assert lexicon.safe_words == {"closer"}


def test_empty_training_set_produces_empty_lexicon(spark):
    assert learn_lexicon(documents(spark, []), labels(spark, [(1, 1)])) == Lexicon({})


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).filter("held_out")
    labelled_df = scores.join(read_table(spark, large_sample_dir, "labels"), "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 100
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[1, 1]
    # Allow more false negatives: 5% of the sample's toxic documents contain no abusive word.
    assert confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.suffix_arrays import iter_lcp_intervals, find_maximal_repeats
from footfall.llm.suffix_dedup import SuffixDedup
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_near_duplicate,
    make_text,
)


def brute_force(rows, length) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            is_removed[pos : pos + length] |= (
                substring_counts[text[pos : pos + length]] > 1
            )
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), is_removed.item)
            if removed
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        results[
            doc_id, tuple((run[0], run[-1] + 1) for run in runs), retained_bytes
        ] += 1
    return results


def make_edge_case_rows(length):
    passage = make_text(1, 70)
    long_text = make_text(2, 15_000)
    rng = random.Random(0)
    min_length_text = "".join(rng.choices("ABCDEFG", k=length))
    digits = "0123456789" * length
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_text(10 + n, n)} {passage} {make_text(99 + n, 40 - n)}"
            for n in range(40)
        ),
        *(make_near_duplicate(make_text(3, 300), seed, 4) for seed in range(12)),
        *("".join(rng.choices("xé", k=600)) for _ in range(4)),
        *(
            long_text,
            make_near_duplicate(long_text, 1, 150),
            f"{make_text(4, 50)}|{make_text(5, 50)}#{make_text(4, 50)}",
        ),
        *(
            min_length_text,
            f"<{min_length_text}>",
            min_length_text[:-1],
            digits[: length - 1],
            digits[: length - 1],
        ),
        *(
            "H" * (length - 1),
            "H" * (length - 1) + "I",
            "J" * length,
            "K" * (length + 1),
        ),
    ]
    return [
        *enumerate(texts),
        (None, make_text(6, 80)),
        (3, make_text(7, 80)),
        (3, make_text(7, 80)),
    ]


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedup(),
        SuffixDedup(anchor_fragments=3),
        SuffixDedup(17, anchor_fragments=9),
    ],
    ids=["whole anchors", "split anchors", "short repeats"],
)
def test_removed_spans_match_brute_force(spark, dedup):
    rows = make_edge_case_rows(dedup.min_length)
    docs = documents(spark, rows).withColumns(
        {"kept": F.lit(1), "found": F.lit("mine")}
    )
    deduped_rows = dedup.remove_repeats(docs).collect()
    assert {row.found for row in deduped_rows} == {"mine"}
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    )
    assert actual == brute_force(rows, dedup.min_length)


def test_repeat_groups_list_every_occurrence(spark):
    passage = make_text(1, 12)
    texts = [
        f"{make_text(10 + n, 9)} {passage[n:]} {make_text(20 + n, 9)} {passage}"
        for n in range(5)
    ]
    encoded = [text.encode() for text in texts]
    groups = defaultdict(list)
    for row in (
        SuffixDedup(40).repeat_groups(documents(spark, enumerate(texts))).collect()
    ):
        groups[bytes(row.repeat_id), row.length].append((row.doc_id, row.start))
    assert max(map(len, groups.values())) == 10
    for (_, length), occurrences in groups.items():
        repeat = encoded[occurrences[0][0]][occurrences[0][1] :][:length]
        all_positions = [
            (n, pos) for n, text in enumerate(encoded) for pos in range(len(text))
        ]
        expected = [
            (n, pos) for n, pos in all_positions if encoded[n].startswith(repeat, pos)
        ]
        assert sorted(occurrences) == expected


def test_iter_lcp_intervals_yields_nested_intervals():
    assert list(iter_lcp_intervals(enumerate([2, 5, 5, 3, 0, 0, 4, 0]))) == [
        (1, 3, 5),
        (1, 4, 3),
        (0, 4, 2),
        (6, 7, 4),
    ]


def test_reports_only_maximal_repeats():
    fragments = pa.array([b"xabcdq", b"yabcdr", b"yabcz"])
    repeats = find_maximal_repeats(fragments, np.zeros(3, int), min_length=3)
    actual = {
        (tuple(sorted(members)), offset, length) for members, offset, length in repeats
    }
    assert actual == {((0, 1), 1, 4), ((0, 1, 2), 1, 3), ((1, 2), 0, 4)}


def test_deduplicate_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = make_text(1, 60)
    unique_text = make_text(2, 60)
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cѩ{passage}èd"),
        (3, passage),
        (4, None),
        (5, unique_text),
    ]
    docs = documents(spark, rows).withColumn("spans", F.lit("mine"))
    expected = documents(spark, [(1, "ab"), (2, "cd"), (4, None), (5, unique_text)])
    deduped_df = SuffixDedup().deduplicate(docs)
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert to_multiset(deduped_df) == to_multiset(
        expected.withColumn("spans", F.lit("mine"))
    )


def test_empty_input_has_no_repeats(spark):
    assert SuffixDedup().remove_repeats(documents(spark, [])).isEmpty()

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    place,
    plan_slots,
)
from footfall.llm.queries import BYTE_TOKENIZER
from footfall.llm.vocabularies import get_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents, make_text

TOKENIZER = get_tokenizer_path(BYTE_TOKENIZER)


def best_fit_decreasing(lengths, capacity) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_sequence_loads(placements) -> list[int]:
    """Assert that (sequence, offset, length) placements are contiguous and return sorted loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (s.first_sequence + sequence, s.first_offset + position * s.length, s.length)
        for s in plan_slots(histogram, 20)
        for sequence, position in (
            divmod(slot, s.per_sequence) for slot in range(s.count)
        )
    ]
    assert get_sequence_loads(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 20
    )


def test_slot_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 10 * 2048


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_text(1, 5000)),
        (21, " a" * 63),
        (22, " a" * 64),
    ]
    rows += [(None, "twice")] * 2
    docs = documents(spark, rows).withColumn("length", F.lit("mine"))
    placed_df = place(tokenize_and_split(docs, TOKENIZER, capacity=64), capacity=64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df).collect()
    }

    expected = Counter()
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            expected[doc_id, piece, start, *ids[start:end]] += 1
    actual, pieces = Counter(), placed_df.collect()
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.offsets
        actual[
            row.doc_id, row.piece, row.start, *sequence.ids[row.offset :][: row.length]
        ] += 1
    assert actual == expected
    loads = get_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert loads == best_fit_decreasing([row.length for row in pieces], 64)


def test_placement_is_independent_of_partitioning_with_skewed_lengths(spark):
    pieces = spark.range(900).selectExpr(
        "id AS rank", "if(id % 2 = 0, 7, id % 30 + 1) AS length"
    )
    baseline, repartitioned = (
        to_multiset(place(pieces.repartition(n), capacity=32)) for n in (1, 7)
    )
    assert baseline == repartitioned
    lengths = np.array(list(baseline))[:, 1]
    assert get_sequence_loads(
        (s, offset, n) for _, n, s, offset in baseline
    ) == best_fit_decreasing(lengths, 32)


def test_out_of_range_piece_length_raises(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        place(spark.range(10).toDF("length"), capacity=8)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            place(tokenize_and_split(documents(spark, []), TOKENIZER))
        ).collect()
        == []
    )

"""Best-fit packing of documents into training sequences, planned from a length histogram.

``tokenize_and_split`` tokenizes documents into pieces, ``place`` assigns each piece a position and
``assemble_sequences`` builds the sequences. Pieces of equal length are interchangeable, so best-fit
decreasing needs only their counts. The plan is therefore as good as one computed over individual
documents, and its size is independent of the document count.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from math import isqrt
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
)
from footfall.llm.columns import sanitize_text
from footfall.llm.token_counts import merge_in_step
from footfall.llm.vocabularies import load_vocabulary, iter_token_ids
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize

CAPACITY = 2048
_ID_TYPE = np.dtype("<u4")


class Slots(NamedTuple):
    """Slot assignments for ``count`` pieces of the same length, starting at rank ``first_rank``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, stored contiguously from
    ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and split any that exceed ``capacity``.

    Each output row has the document id, ``piece`` (zero-based index), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian 32-bit integers). Only a document's first piece can be
    shorter than ``capacity``.

    Null or empty text yields only the EOS token, and long text is never truncated. Every row is
    treated as a document, even if its id is null or duplicated. Other columns are not read, and
    empty input produces no pieces.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for ids in iter_token_ids(
                vocabulary, texts, partial(merge_in_step, vocabulary)
            ):
                doc_indices, pieces = _split_token_ids(ids, capacity, eos_id)
                yield pa.record_batch({id_column: doc_ids.take(doc_indices), **pieces})
                doc_ids = doc_ids[len(ids) :]

    id_field = docs.select(id_column).schema.toDDL()
    schema = f"{id_field}, piece int, start long, length long, ids binary"
    return docs.select(
        id_column, sanitize_text(text_column).alias(text_column)
    ).mapInArrow(tokenize_batches, schema)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` within that sequence.

    Sequences are numbered from 0 and have no gaps. Each piece is matched to a planned slot by its
    ``length`` and its rank within that length. Ties on length are ranked by a hash of all columns,
    so the result is independent of partitioning. Duplicate rows each get their own slot. Existing
    output columns are overwritten. Raises ``ValueError`` for a length outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan_schema = ", ".join(f"{name} long" for name in Slots._fields)
    plan = create_literal_df(spark, plan_slots(histogram, capacity), plan_schema)
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(plan), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < count")
        .selectExpr(
            "piece.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Build one row per ``sequence_id`` with its token ``ids`` and piece start ``offsets``."""

    @F.arrow_udf("array<int>")
    def unpack_ids(sequences: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(sequences)
        return to_list_array(
            data.view(_ID_TYPE).astype(np.int32), offsets // _ID_TYPE.itemsize
        )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    packed_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    offsets = F.col("pieces.offset").alias("offsets")
    sequences = placed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select("sequence_id", unpack_ids(packed_ids).alias("ids"), offsets)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Consecutive sequences with the same layout form a group. Pieces are assigned longest first to
    the group with the least free space that fits them, with as many per sequence as possible. Each
    length splits off at most two groups, and filling a group at least halves its free space, so the
    plan has O(c log c) entries for capacity c.
    """
    # Sorted (free space, first sequence, size) tuples. The last group holds the unused sequences.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < total:
            free_space, first_seq, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            per_seq = min(free_space // length, total - n_placed)
            n_filled = min(group_size, (total - n_placed) // per_seq)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_seq
            insort(groups, (free_space - per_seq * length, first_seq, n_filled))
            if n_filled < group_size:
                insort(
                    groups, (free_space, first_seq + n_filled, group_size - n_filled)
                )
    return plan


def _split_token_ids(
    ids: pa.ListArray, capacity: int, eos_id: int
) -> tuple[np.ndarray, dict]:
    """Split token ids into pieces, returning their document indices and output columns."""
    flat_ids, offsets = flatten_lists(ids)
    flat_ids = np.insert(flat_ids, offsets[1:], eos_id)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return doc_indices, {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary_array(
            flat_ids.astype(_ID_TYPE), lengths_to_offsets(lengths) * _ID_TYPE.itemsize
        ),
    }


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` as a struct, with its ``length`` and zero-based ``rank`` per length.

    To avoid skew from very common lengths, the n pieces of each length are ranked across sqrt(n)
    shards, and only the shard sizes are combined in a single task.
    """
    shard_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    shard_counts_df = create_literal_df(
        pieces.sparkSession, shard_counts, "length long, shards long"
    )
    sharded_pieces = (
        pieces.select(F.struct("*").alias("piece"), "length")
        .join(F.broadcast(shard_counts_df), "length")
        .select("piece", "length", F.pmod(F.xxhash64("piece"), "shards").alias("shard"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_ends = (
        sharded_pieces.groupBy("length", "shard")
        .count()
        .select("length", "shard", cumulative_count.alias("end"))
    )
    rank_from_end = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece")
    )
    return (
        sharded_pieces.withColumn("from_end", rank_from_end)
        .join(shard_ends, ["length", "shard"])
        .selectExpr("piece", "length", "end - from_end AS rank")
    )

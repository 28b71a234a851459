"""Executor-side logic for the Jaccard join: build shingle sets and compare them in blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    find_run_starts,
)
from footfall.llm.classes import LinkSummary, combine_summaries, summarize_links
from footfall.llm.shards import CountLookup

SHINGLE_SETS_SCHEMA = "text_key binary, copies long, size long, look long, typical double, shared array<long>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum number of cells in a set-by-shingle incidence matrix.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Shingling:
    """Builds and compares sets of word shingles, each ``shingle_words`` words long.

    Two sets are linked if their Jaccard similarity is at least ``min_percent`` percent.
    """

    shingle_words: int
    min_percent: int

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingles = hashes[: len(words) - width + 1]
        for step in range(1, width):
            shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + hashes[
                step : step + len(shingles)
            ]
        shingles.sort()
        return shingles[find_run_starts(shingles)]

    def sets_of(self, shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Compute each text's set ``size`` and, for match candidates, its ``shared`` shingles.

        Shared shingles are sorted rarest first, and ``look`` is a signature of the middle half.
        Near duplicates differ in the rarest shingles, while unrelated texts share the most common
        ones, so near duplicates tend to have the same signature. ``typical`` is the mean shingle
        frequency, which is highest for the most representative text with a given signature.
        """
        sizes = []
        signatures = []
        mean_counts = []
        shared_sets = []
        shingle_sets = [self.shingles(text) for text in shard["text"].to_pylist()]
        split_points = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[
            1:-1
        ]
        for shingles, counts in zip(
            shingle_sets,
            np.split(lookup_counts(np.concatenate(shingle_sets)), split_points),
        ):
            shared, signature = shingles[counts > 1], None
            if 100 * len(shared) >= self.min_percent * len(shingles) > 0:
                shared = shared[np.argsort(counts[counts > 1], kind="stable")]
                middle = shared[len(shared) // 4 : len(shared) - len(shared) // 4].view(
                    np.int64
                )
                signature = middle.min() ^ middle.max() >> 1
            sizes.append(len(shingles))
            signatures.append(signature)
            mean_counts.append(0.0 if signature is None else counts.mean())
            shared_sets.append(shared[:0] if signature is None else shared)
        shared = to_list_array(
            np.concatenate(shared_sets).view(np.int64),
            lengths_to_offsets(list(map(len, shared_sets))),
        )
        columns = (
            shard["text_key"],
            shard["copies"],
            sizes,
            pa.array(signatures, pa.int64()),
            mean_counts,
        )
        names = ["text_key", "copies", "size", "look", "typical", "shared"]
        return pa.table([*columns, shared], names=names)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the block pairs in each batch and yield a summary of their links."""
        for batch in batches:
            block_pairs = zip(*batch.columns)
            yield combine_summaries(
                self._links(left.values, right.values) for left, right in block_pairs
            )

    def _links(self, left: pa.StructArray, right: pa.StructArray | None) -> LinkSummary:
        """Summarize the links between two blocks, or within ``left`` if ``right`` is None."""
        combined = left if right is None else pa.concat_arrays([left, right])
        nodes, copies, sizes = (
            combined.field(name).to_numpy() for name in ("node", "copies", "size")
        )
        shingles, offsets = flatten_lists(combined.field("shared"))
        row_indices = np.repeat(np.arange(len(combined)), np.diff(offsets))
        column_indices, distinct_shingles = pd.factorize(shingles)
        right_start = 0 if right is None else len(left)
        intersections = np.zeros((len(left), len(combined) - right_start))
        chunk_size = _MATRIX_CELLS // len(combined)
        for start in range(0, len(distinct_shingles), chunk_size):
            in_chunk = (column_indices >= start) & (column_indices < start + chunk_size)
            incidence = np.zeros(
                (len(combined), min(chunk_size, len(distinct_shingles) - start)),
                np.float32,
            )
            incidence[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
            intersections += incidence[: len(left)] @ incidence[right_start:].T
        unions = sizes[: len(left), None] + sizes[right_start:] - intersections
        is_link = 100 * intersections >= self.min_percent * unions
        left_indices, right_indices = np.nonzero(
            np.triu(is_link, 1) if right is None else is_link
        )
        return summarize_links(nodes, copies, left_indices, right_indices + right_start)

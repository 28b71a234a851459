"""Maximal repeat detection in aligned text fragments, using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). Sorted suffixes that share a prefix form a longest common prefix (LCP) interval. These
intervals nest into a tree that can be traversed in a single stack-based scan. Each interval
represents a right-maximal repeat and all of its occurrences. The repeat is maximal if the bytes
preceding those occurrences are not all equal.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import flatten_strings, lengths_to_offsets

# Sentinel bytes for padding; neither occurs in valid UTF-8.
_OUTSIDE, _ALSO_OUTSIDE = 0xFF, 0xFE


class Repeat(NamedTuple):
    """A repeat of ``length`` bytes at ``column`` in every fragment indexed by ``fragments``."""

    fragments: np.ndarray
    column: int
    length: int


def find_maximal_repeats(
    fragments: pa.Array, start_columns: np.ndarray, min_length: int
) -> Iterator[Repeat]:
    """Yield maximal repeats of at least ``min_length`` bytes, in descending column order.

    Each UTF-8 fragment is placed in a grid at its start column, aligned so that equal substrings of
    ``min_length`` bytes start in the same column. Only suffixes in the same column can then share a
    prefix that long, so the suffix array is built right to left, with one radix pass per column.
    """
    data, offsets = flatten_strings(fragments)
    end_columns = start_columns + np.diff(offsets)
    # The last grid column is all padding and, as index -1, also precedes the first column.
    positions = np.arange(end_columns.max() + 1)
    in_fragment = (positions >= start_columns[:, None]) & (
        positions < end_columns[:, None]
    )
    grid = np.full(in_fragment.shape, _OUTSIDE, np.uint8)
    grid[in_fragment] = data
    # This copy uses a different sentinel, which guarantees a mismatch at the end of a suffix.
    comparison_grid = np.where(in_fragment, grid, _ALSO_OUTSIDE)
    transposed_grid = np.ascontiguousarray(grid.T)

    order = np.arange(len(grid))
    for column in reversed(range(end_columns.max())):
        order = order[np.argsort(transposed_grid[column][order], kind="stable")]
        suffixes = order[
            ((start_columns <= column) & (column + min_length <= end_columns))[order]
        ]
        if len(suffixes) < 2:
            continue
        lcp = (
            grid[suffixes[:-1], column:] != comparison_grid[suffixes[1:], column:]
        ).argmax(axis=1)
        lcp = np.append(np.where(lcp < min_length, 0, lcp), 0)
        preceding_bytes = transposed_grid[column - 1][suffixes]
        is_left_diverse = (
            (preceding_bytes != np.roll(preceding_bytes, -1))
            | (preceding_bytes == _OUTSIDE)
        ) & (lcp > 0)
        cumulative_mismatches = lengths_to_offsets(is_left_diverse)
        # Most trees can be skipped: the same byte precedes every leaf, so they extend to the left.
        tree_ids = lengths_to_offsets(lcp == 0)[:-1]
        candidate_ranks = np.flatnonzero(
            np.bincount(tree_ids, is_left_diverse)[tree_ids]
        )
        for first, last, length in iter_lcp_intervals(
            zip(candidate_ranks.tolist(), lcp[candidate_ranks].tolist())
        ):
            if cumulative_mismatches[last] > cumulative_mismatches[first]:
                yield Repeat(suffixes[first : last + 1], column, length)


def iter_lcp_intervals(
    lcp_entries: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield (first rank, last rank, prefix length) for each LCP interval, in post-order.

    Each input entry pairs a suffix's rank with its LCP with the next suffix (0 for the last).
    """
    stack = [(0, 0)]
    for rank, lcp in lcp_entries:
        first = rank
        while lcp < stack[-1][0]:
            length, first = stack.pop()
            yield first, rank, length
        if lcp > stack[-1][0]:
            stack.append((lcp, first))

"""Executor-side repeated substring detection: split texts into fragments and compare them."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from footfall.llm.arrays import lengths_to_offsets, find_run_starts
from footfall.llm.shards import CountLookup
from footfall.llm.suffix_arrays import Repeat, find_maximal_repeats

FRAGMENTS_SCHEMA = (
    "anchor long, column long, fragment binary, count long, "
    "places array<struct<text_key binary, starts array<int>>>"
)

_OCCURRENCES_TYPE = pa.list_(
    pa.struct({"text_key": pa.binary(), "starts": pa.list_(pa.int32())})
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Winnowing:
    """Selects an anchor (minimizer) per ``min_length``-byte window and groups windows by anchor."""

    min_length: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions per window."""
        return ceil(self.min_length * 2 / 3)

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash, its position and the first window that selects it."""
        anchor_length = self.min_length - self.choices + 1
        n_positions = (
            len(text) - anchor_length + 1 if len(text) >= self.min_length else 0
        )
        prefixes = np.ndarray(
            n_positions, "<u8", text + bytes(8), strides=1
        ) << 8 * max(8 - anchor_length, 0)
        prefixes *= _HASH_MULTIPLIER
        minima = (prefixes ^ prefixes >> 32) * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
            n_positions, dtype=np.uint64
        )
        span = 1
        while span < self.choices:
            step = min(span, self.choices - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        window_starts = find_run_starts(minima)
        positions = minima[window_starts].astype(np.uint32).astype(np.int64)
        hashes = [
            xxh3_64_intdigest(text[pos : pos + anchor_length])
            for pos in positions.tolist()
        ]
        return np.array(hashes, np.uint64), positions, window_starts

    def fragments_of(self, shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Return a shard's distinct fragments that may repeat, with occurrences in ``places``.

        ``column`` is the offset that aligns fragments on their anchor position.
        """
        texts = shard["text"].to_pylist()
        text_anchors = [self.anchors(text) for text in texts]
        anchor_hashes = [hashes for hashes, _, _ in text_anchors]
        split_offsets = lengths_to_offsets(list(map(len, anchor_hashes)))[1:-1]
        shared_masks = np.split(
            lookup_counts(np.concatenate(anchor_hashes)) > 1, split_offsets
        )
        occurrences = defaultdict(dict)
        for key, text, (hashes, positions, starts), is_shared in zip(
            shard["text_key"].to_pylist(), texts, text_anchors, shared_masks
        ):
            if not is_shared.any():
                continue
            ends = np.append(starts[1:], len(text) - self.min_length + 1)
            columns = self.choices - 1 - (positions - starts)
            rows = np.column_stack([hashes.view(np.int64), columns, starts, ends])[
                is_shared
            ]
            for anchor, column, start, end in rows.tolist():
                fragment = text[start : end + self.min_length - 1]
                occurrences[anchor, column, fragment].setdefault(key, []).append(start)
        anchors, columns, fragments = zip(*occurrences) if occurrences else ([], [], [])
        return pa.table(
            {
                "anchor": pa.array(anchors, pa.int64()),
                "column": pa.array(columns, pa.int64()),
                "fragment": pa.array(fragments, pa.binary()),
                "count": pa.array(
                    [sum(map(len, occ.values())) for occ in occurrences.values()],
                    pa.int64(),
                ),
                "places": pa.array(
                    [list(occ.items()) for occ in occurrences.values()],
                    _OCCURRENCES_TYPE,
                ),
            }
        )

    def covered(self, bucket: pa.Table) -> pa.Table:
        """Return the byte range covered by repeats in each fragment.

        Fragments are too short to have gaps in coverage, so one range per fragment is enough.
        """
        starts, ends = np.zeros((2, len(bucket)), np.int64)
        for rows, column, length in self._repeats(bucket):
            starts[rows] = column
            ends[rows] = np.maximum(ends[rows], column + length)
        columns = bucket["column"].to_numpy()
        range_columns = {"offset": starts - columns, "end": ends - columns}
        key_columns = {"anchor": bucket["anchor"], "kind": bucket["kind"]}
        return pa.table(key_columns | range_columns).filter(ends > 0)

    def members(self, bucket: pa.Table) -> pa.Table:
        """Return one row per (repeat, containing fragment) pair."""
        fragments = bucket["fragment"].to_pylist()
        columns = bucket["column"].to_pylist()
        matches = [
            (row, column - columns[row], length)
            for rows, column, length in self._repeats(bucket)
            for row in set(rows.tolist())
        ]
        ids = [
            xxh3_128_digest(fragments[row][pos : pos + length])
            for row, pos, length in matches
        ]
        rows, offsets, lengths = np.array(matches, np.int64).reshape(-1, 3).T
        repeat_columns = {
            "repeat_id": pa.array(ids, pa.binary()),
            "length": lengths,
            "offset": offsets,
        }
        return pa.table(
            {name: bucket[name].take(rows) for name in ("anchor", "kind")}
            | repeat_columns
        )

    def _repeats(self, bucket: pa.Table) -> Iterator[Repeat]:
        """Yield repeats among distinct fragments, including a fragment twice if it recurs."""
        rows = np.repeat(np.arange(len(bucket)), bucket["count"].to_numpy().clip(max=2))
        inputs = (
            bucket["fragment"].combine_chunks().take(rows),
            bucket["column"].to_numpy()[rows],
        )
        for fragment_indices, column, length in find_maximal_repeats(
            *inputs, self.min_length
        ):
            yield Repeat(rows[fragment_indices], column, length)

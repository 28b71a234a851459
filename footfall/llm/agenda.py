"""BPE merging with a priority queue of adjacent symbol pairs, ordered by merge rank."""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import flatten_lists, filter_list_values, lengths_to_offsets
from footfall.llm.vocabularies import BARRIER, ID_BITS, NO_MERGE, Merges


def merge_by_agenda(sequences: pa.ListArray, merges: Merges) -> pa.ListArray:
    """Merge ``BARRIER``-terminated symbol sequences into tokens, in O(n log n) per sequence.

    Each heap entry packs a pair's rank in the high bits and its position in the low bits, so the
    lowest rank is popped first and the leftmost pair wins ties. Symbols form a doubly linked list.
    Each merge pushes up to two new candidate pairs, and stale entries are skipped when popped.
    """
    flat_symbols, offsets = flatten_lists(sequences)
    positions = np.arange(len(flat_symbols))
    ranks, initial_merged_ids = merges.look_up(flat_symbols, np.roll(flat_symbols, -1))
    initial_candidates = ranks << 32 | positions
    is_mergeable = ranks < NO_MERGE
    entries = initial_candidates[is_mergeable].tolist()
    symbols = flat_symbols.tolist()
    candidates = initial_candidates.tolist()
    merged_ids = initial_merged_ids.tolist()
    prev_positions = (positions - 1).tolist()
    next_positions = (positions + 1).tolist()
    lookup_merge = merges.by_pair.get

    for start, end in pairwise(lengths_to_offsets(is_mergeable)[offsets].tolist()):
        heap = entries[start:end]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & 0xFFFFFFFF
            if candidates[pos] != entry:
                continue
            removed_pos = next_positions[pos]
            prev_pos = prev_positions[pos]
            next_pos = next_positions[pos] = next_positions[removed_pos]
            prev_positions[next_pos] = pos
            merged_id = symbols[pos] = merged_ids[pos]
            symbols[removed_pos] = BARRIER
            candidates[prev_pos] = candidates[pos] = candidates[removed_pos] = None
            if merge := lookup_merge(symbols[prev_pos] << ID_BITS | merged_id):
                rank, merged_ids[prev_pos] = merge
                candidates[prev_pos] = entry = rank << 32 | prev_pos
                heappush(heap, entry)
            if merge := lookup_merge(merged_id << ID_BITS | symbols[next_pos]):
                rank, merged_ids[pos] = merge
                candidates[pos] = entry = rank << 32 | pos
                heappush(heap, entry)

    flat_symbols = np.array(symbols, np.int32)
    return filter_list_values(flat_symbols, offsets, flat_symbols != BARRIER)

"""Token counting with BPE merges vectorized over batches of pre-tokens."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.agenda import merge_by_agenda
from footfall.llm.arrays import flatten_lists, filter_list_values, lengths_to_offsets
from footfall.llm.columns import single_eval_udf, sanitize_text
from footfall.llm.vocabularies import (
    BARRIER,
    NO_MERGE,
    Merges,
    Vocabulary,
    load_vocabulary,
    merge_pretokens,
)

# Each round shortens a sequence by one symbol, so a very long run of letters would take quadratic
# time. Pre-tokens with more symbols than this use a heap-based merge that gives the same tokens.
_MAX_VECTORIZED_LENGTH = 256


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, limit: int = 4096, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Counts match the reference library (tokenizers for ``.json``, sentencepiece for ``.model``)
    without added special tokens, truncation or padding. A text's token ids are never materialized:
    its count is the sum of the token counts of its pre-tokens.

    Rows are processed independently, without a shuffle: other columns may have any type, duplicate
    rows are preserved and empty input produces an empty result. Texts are never truncated, and null
    or empty text has 0 bytes and 0 tokens. Existing columns with the same names are overwritten.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge = partial(merge_in_step, vocabulary)
        for texts in batches:
            for tokens, indices, offsets in merge_pretokens(vocabulary, texts, merge):
                token_offsets = tokens.offsets.to_numpy()
                yield pa.array(
                    np.diff(
                        lengths_to_offsets(
                            token_offsets[indices + 1] - token_offsets[indices]
                        )[offsets]
                    )
                )

    content = sanitize_text(text)
    size_columns = {
        "n_bytes": F.octet_length(content).cast("long"),
        "n_tokens": single_eval_udf(count_tokens_udf)(content),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def merge_in_step(vocabulary: Vocabulary, pretokens: pa.Array) -> pa.ListArray:
    """Apply BPE merges to a batch of pre-tokens and return the token ids of each."""
    sequences = vocabulary.symbols(pretokens)
    is_long = sequences.value_lengths().to_numpy() > _MAX_VECTORIZED_LENGTH
    short_indices = np.flatnonzero(~is_long)
    long_indices = np.flatnonzero(is_long)
    indices, tokens = zip(
        *_iter_merge_rounds(
            short_indices, sequences.take(short_indices), vocabulary.merges
        ),
        *(
            [
                (
                    long_indices,
                    merge_by_agenda(sequences.take(long_indices), vocabulary.merges),
                )
            ]
            if len(long_indices)
            else []
        ),
    )
    return pa.concat_arrays(tokens).take(np.argsort(np.concatenate(indices)))


def _iter_merge_rounds(
    indices: np.ndarray, sequences: pa.ListArray, merges: Merges
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Merge the lowest-ranked pair in every sequence, one vectorized round at a time.

    Each round yields the indices and tokens of the sequences with no mergeable pair left and drops
    them from the working arrays. Only the two pairs adjacent to each merge are looked up again.
    """
    symbols, offsets = flatten_lists(sequences)
    symbols = symbols.copy()
    lengths = np.diff(offsets)
    ranks, merged_ids = merges.look_up(symbols, np.roll(symbols, -1))
    while len(indices):
        # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
        best_pairs = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        is_active = best_pairs >> 32 < NO_MERGE
        keep_mask = np.repeat(is_active, lengths)
        finished = symbols[~keep_mask]
        yield indices[~is_active], filter_list_values(
            finished, lengths_to_offsets(lengths[~is_active]), finished != BARRIER
        )

        merge_pos = best_pairs[is_active] & 0xFFFFFFFF
        symbols[merge_pos], keep_mask[merge_pos + 1] = merged_ids[merge_pos], False
        relative_pos = merge_pos - offsets[:-1][is_active]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        merged_ids = merged_ids[keep_mask]
        indices = indices[is_active]
        lengths = lengths[is_active] - 1
        offsets = lengths_to_offsets(lengths)
        merge_pos = offsets[:-1] + relative_pos
        for left in merge_pos - 1, merge_pos:
            ranks[left], merged_ids[left] = merges.look_up(
                symbols[left], symbols[left + 1]
            )

"""Synthetic texts and tables for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from footfall.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "Hello, world! It's 12.5% done, isn't it?",
    "  two  spaces,   three and a tail   ",
    " " * 37 + "indented\r\n\r\nlines;\r\n",
    "▁literal ▁▁ marks▁",
    "<s>special</s> <unk> <0x41> a  <|endoftext|>b<|endoftext|> \u00a0 <|endoftext|>",
    "naïve Straße ÆØÅ İstanbul e\u0301 привет, мир 日本語のテキスト 🙂🙂 \U0010ffff",
    "no\u00a0break \u00a0 and\u2003 wide \u3000spaces\u0085 \x1c end",
    "nul\x00 and \x7f\ufffd controls\x0b\x0c",
    "a" * 3000,
    "ab" * 700 + " " * 900 + "=" * 500,
]


def make_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pé ra sü ti vo wa xe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple[int | None, str | None]]):
    """Create a documents DataFrame from (id, text) pairs, with nulls in the other columns."""
    return create_literal_df(
        spark, [(i, text, None, None, None) for i, text in rows], DOCUMENTS_SCHEMA
    )


def to_multiset(df) -> Counter:
    """Collect a DataFrame into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def min_id_per_component(
    ids: Sequence[int | None], adjacency: Sequence[set[int]]
) -> list[int | None]:
    """Return the minimum non-null id in each node's connected component."""
    min_ids = []
    for start in range(len(ids)):
        visited, frontier = {start}, {start}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited |= frontier
        min_ids.append(
            min((ids[node] for node in visited if ids[node] is not None), default=None)
        )
    return min_ids

"""A lexicon of abusive terms with fuzzy matching for misspellings.

Terms are stored in a trie and matched with a Levenshtein automaton. Each state is the set of trie
nodes reachable from the characters read so far, with the minimum edit distance to each. States and
transitions are cached lazily, so matching costs one lookup per character until the dead state is
reached, regardless of lexicon size. An edit is an insertion, deletion, substitution or
transposition of adjacent characters.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Leetspeak substitutions, which do not count as edits.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Minimum term lengths for allowing one and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = 5, 9
_MAX_STATES = 50_000

# (node, edit distance) pairs. A negated node marks a pending transposition of its last two letters.
State = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Lexicon:
    """Lowercase ``terms`` and ``stems``, mapped to the probability that a text using them is toxic.

    Stems match by prefix. Terms also match words within a small edit distance, and each edit
    multiplies the weight by ``edit_factor``. ``safe_words`` is an allowlist of false positives.
    """

    terms: Mapping[str, float]
    stems: Mapping[str, float] = field(default_factory=dict)
    safe_words: frozenset[str] = frozenset()
    edit_factor: float = 0.5

    def spells(self, word: str) -> bool:
        """Return whether the word exactly matches a term or starts with a stem."""
        return word in self.terms or word.startswith(tuple(self.stems))


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed when matching the term."""
    return sum(len(term) >= length for length in _EDIT_LENGTH_THRESHOLDS)


class Matcher:
    """Scores words by fuzzy matching against a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._children: list[dict[str, int]] = [{}]
        self._spellings = [""]
        # Edit budget per node: the maximum edit distance allowed by any term in its subtree.
        self._slack = [len(_EDIT_LENGTH_THRESHOLDS)]
        for term in lexicon.terms:
            self._insert(term, max_edit_distance(term))
        for stem in lexicon.stems:
            self._insert(stem, 0)
        self._forget()

    def weight(self, word: str) -> float:
        """Return the weight of the best match for a lowercase word, or 0 if nothing matches."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        transitions = self._moves
        state_id = 1
        stem_weight = 0.0
        for char in word:
            if (next_id := transitions[state_id].get(char)) is None:
                next_id = transitions[state_id][char] = self._number(
                    self._step(state_id, char)
                )
            if not (state_id := next_id):
                break
            stem_weight = self._stem_weights[state_id] or stem_weight
        weight = max(self._term_weights[state_id], stem_weight)
        return 0.0 if weight and word in self._lexicon.safe_words else weight

    def _insert(self, term: str, max_edits: int) -> None:
        node = 0
        for length, char in enumerate(term, 1):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._spellings.append(term[:length])
                self._slack.append(0)
            self._slack[node] = max(self._slack[node], max_edits)

    def _forget(self) -> None:
        """Reset the state cache to the dead state (id 0) and the start state (id 1)."""
        self._numbers: dict[State, int] = {}
        self._states, self._moves, self._term_weights, self._stem_weights = (
            [],
            [],
            [],
            [],
        )
        self._number(())
        self._number(self._closure([(0, 0)]))

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            lexicon = self._lexicon
            prefixes = [
                (self._spellings[node], edits) for node, edits in state if node >= 0
            ]
            term_weights = [
                lexicon.terms[term] * lexicon.edit_factor**edits
                for term, edits in prefixes
                if term in lexicon.terms and edits <= max_edit_distance(term)
            ]
            stem_weights = [
                lexicon.stems.get(stem, 0.0) for stem, edits in prefixes if not edits
            ]
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._term_weights.append(max(term_weights, default=0.0))
            self._stem_weights.append(max(stem_weights, default=0.0))
        return self._numbers[state]

    def _step(self, state_id: int, char: str) -> State:
        """Consume a character as an insertion, match, substitution or transposition."""
        variants = char + _LEET_SUBSTITUTIONS.get(char, "")
        candidates = []
        for node, edits in self._states[state_id]:
            if node < 0:
                if self._spellings[-node][-2] in variants:
                    candidates.append((-node, edits))
                continue
            candidates.append((node, edits + 1))
            for expected, child in self._children[node].items():
                candidates.append((child, edits + (expected not in variants)))
                successors = self._children[child]
                candidates += [
                    (-successors[c], edits + 1) for c in variants if c in successors
                ]
        return self._closure(candidates)

    def _closure(self, candidates: Iterable[tuple[int, int]]) -> State:
        """Compute the epsilon closure over deletions, pruning nodes over their edit budget."""
        min_edits: dict[int, int] = {}
        stack = list(candidates)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._slack[abs(node)] + 1):
                min_edits[node] = edits
                if node >= 0 and edits < self._slack[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return tuple(sorted(min_edits.items()))

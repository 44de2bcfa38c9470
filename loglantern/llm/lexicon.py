"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton is intersected with a trie of all terms. Each state holds the trie
nodes reachable from the current prefix and the minimum edit distance to each. States and
transitions are cached, so matching costs one lookup per character, and most words fail early.

An edit is an insertion, deletion, substitution or transposition of adjacent characters. ``MASK``
in a word is a wildcard that matches any single character.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

MASK = "*"


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, lower for short terms to limit false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    budget: int = 0
    term: str | None = None
    children: dict[str, "_Node"] = field(default_factory=dict)


# A pending transposition: (expected next character, target node, edit distance at that node).
_Substitution = tuple[str, _Node, int]


class _State(dict):
    """Maps a character to the next state, or to None if no term can still match."""

    def __init__(
        self,
        automaton: "LexiconAutomaton",
        distances: dict[_Node, int],
        transpositions: frozenset[_Substitution],
    ):
        super().__init__()
        self._automaton = automaton
        self._reached = distances
        self._swaps = transpositions
        self.matches = sorted(
            (edits, node.term)
            for node, edits in distances.items()
            if node.term is not None and edits <= allowed_edits(node.term)
        )

    def __missing__(self, char: str) -> "_State | None":
        inserted = [(node, edits + 1) for node, edits in self._reached.items()]
        advanced = [
            (child, edits + (char not in (label, MASK)))
            for node, edits in self._reached.items()
            for label, child in node.children.items()
        ]
        transposed = [
            (node, edits) for expected, node, edits in self._swaps if expected == char
        ]
        pending_transpositions = frozenset(
            (label, grandchild, edits + 1)
            for node, edits in self._reached.items()
            for label, child in node.children.items()
            if (grandchild := child.children.get(char)) and edits < grandchild.budget
        )
        self[char] = next_state = self._automaton.state(
            inserted + advanced + transposed, pending_transpositions
        )
        return next_state


class LexiconAutomaton:
    """Matches words against all terms at once."""

    def __init__(self, terms: Iterable[str]):
        root, self._states = _Node(), {}
        for term in terms:
            path = [root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._start = self.state([(root, 0)])

    def matches(self, word: str) -> list[tuple[int, str]]:
        """Return ``(edits, term)`` for each term within its allowed distance, closest first."""
        state = self._start
        for char in word:
            if (state := state[char]) is None:
                return []
        return state.matches

    def state(
        self,
        frontier: list[tuple[_Node, int]],
        transpositions: frozenset[_Substitution] = frozenset(),
    ) -> _State | None:
        """Return the cached state for these nodes and those reachable from them by deletions."""
        distances = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        if not distances and not transpositions:
            return None
        key = frozenset(distances.items()), transpositions
        if key not in self._states:
            self._states[key] = _State(self, distances, transpositions)
        return self._states[key]

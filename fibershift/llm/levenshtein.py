"""Fuzzy lookup of the lexicon terms within a bounded edit distance of a word.

The word's Levenshtein automaton is intersected with a trie of the terms: after each character, a state of the
product automaton is a trie node paired with the minimum number of edits needed to reach it. The set of active states
depends only on the prefix read so far, so each transition is computed once and cached, and costs a single dictionary
lookup for all later words.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

MAX_CACHED_TRANSITIONS = 300_000


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    reach: int = 0


@dataclass(eq=False)
class _AutomatonState:
    edits: dict[_TrieNode, int]
    matches: dict[str, int]
    steps: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyLexicon:
    """A set of terms, each with its own maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(self, allowed_edits: Mapping[str, int]):
        self.allowed_edits = allowed_edits
        self.root = _TrieNode(reach=max(allowed_edits.values(), default=0))
        for term, max_edits in allowed_edits.items():
            node = self.root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.reach = max(node.reach, max_edits)
            node.term = term
        self._forget()

    def _forget(self) -> None:
        self.states: dict[frozenset, _AutomatonState] = {}
        self.steps = 0
        self.start = self._state([(self.root, 0)])

    def _state(self, node_costs: Iterable[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for these nodes and all nodes reachable from them by deleting characters of a term."""
        edits, stack = {}, list(node_costs)
        while stack:
            node, cost = stack.pop()
            if cost < edits.get(node, node.reach + 1):
                edits[node] = cost
                stack += [
                    (child, cost + 1)
                    for child in node.children.values()
                    if cost < child.reach
                ]
        if (cache_key := frozenset(edits.items())) not in self.states:
            candidates = {
                node.term: cost for node, cost in edits.items() if node.term is not None
            }
            matches = {
                term: cost
                for term, cost in candidates.items()
                if cost <= self.allowed_edits[term]
            }
            self.states[cache_key] = _AutomatonState(edits, matches)
        return self.states[cache_key]

    def _step(self, state: _AutomatonState, input_char: str) -> _AutomatonState:
        insertions = [(node, cost + 1) for node, cost in state.edits.items()]
        matches_or_substitutions = [
            (child, cost + (char != input_char))
            for node, cost in state.edits.items()
            for char, child in node.children.items()
        ]
        self.steps += 1
        return state.steps.setdefault(
            input_char, self._state(insertions + matches_or_substitutions)
        )

    def matches(self, word: str) -> Mapping[str, int]:
        """Return each term that matches ``word`` within its allowed edits, mapped to the edit distance."""
        if self.steps > MAX_CACHED_TRANSITIONS:
            self._forget()
        state = self.start
        for char in word:
            state = state.steps.get(char) or self._step(state, char)
            if not state.edits:
                break
        return state.matches

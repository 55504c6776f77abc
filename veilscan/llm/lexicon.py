"""Finding lexicon terms in texts, misspelled ones included: Levenshtein automata over a trie."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np


@cache
def _letters() -> np.ndarray:
    """For each code point, 1 if it is a letter (or a mark on one), else 0."""
    return np.array([c.isalpha() or 0x300 <= i < 0x370 for i, c in enumerate(map(chr, range(0x110000)))], dtype=np.int16)


class FuzzyLexicon:
    """All terms of a lexicon as one automaton that forgives one edit in terms of ``fuzzy_from`` letters or more.

    A state is the set of trie nodes that the letters read so far can reach with no edit or one:
    the trie run in step with the Levenshtein automaton of every term. States are made when a text
    first reaches them, so the table grows with what texts hold near the lexicon, not with all
    that one edit could produce. Many words advance at once, one letter a step, and most of them
    die after two or three letters.
    """

    def __init__(self, terms: Sequence[str], fuzzy_from: int = 5):
        self.terms = list(terms)
        self.fuzzy_from = fuzzy_from
        alphabet = sorted({c for t in terms for c in t})
        self.symbols = _letters().copy()
        for i, c in enumerate(alphabet):
            for form in {c, c.upper(), c.lower()}:
                if len(form) == 1:
                    self.symbols[ord(form)] = i + 2
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int] = [-1]
        for number, term in enumerate(terms):
            node = 0
            for c in term:
                node = self.children[node].setdefault(alphabet.index(c) + 2, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.ends.append(-1)
            self.ends[node] = number
        self.width = len(alphabet) + 2
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.states: list[frozenset] = [frozenset()]
        self.accepts = np.full(1024, -1, dtype=np.int64)
        self.next = np.full((1024, self.width), -1, dtype=np.int32)
        self.next[0] = 0
        self.start = self._number({(0, 0)})

    def _number(self, nodes: set[tuple[int, int]]) -> int:
        """The number of the state with these (node, edits) pairs, a letter missed in the text included."""
        for node, edits in list(nodes):
            if not edits:
                nodes.update((child, 1) for child in self.children[node].values())
        state = frozenset((n, e) for n, e in nodes if not e or (n, 0) not in nodes)
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.accepts = np.concatenate([self.accepts, np.full_like(self.accepts, -1)])
            found = [
                (edits, self.ends[n]) for n, edits in state
                if self.ends[n] >= 0 and (not edits or len(self.terms[self.ends[n]]) >= self.fuzzy_from)
            ]
            if found:
                edits, term = min(found)
                self.accepts[number] = 2 * term + edits
        return number

    def _advance(self, state: int, symbol: int) -> int:
        nodes: set[tuple[int, int]] = set()
        for node, edits in self.states[state]:
            child = self.children[node].get(symbol)
            if child is not None:
                nodes.add((child, edits))
            if not edits:
                nodes.add((node, 1))
                nodes.update((c, 1) for c in self.children[node].values())
        return self._number(nodes)

    def match(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words match: their positions, the term's number, and the edits (0 or 1)."""
        found_at, found = [], []
        alive, states = np.arange(len(starts)), np.full(len(starts), self.start, dtype=np.int32)
        step = 0
        while len(alive):
            over = ends[alive] - starts[alive] == step
            hit = over & (self.accepts[states] >= 0)
            found_at.append(alive[hit])
            found.append(self.accepts[states[hit]])
            alive, states = alive[~over], states[~over]
            symbol = symbols[starts[alive] + step]
            after = self.next[states, symbol]
            if (new := after < 0).any():
                for code in np.unique(states[new].astype(np.int64) * self.width + symbol[new]).tolist():
                    state, letter = divmod(code, self.width)
                    reached = self._advance(state, letter)
                    self.next[state, letter] = reached
                after = self.next[states, symbol]
            alive, states = alive[after > 0], after[after > 0]
            step += 1
        at, codes = np.concatenate(found_at or [np.zeros(0, np.int64)]), np.concatenate(found or [np.zeros(0, np.int64)])
        order = np.argsort(at)
        return at[order], codes[order] >> 1, codes[order] & 1

"""A double-array trie over sequences of numbers, built and walked in numpy.

Numbers are split into digits of six bits, so that a state has at most 64 followers.
The follower of a state by a digit lies at ``base[state] + digit``, if ``check`` names
that state there: a step is two look-ups, whatever the number of sequences.
"""

from __future__ import annotations

import numpy as np

ROOT, DEAD = 0, 1
DIGIT_BITS = 6
FANOUT = 1 << DIGIT_BITS
#: Random places tried for the followers of a state before they get a block of their own.
TRIES = 16


def _firsts(values: np.ndarray) -> np.ndarray:
    """Marks the first occurrence of each value."""
    found = np.zeros(len(values), bool)
    found[np.unique(values, return_index=True)[1]] = True
    return found


class DoubleArray:
    """A trie of sequences of numbers from 1 to ``most``."""

    def __init__(self, sequences: np.ndarray, most: int):
        """``sequences`` has one row for each, with 0 after its end."""
        self.digits = max(1, -(-int(most).bit_length() // DIGIT_BITS))
        size = 2 * len(sequences) * self.digits + 4 * FANOUT
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.check[[ROOT, DEAD]] = np.iinfo(np.int32).max
        random = np.random.default_rng(0)
        states = np.full(len(sequences), ROOT, np.int32)
        for numbers in sequences.T:
            longer = np.flatnonzero(numbers)
            for place in range(self.digits):
                states[longer] = self._add(states[longer], self._digit(numbers[longer], place), random)
        self.ends = states  # the state that each sequence leads to

    def _digit(self, numbers: np.ndarray, place: int) -> np.ndarray:
        return (numbers >> (DIGIT_BITS * place)) & (FANOUT - 1)

    def _add(self, states: np.ndarray, digits: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Gives every state its follower by its digit; all followers of these states come in one call."""
        edges, where = np.unique(states.astype(np.int64) * FANOUT + digits, return_inverse=True)
        parents, digits = edges // FANOUT, edges % FANOUT
        heads = np.flatnonzero(np.diff(parents, prepend=-1))
        degrees = np.diff(np.append(heads, len(edges)))
        found = np.zeros(len(edges), np.int64)

        def place(chosen: np.ndarray, bases: np.ndarray) -> np.ndarray:
            """Puts the followers of these parents at their bases; returns the parents that did not fit."""
            starts = np.append(0, np.cumsum(degrees[chosen]))[:-1]
            own = np.repeat(heads[chosen] - starts, degrees[chosen]) + np.arange(degrees[chosen].sum())
            slots = np.repeat(bases, degrees[chosen]) + digits[own]
            fits = np.logical_and.reduceat((self.check[slots] < 0) & _firsts(slots), starts)
            put = np.repeat(fits, degrees[chosen])
            found[own[put]] = slots[put]
            self.check[slots[put]] = parents[own[put]]
            self.base[parents[heads[chosen[fits]]]] = bases[fits]
            return chosen[~fits]

        for least in (32, 16, 8, 4, 2, 1):  # those with most followers while there is most room
            left = np.flatnonzero((degrees >= least) & (degrees < 2 * least + (least == 32)))
            for _ in range(TRIES):
                if len(left):
                    left = place(left, random.integers(1, len(self.check) - FANOUT, len(left)))
            if len(left):
                end = len(self.check)
                self.base = np.append(self.base, np.zeros(FANOUT * len(left), np.int32))
                self.check = np.append(self.check, np.full(FANOUT * len(left), -1, np.int32))
                place(left, end + FANOUT * np.arange(len(left)))
        return found[where]

    def step(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The follower of each state by its number, DEAD where there is none."""
        for place in range(self.digits):
            found = self.base[states] + self._digit(numbers, place)
            states = np.where(self.check[found] == states, found, DEAD)
        return states

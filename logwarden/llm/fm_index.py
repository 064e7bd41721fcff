"""Full-text index over a sequence of symbols, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` symbols or more.

    Each round compares twice as many symbols, and only of suffixes that still equal another one.
    """
    order = np.argsort(text, kind="stable")
    found, ties, known = text[order], np.arange(len(text)), 1
    rank = np.zeros(len(text), np.int64)
    while True:
        new = np.append(True, found[1:] != found[:-1])
        heads = np.flatnonzero(new)
        rank[order[ties]] = np.repeat(ties[heads], np.diff(np.append(heads, len(ties))))
        ties = ties[~(new & np.append(new[1:], True))]
        if known >= depth or not len(ties):
            return order
        own = order[ties]
        after = own + known
        # The end of the text comes before every symbol.
        found = rank[own] << 32 | np.where(after < len(text), rank[np.minimum(after, len(text) - 1)] + 1, 0)
        by = np.argsort(found, kind="stable")
        found, order[ties] = found[by], own[by]
        known *= 2


class FMIndex:
    """Finds how often runs of up to ``depth`` symbols occur in a text.

    The text ends with a symbol that is never searched. The places of each symbol in the column of symbols
    before the ordered suffixes lie in one sorted array, so that a step of a search is one look-up in it,
    whatever the number of different symbols.
    """

    def __init__(self, text: np.ndarray, depth: int):
        text = np.asarray(text, np.int64)
        before = text[suffix_order(text, depth) - 1]  # the first suffix has the text's last symbol
        self.places = np.sort(before << 32 | np.arange(len(text)))

    def everywhere(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with nothing, for so many searches."""
        return np.zeros(count, np.int64), np.full(count, len(self.places))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with each symbol followed by what was searched so far."""
        symbols = symbols << 32
        return np.searchsorted(self.places, symbols | low), np.searchsorted(self.places, symbols | high)

"""The full-text index against brute force, and what a search costs."""

import time
from collections import Counter

import numpy as np

from logwarden.llm.fm_index import FMIndex


def searched(text: np.ndarray, depth: int, index: FMIndex | None = None) -> np.ndarray:
    """How often each run of ``depth`` symbols occurs, by its first symbol."""
    index = index or FMIndex(text, depth)
    last = np.arange(depth - 1, len(text) - 1)
    low, high = index.everywhere(len(last))
    for step in range(depth):
        low, high = index.extend(text[last - step], low, high)
    return high - low


def test_runs_are_counted_as_by_brute_force():
    rng = np.random.default_rng(1)
    for symbols, depth in ((1, 1), (1, 7), (2, 5), (3, 8), (50, 3)):
        text = np.append(rng.integers(1, symbols + 1, 400), 0)
        runs = [tuple(text[k : k + depth].tolist()) for k in range(len(text) - depth)]
        times = Counter(runs)
        assert searched(text, depth).tolist() == [times[r] for r in runs]


def test_a_search_costs_much_the_same_with_two_words_or_very_many():
    rng = np.random.default_rng(1)

    def seconds(symbols: int) -> float:
        text = np.append(rng.integers(1, symbols + 1, 50_000), 0)
        index, took = FMIndex(text, 8), []
        for _ in range(5):
            began = time.process_time()
            searched(text, 8, index)
            took.append(time.process_time() - began)
        return min(took)

    assert seconds(60_000) < 4 * seconds(2)

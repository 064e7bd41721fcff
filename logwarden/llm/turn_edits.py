"""The cheapest edits that give a conversation legal roles, by iterative-deepening A*.

A conversation is a string with one letter a turn: its role's initial, a capital if the turn is cut short,
``x`` if it has to go. Roles are legal if they read (s?(ua)+)?: perhaps a system turn, then user and
assistant in turn. Edits: D deletes (3), I inserts the role that is due (2), K keeps (0), R gives a turn the
role that is due (2); a turn cut short that stays costs 1 more.
"""

from __future__ import annotations

from functools import lru_cache

#: The state behind each role in each state: at the start, behind the system turn, behind a user turn that
#: waits for its answer, behind an answer.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that is due in each state.
DUE = ("u", "u", "a", "u")
#: A conversation may end at its start, if nothing is left, or behind an answer.
ENDS = (0, 3)
#: Turns that are searched at once. A longer conversation is a chain of searches, so the time grows with its
#: length, not with the square of it.
BLOCK = 8


@lru_cache(200_000)
def search(turns: str, start: int, end: int, last: bool) -> tuple[int, str] | None:
    """(cost, edits) of the cheapest way from one state to another, the least in ASCII order of those; none
    if there is no way. Only behind the last turn of all may turns be inserted at the end."""
    if end < 2 and start > end or (start, end) == (0, 1) and not {"s", "S"} & set(turns):
        return None
    least = [0]  # what the turns from here on cost at least
    for turn in reversed(turns):
        least.append(least[-1] + (3 if turn == "x" else turn.isupper()))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}  # the largest budget that was too small from here

    def path(at: int, state: int, budget: int) -> str | None:
        if at == len(turns) and state == end:
            return ""
        if least[at] > budget or failed.get((at, state), -1) >= budget:
            return None
        for edit, cost, to, then in edits(at, state):
            if cost <= budget and (rest := path(to, then, budget - cost)) is not None:
                return edit + rest
        failed[at, state] = budget
        return None

    def edits(at: int, state: int):
        turn, due = turns[at : at + 1], NEXT[state][DUE[state]]
        if turn:
            yield "D", 3, at + 1, state
        if turn or last:
            yield "I", 2, at, due
        if turn and turn != "x":
            if turn.lower() in NEXT[state]:
                yield "K", int(turn.isupper()), at + 1, NEXT[state][turn.lower()]
            yield "R", 2 + turn.isupper(), at + 1, due

    # Deleting all turns and inserting up to two costs the most that any way needs.
    for bound in range(least[0], 3 * len(turns) + 5):
        if (found := path(0, start, bound)) is not None:
            return bound, found
    return None


def cheapest(turns: str) -> tuple[int, str]:
    """(cost, edits) of a whole conversation."""
    # Per state: cost, place among the edits so far in ASCII order, and the blocks' edits, newest first.
    # Edits of different states up to the same turn are never the start of one another.
    ways: dict[int, tuple[int, int, tuple]] = {0: (0, 0, ())}
    blocks = [turns[k : k + BLOCK] for k in range(0, len(turns), BLOCK)] or [""]
    for number, block in enumerate(blocks, 1):
        last = number == len(blocks)
        found: dict[int, tuple[int, tuple[int, str], tuple]] = {}
        for state, (cost, place, before) in ways.items():
            for end in ENDS if last else range(4):
                if way := search(block, state, end, last):
                    new = (cost + way[0], (place, way[1]), (way[1], before))
                    if end not in found or new[:2] < found[end][:2]:
                        found[end] = new
        order = {key: k for k, key in enumerate(sorted({key for _, key, _ in found.values()}))}
        ways = {end: (cost, order[key], edits) for end, (cost, key, edits) in found.items()}
    cost, _, chain = min(ways.values(), key=lambda way: way[:2])
    parts = []
    while chain:
        parts.append(chain[0])
        chain = chain[1]
    return cost, "".join(reversed(parts))

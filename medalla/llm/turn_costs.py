"""Cheapest edits that bring a run of chat messages into order: maybe a system message, then user and assistant in turn.

A message is written as the first letter of its role, s, u, a or x for any other, in upper case if its text is cut off.
States say what came last: nothing, a system, a user or an assistant message. Costs are vectors with a number for each
state: the least cost of all that follows, less the smallest of the four, as only differences decide.
"""

from __future__ import annotations

from functools import cache

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
Costs = tuple[int, int, int, int]
_NEVER = 1 << 20
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The role that may be inserted in each state.
_WANTED = "uuau"


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs where messages may be inserted first. More than two in a row never pay."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state, _WANTED[state]]]) for state, cost in enumerate(costs)]
    return costs


END: Costs = tuple(_with_inserts([0, _NEVER, _NEVER, 0]))


def _edits(state: int, kind: str) -> list[tuple[str, int, int, str]]:
    """(edit, cost, next state, new role) of what can be done to a message, without inserts."""
    more, kept = CUT_OFF * kind.isupper(), _NEXT.get((state, kind.lower()))
    keep = [("K", KEEP + more, kept, "")] if kept is not None else []
    return [("D", DELETE, state, ""), *keep, ("R", REROLE + more, _NEXT[state, _WANTED[state]], _WANTED[state])]


@cache
def _all_before(kind: str, after: Costs) -> list[int]:
    return _with_inserts([min(cost + after[state] for _, cost, state, _ in _edits(was, kind)) for was in range(4)])


@cache
def before(kind: str, after: Costs) -> Costs:
    """Costs before a message from those after it."""
    costs = _all_before(kind, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def edit(state: int, kind: str, after: Costs) -> tuple[str, int]:
    """What to do at a message, and the next state: roles to insert before it, the edit's letter and any new role.

    Of several cheapest ways, that whose letters (D, I, K, R) come first.
    """
    costs, inserted = _all_before(kind, after), ""
    while True:
        for letter, cost, reached, role in _edits(state, kind):
            if letter != "D" and costs[state] == INSERT + costs[_NEXT[state, _WANTED[state]]]:
                break
            if costs[state] == cost + after[reached]:
                return inserted + letter + role, reached
        inserted += _WANTED[state]
        state = _NEXT[state, _WANTED[state]]


def last_inserts(state: int) -> str:
    """Roles to insert after the last message."""
    return {1: "ua", 2: "a"}.get(state, "")


def costs_after(kinds: str, end: Costs, known: list[Costs] | None = None) -> list[Costs]:
    """Costs after each message, from those after the last one.

    `known` are the results for another end. Once costs are the same as there, so are all before them.
    """
    found = []
    for place in range(len(kinds) - 1, -1, -1):
        if known and known[place] == end:
            return known[: place + 1] + found[::-1]
        found.append(end)
        end = before(kinds[place], end)
    return found[::-1]


def edits(kinds: str, after: list[Costs], state: int) -> tuple[list[str], int]:
    """What to do at each message (see `edit`), and the state after the last one."""
    found = []
    for kind, costs in zip(kinds, after):
        done, state = edit(state, kind, costs)
        found.append(done)
    return found, state

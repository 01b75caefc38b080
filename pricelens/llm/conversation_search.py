"""The cheapest way to put the roles of one conversation in order, by iterative-deepening A*.

A conversation is written as one letter per turn: s, u or a for a system, user or assistant turn, o for
any other role, a capital for a turn whose text is cut off, and x for a turn that has to go.
"""

from __future__ import annotations

from functools import lru_cache

#: What a deletion, an insertion, a new role and a cut-off text that stays cost.
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: What may follow in an order: state -> {role: next state}. 0 is the start, 1 to 3 follow s, u and a.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_STATES, _ENDS = range(4), (0, 3)
#: Long conversations are searched in pieces of this many turns.
PIECE = 16


@lru_cache(maxsize=1 << 15)
def search(turns: str, state: int, goal: int | None) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through `turns`, from a state to a goal; None if there is none.

    Without a goal, the conversation ends here, and turns may be added behind the last one. Edits are
    letters: D deletes a turn, I inserts one, K keeps one, R gives one a new role. Of equally cheap ways,
    the first in the alphabet is found: depth-first search tries edits in that order within a bound on the
    cost, which grows by one until a way is found. No turn is cheaper than its own cheapest edit,
    which bounds what is left; states that failed are remembered with the budget they had.
    """
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "x" or turn.isupper() else REROLE if turn in "so" else 0))
    failed: dict[tuple[int, int], int] = {}

    def way(at: int, now: int, budget: int) -> str | None:
        if at == len(turns) and now in (_ENDS if goal is None else (goal,)):
            return ""
        system_stays = REROLE if now == 0 else 0
        if least[len(turns) - at] - system_stays > budget or failed.get((at, now), -1) >= budget:
            return None
        wanted = "a" if now == 2 else "u"
        edits = []
        if at < len(turns):
            role, flaw = turns[at].lower(), CUT_OFF if turns[at].isupper() else 0
            edits.append(("D", DELETE, at + 1, now))
        if at < len(turns) or goal is None:
            edits.append(("I", INSERT, at, _NEXT[now][wanted]))
        if at < len(turns) and role != "x":
            if role in _NEXT[now]:
                edits.append(("K", flaw, at + 1, _NEXT[now][role]))
            edits.append(("R", REROLE + flaw, at + 1, _NEXT[now][wanted]))
        for edit, cost, then, state_then in edits:
            if cost <= budget and (rest := way(then, state_then, budget - cost)) is not None:
                return edit + rest
        failed[at, now] = budget
        return None

    for bound in range(DELETE * len(turns) + 2 * INSERT + 1):
        if (found := way(0, state, bound)) is not None:
            return bound, found
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits for a whole conversation of any length.

    Pieces are searched for every state at their borders, from the last piece to the first. The edits of
    a piece end with those of its last turn, so ties are settled within a piece.
    """
    pieces = [turns[at : at + PIECE] for at in range(0, len(turns), PIECE)] or [""]
    ways = {state: search(pieces[-1], state, None) for state in (_STATES if len(pieces) > 1 else (0,))}
    costs = {state: way[0] for state, way in ways.items()}
    chosen = [{state: (way[1], 0) for state, way in ways.items()}]
    for k in range(len(pieces) - 2, -1, -1):
        best = {}
        for state in _STATES if k else (0,):
            found = [(way[0] + costs[goal], way[1], goal) for goal in _STATES if (way := search(pieces[k], state, goal))]
            best[state] = min(found)
        costs = {state: way[0] for state, way in best.items()}
        chosen.append({state: way[1:] for state, way in best.items()})
    edits, state = [], 0
    for options in reversed(chosen):
        part, state = options[state]
        edits.append(part)
    return costs[0], "".join(edits)


def edited_turns(turns: str, edits: str) -> list[tuple[int, str, str | None]]:
    """Per edit: the turn it belongs to (an insertion to the one behind it), the edit, and a role it sets."""
    found, at, now = [], 0, 0
    for edit in edits:
        wanted = "a" if now == 2 else "u"
        role = {"u": "user", "a": "assistant"}[wanted] if edit in "IR" else None
        found.append((at, edit, role))
        if edit != "D":
            now = _NEXT[now][wanted if edit in "IR" else turns[at].lower()]
        at += edit != "I"
    return found

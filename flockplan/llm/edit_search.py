"""Depth-first branch and bound for the cheapest edits of one page of a conversation, as it runs inside a task.

A well-formed conversation is empty, or has role initials ``s?(ua)+``. A node of the search is a number of rows
that were dealt with, together with the state in which that pattern is after them. The edits that lead to a node
are written as an *audit* of their initials: Keep, Rerole, Delete and Insert.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)
# The search sees a row as one letter of a page's *shape*: its role's initial if that is s, u or a, and o for any
# other role; in upper case if its text is truncated; or this mark if the row has to go.
MUST_DELETE = "-"

_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_VALID_ROLE_PAIRS = ("su", "ua", "au")


@dataclass(frozen=True)
class EditCosts:
    """What repairs cost. Keeping a row is free.

    Attributes:
        rerole: Making a row the user's or the assistant's.
        delete: Removing a row.
        insert: Adding a row without text for the user or the assistant.
        truncated: The extra for each truncated row that stays.
    """

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.rerole, self.delete, self.insert) < 1
            or not 0 <= self.truncated <= self.delete
        ):
            raise ValueError(
                "edits must cost at least 1, and a truncated row from 0 to the cost of deleting it"
            )


def find_min_cost_edits(
    shape: str, costs: EditCosts, entry: int = START, exit_state: int | None = None
) -> tuple[int, str] | None:
    """The least ``(cost, audit)`` of a page, or None if no edits lead from ``entry`` to ``exit_state``.

    Without an ``exit_state`` the page is the last one: it must leave the conversation well-formed, and may end in
    insertions. Any other page leaves those to the next.

    A prefix is given up if its cost plus a lower bound for the rest cannot beat the incumbent, or if a prefix
    with a smaller ``(cost, audit)`` has reached the same node. Once the stack is empty, the incumbent is optimal.
    """
    goals = ACCEPTING_STATES if exit_state is None else (exit_state,)
    # The pattern never returns to its first two states.
    furthest = exit_state if exit_state in (START, AFTER_SYSTEM) else AFTER_ASSISTANT
    bounds = suffix_lower_bounds(shape, costs)
    incumbent, dominant = (math.inf, ""), {}
    stack = [(bounds[0][entry], "", 0, 0, entry)]
    while stack:
        estimate, audit, cost, done, state = stack.pop()
        if state > furthest or (estimate, audit) > incumbent:
            continue
        if (done, state) in dominant and dominant[done, state] <= (cost, audit):
            continue
        dominant[done, state] = cost, audit
        if done == len(shape) and state in goals:
            incumbent = cost, audit
        elif done < len(shape) or exit_state is None:
            children = [
                (
                    cost + price + bounds[done + rows][after],
                    audit + edit,
                    cost + price,
                    done + rows,
                    after,
                )
                for edit, price, rows, after in _candidate_edits(
                    shape[done : done + 1], state, costs
                )
            ]
            stack += sorted(children, reverse=True)
    return None if incumbent[0] == math.inf else incumbent


def suffix_lower_bounds(shape: str, costs: EditCosts) -> list[list[int]]:
    """For each number of rows done and each state, a cost that the remaining rows cannot undercut.

    Doomed and truncated rows cost their price whatever happens. Among the other rows, one with an impossible
    role needs an edit, and so do two neighbours that may not follow each other. Such conflicts are counted
    as long as they share no row; the state acts as the neighbour of the first.
    """
    cheapest_edit = min(costs.rerole, costs.insert, costs.delete - costs.truncated)
    bounds = [[0] * len(STATES)]
    forced = conflicts = later_conflicts = 0
    first = None
    for letter in reversed(shape):
        if letter == MUST_DELETE:
            forced += costs.delete
        else:
            role = letter.lower()
            forced += costs.truncated * letter.isupper()
            clashes = first is not None and role + first not in _VALID_ROLE_PAIRS
            conflicts, later_conflicts = (
                max(conflicts + (role == "o"), later_conflicts + clashes),
                conflicts,
            )
            first = role
        misfits = (
            first is not None and not _is_role_allowed(first, state) for state in STATES
        )
        bounds.append(
            [
                forced + cheapest_edit * max(conflicts, later_conflicts + misfit)
                for misfit in misfits
            ]
        )
    return bounds[::-1]


def _is_role_allowed(role: str, state: int) -> bool:
    return role == _EXPECTED_ROLE[state] or (role == "s" and state == START)


def _candidate_edits(
    letter: str, state: int, costs: EditCosts
) -> Iterator[tuple[str, int, int, int]]:
    """What can be done at the row ``letter``, which is empty at the end: edit, price, rows used and next state."""
    yield "I", costs.insert, 0, _NEXT_STATE[state]
    if not letter:
        return
    yield "D", costs.delete, 1, state
    if letter == MUST_DELETE:
        return
    role = letter.lower()
    extra = costs.truncated * letter.isupper()
    if _is_role_allowed(role, state):
        yield "K", extra, 1, AFTER_SYSTEM if role == "s" else _NEXT_STATE[state]
    if role != _EXPECTED_ROLE[state]:
        yield "R", costs.rerole + extra, 1, _NEXT_STATE[state]

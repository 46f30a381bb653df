"""Find the minimum-cost edits that make roles alternate, using iterative-deepening A* (Korf, 1985).

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. A four-state machine tracks the repaired conversation's position in that grammar. The search
never reads text: it traverses a sequence of steps, each listing the available state transitions.
A step represents a single row or a run of rows summarized by ``crossings``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from math import inf
from string import ascii_lowercase
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"

# A row's kind is the first letter of its role, or OTHER_ROLE, uppercased if its text is truncated.
# UNUSABLE marks a row that must be deleted, and END is a sentinel after the last row.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"

_STATE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


class Transition(NamedTuple):
    """A weighted state transition. All except insertions ``advance`` to the next step."""

    label: str
    source: int
    target: int
    cost: int
    advance: int = 1


Step = Sequence[Transition]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a ``truncated`` row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion may not be free"
            )

    def step(self, kind: str) -> Step:
        """Return the transitions allowed for a row of this ``kind``. ``END`` leads to ``START``."""
        penalty = self.truncated if kind.isupper() else 0
        transitions = []
        for state in STATES:
            next_state = _STATE_TRANSITIONS[state, expected_role(state)[0]]
            transitions.append(
                Transition(INSERT, state, next_state, self.insert, advance=0)
            )
            if kind == END:
                if state in (START, AFTER_ASSISTANT):
                    transitions.append(Transition("", state, START, 0))
                continue
            transitions.append(Transition(DELETE, state, state, self.delete))
            if kind != UNUSABLE:
                transitions.append(
                    Transition(REROLE, state, next_state, self.rerole + penalty)
                )
            if (state, kind.lower()) in _STATE_TRANSITIONS:
                transitions.append(
                    Transition(
                        KEEP, state, _STATE_TRANSITIONS[state, kind.lower()], penalty
                    )
                )
        return transitions


def expected_role(state: int) -> str:
    """Return the role for a turn that is inserted or reassigned in ``state``."""
    return "assistant" if state == AFTER_USER else "user"


class EditPathSearch:
    """Searches for paths through all ``steps`` that end in the ``goal`` state.

    The transposition table stores a lower bound on the remaining cost for each step and state. It
    is initialized from the heuristic and raised whenever a search from that state fails. No state
    is revisited with a budget already known to be too small, in this or any later iteration.
    """

    def __init__(self, steps: Sequence[Step], goal: int) -> None:
        self._moves = [
            [sorted(t for t in step if t.source == state) for state in STATES]
            for step in steps
        ]
        self._at_least = _heuristic(steps, goal)

    def cheapest(self, start: int) -> list[Transition] | None:
        """Return the cheapest path from ``start``, or None. Ties are broken by label order."""
        path: list[Transition] = []
        while (bound := self._at_least[0][start]) < inf:
            if self._descend(0, start, bound, path):
                return path[::-1]
        return None

    def _descend(
        self, step_index: int, state: int, budget: int, path: list[Transition]
    ) -> bool:
        """Return whether the goal is reachable within ``budget``, filling ``path`` in reverse."""
        if step_index == len(self._moves):
            return True
        next_bound = inf
        for transition in self._moves[step_index][state]:
            _, _, target, cost, advance = transition
            lower_bounds = self._at_least[step_index + advance]
            if cost + lower_bounds[target] <= budget:
                if self._descend(step_index + advance, target, budget - cost, path):
                    path.append(transition)
                    return True
            if cost + lower_bounds[target] < next_bound:
                next_bound = cost + lower_bounds[target]
        self._at_least[step_index][state] = next_bound
        return False


def crossings(steps: Sequence[Step]) -> Step:
    """Compose ``steps`` into a single step with the cheapest path between each pair of states.

    The new labels preserve the sort order of the paths. No path is a prefix of another, so a search
    over composed steps breaks ties exactly as a search over the underlying rows would.
    """
    best_paths = []
    for goal in STATES:
        search = EditPathSearch(steps, goal)
        for start in STATES:
            if path := search.cheapest(start):
                best_paths.append((path_labels(path), start, goal, path_cost(path)))
    return [
        Transition(label, *rest)
        for label, (_, *rest) in zip(ascii_lowercase, sorted(best_paths))
    ]


def path_labels(path: Sequence[Transition]) -> str:
    """Concatenate the transition labels of ``path``."""
    return "".join(t.label for t in path)


def path_cost(path: Sequence[Transition]) -> int:
    """Return the total cost of ``path``."""
    return sum(t.cost for t in path)


def _heuristic(steps: Sequence[Step], goal: int) -> list[list[float]]:
    """Compute lower bounds by summing each remaining step's minimum cost. Dead ends get ``inf``."""
    remaining_cost, live_states = 0, {goal}
    lower_bounds = [[0 if state == goal else inf for state in STATES]]
    for step in reversed(steps):
        advancing = [t for t in step if t.advance and t.target in live_states]
        remaining_cost += min((t.cost for t in advancing), default=inf)
        live_states = {t.source for t in advancing}
        insertions = [t for t in step if not t.advance]
        while (
            new_states := {t.source for t in insertions if t.target in live_states}
            - live_states
        ):
            live_states |= new_states
        lower_bounds.append(
            [remaining_cost if state in live_states else inf for state in STATES]
        )
    return lower_bounds[::-1]

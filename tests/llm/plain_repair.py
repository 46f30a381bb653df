"""Brute-force and dynamic programming reference implementations of conversation repair."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise, product

from hearthwalk.llm.edit_search import EditCosts

WHITESPACE = " \t\n\v\f\r"


def detect_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """Return the first fault found in each (role, text) row, or None for a valid row."""
    faults, seen = [], set()
    for role, text in rows:
        if not text.strip(WHITESPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Apply ``edits``. A newly assigned role is assistant after a user turn, otherwise user."""
    remaining, repaired = iter(rows), []
    for edit in edits:
        expected_role = (
            "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
        )
        role, text = (expected_role, "") if edit == "I" else next(remaining)
        if edit != "D":
            repaired.append((expected_role if edit == "R" else role, text))
    return repaired


def _edit_cost(edit: str, fault: str | None, costs: EditCosts) -> int:
    if edit == "D":
        return costs.delete
    return (costs.rerole if edit == "R" else 0) + (costs.truncated if fault else 0)


def _allowed_edits(fault: str | None) -> str:
    return "D" if fault in ("blank", "duplicate") else "DKR"


def find_edits_brute_force(
    rows: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str]:
    """Return the minimum (cost, edits) for a small input, trying up to two insertions per gap."""
    faults, repairs = detect_faults(rows), []
    for choices in product(*map(_allowed_edits, faults)):
        base_cost = sum(
            _edit_cost(edit, fault, costs) for edit, fault in zip(choices, faults)
        )
        for insertions in product(["", "I", "II"], repeat=len(rows) + 1):
            edits = "".join(gap + edit for gap, edit in zip(insertions, [*choices, ""]))
            initials = "".join(role[:1] or "?" for role, _ in apply_edits(rows, edits))
            if re.fullmatch("(s?(ua)+)?", initials):
                repairs.append((base_cost + costs.insert * edits.count("I"), edits))
    return min(repairs)


def find_edits_dp(rows: list[tuple[str, str]], costs: EditCosts) -> tuple[int, str]:
    """Return the minimum (cost, edits) by DP over suffixes. A state is the last role's initial."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def relax_insertions(best: dict) -> dict:
        for _, state in product(range(2), transitions):
            if suffix := best.get(transitions[state][-1]):
                candidate = costs.insert + suffix[0], "I" + suffix[1]
                best[state] = min(best.get(state, candidate), candidate)
        return best

    best = relax_insertions({"": (0, ""), "a": (0, "")})
    for (role, _), fault in reversed(list(zip(rows, detect_faults(rows)))):
        row_best = {}
        for state, successors in transitions.items():
            next_states = {"D": state, "K": role[:1] or "?", "R": successors[-1]}
            row_best[state] = min(
                (
                    _edit_cost(edit, fault, costs) + best[next_state][0],
                    edit + best[next_state][1],
                )
                for edit, next_state in next_states.items()
                if edit in _allowed_edits(fault)
                and (edit == "D" or next_state in successors)
            )
        best = relax_insertions(row_best)
    return best[""]


def reference_audit(
    conv_id: int | None, messages: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    """Compute the expected audit record for one conversation's (turn, role, text) rows."""
    messages = [(turn, role or "", text or "") for turn, role, text in messages]
    messages.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    rows = [row[1:] for row in messages]
    turns = {row[0] for row in messages} - {None}
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    fault_counts = map(detect_faults(rows).count, ("blank", "duplicate", "truncated"))
    n_invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
    )
    cost, edits = find_edits_dp(rows, costs)
    transcript = "\n".join(f"{role}:{text}" for role, text in apply_edits(rows, edits))
    return (
        conv_id,
        n_gaps,
        *fault_counts,
        n_invalid_transitions,
        cost,
        edits,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )

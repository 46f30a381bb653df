"""Exact random walk statistics computed with dense matrices, for graphs that fit in memory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

import numpy as np
from pyspark.sql import Row

ExpectedVisits = dict[str, dict[str, float]]


def transition_matrices(scores: Mapping[tuple[str, str], int]) -> tuple[
    list,
    list,
    np.ndarray,
    np.ndarray,
]:
    """Return one country's sorted clients and items, and a transition matrix per direction."""
    clients, items = (sorted({pair[axis] for pair in scores}) for axis in (0, 1))
    weights = np.full((len(clients), len(items)), np.nan)
    row_index, col_index = (
        {name: i for i, name in enumerate(names)} for names in (clients, items)
    )
    for (client, item), score in scores.items():
        weights[row_index[client], col_index[item]] = score

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        filled = np.nan_to_num(matrix)
        for row in np.flatnonzero(filled.sum(axis=1) == 0):
            filled[row, np.flatnonzero(matrix[row] == 0)[-1]] = 1
        return filled / filled.sum(axis=1, keepdims=True)

    return clients, items, normalize_rows(weights), normalize_rows(weights.T)


def expected_visits(
    scores: Mapping[tuple[str, str], int], n_walks: int = 300, n_steps: int = 10
) -> ExpectedVisits:
    """Compute the expected visits to each item for every client in one country."""
    clients, items, client_to_item, item_to_client = transition_matrices(scores)
    item_to_item = item_to_client @ client_to_item
    step_visits, visits = n_walks * client_to_item, 0
    for _ in range(n_steps):
        step_visits, visits = step_visits @ item_to_item, visits + step_visits
    return {
        client: dict(zip(items, row.tolist())) for client, row in zip(clients, visits)
    }


def expected_visits_by_client(
    edges: Iterable[Row], starts: Iterable[Row]
) -> ExpectedVisits:
    """Compute ``expected_visits`` for each (client_id, country) in ``starts``."""
    scores_by_country = defaultdict(dict)
    for edge in edges:
        scores_by_country[edge.country][edge.client_id, edge.item_id] = edge.score
    visits = {
        country: expected_visits(scores)
        for country, scores in scores_by_country.items()
    }
    return {start.client_id: visits[start.country][start.client_id] for start in starts}


def to_validated_lists(rows: Iterable[Row], score_col: str) -> dict[str, list[Row]]:
    """Group rows by client, checking for consecutive ranks, unique items and descending scores."""
    lists = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.list_rank):
        lists[row.client_id].append(row)
    for entries in lists.values():
        assert [entry.list_rank for entry in entries] == list(
            range(1, len(entries) + 1)
        )
        assert len({entry.item_id for entry in entries}) == len(entries) <= 25
        assert all(a[score_col] >= b[score_col] for a, b in zip(entries, entries[1:]))
    return dict(lists)


def assert_lists_near_expected(
    rows: Collection[Row], expected: ExpectedVisits, min_ratio_to_ideal: float = 0.95
) -> None:
    """Assert that random walk rankings match the expected visits within sampling error."""
    lists = to_validated_lists(rows, "visits")
    assert all(len(entries) >= 10 for entries in lists.values())
    required_clients = {
        client
        for client, visits in expected.items()
        if sum(v > 30 for v in visits.values()) >= 10
    }
    assert required_clients and required_clients <= set(lists) <= set(expected)

    means = np.array([expected[row.client_id][row.item_id] for row in rows])
    errors = np.abs([row.visits for row in rows] - means)
    assert np.mean(errors <= 5 * np.sqrt(means) + 10) >= 0.99
    ideal = sum(
        sum(sorted(expected[c].values())[-len(entries) :])
        for c, entries in lists.items()
    )
    assert means.sum() >= min_ratio_to_ideal * ideal

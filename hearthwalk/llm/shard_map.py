"""Shard layout and query-time shard pruning for the nearest neighbour index.

The map is a single node with many vantage points (pivots). Each vector is assigned to the nearest
pivot by angle, in either its inlier zone or its outlier (``stray``) zone. A zone's observed range
of angles and norms bounds its inner products with any query, by the triangle inequality for angles.
Zones are laid out contiguously, with neighbours adjacent and outliers separate, and the sequence is
split into equal-sized shards. Consecutive shards form a shard group (``rack``), and a query is sent
to each group once for all the shards it probes there.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from hearthwalk.llm.texts import lists, run_offsets, positions_in_runs, to_struct_array
from hearthwalk.llm.vectors import normalize_with_norms

# A vector beyond this angle from its pivot would loosen the bound for the rest of the zone.
OUTLIER_ANGLE = math.pi / 4
# A query's shards within a group are encoded as a single integer bitmask.
MAX_SHARDS_PER_GROUP = 32
ROUTES_SCHEMA = "array<struct<rack: bigint, shards: bigint>>"
LOCATION_SCHEMA = "stray boolean, pivot bigint, angle double, length double"
PRIMARY_SHARD_SCHEMA = "promise double, home bigint"

# Rounding errors must not affect pruning. arccos amplifies an error of 1e-16 to 1e-8.
_ANGLE_SLACK, _COSINE_SLACK = 1e-6, 1e-12


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select ``num_pivots`` directions from a shuffled ``sample``, ordered to keep neighbours close.

    Alternates between random sampling, which partitions dense regions finely, and farthest-first
    traversal (Gonzalez, 1985), which gives small clusters a pivot too.
    """
    directions = normalize_with_norms(sample)[0]
    max_cosines = directions @ directions[0]
    nearest_pivots = np.zeros(len(sample), np.int64)
    pivot_indices = [0]
    for step in range(1, num_pivots):
        pivot = int(max_cosines.argmin()) if step % 2 else step
        pivot_indices.insert(pivot_indices.index(int(nearest_pivots[pivot])) + 1, pivot)
        new_cosines = directions @ directions[pivot]
        nearest_pivots[new_cosines > max_cosines] = pivot
        max_cosines = np.maximum(max_cosines, new_cosines)
    return directions[pivot_indices]


def assign_zones(vectors: np.ndarray, pivots: np.ndarray) -> pa.StructArray:
    """Return each vector's zone (stray, pivot), ``angle`` to that pivot and norm (``length``)."""
    directions, norms = normalize_with_norms(vectors)
    cosines = directions @ pivots.T
    angles = _angle(cosines.max(axis=1))
    nearest_pivots = cosines.argmax(axis=1)
    return to_struct_array(
        stray=angles > OUTLIER_ANGLE, pivot=nearest_pivots, angle=angles, length=norms
    )


class ShardMap:
    """A mapping of the ordered ``zones`` around ``pivots`` to shards, starting at ``first_shard``.

    Each zone records its ``pivot``, row count (``rows``), angle range (``nearest``, ``farthest``),
    norm range (``shortest``, ``longest``) and mean projection onto the pivot (``reach``).
    """

    def __init__(
        self,
        pivots: np.ndarray,
        zones: Sequence[Mapping],
        first_shard: int,
        shard_rows: int,
    ) -> None:
        self._pivots = pivots
        self._zones = {
            name: np.array([zone[name] for zone in zones]) for name in zones[0]
        }
        offsets = first_shard * shard_rows + run_offsets(self._zones["rows"])
        self.starts = offsets[:-1]
        self._first_shards = self.starts // shard_rows
        self._shard_counts = (offsets[1:] - 1) // shard_rows + 1 - self._first_shards
        self._middle_shards = (offsets[:-1] + offsets[1:] - 1) // 2 // shard_rows
        self.end_shard = math.ceil(offsets[-1] / shard_rows)

    def homes(self, queries: np.ndarray) -> pa.StructArray:
        """Return each query's primary shard and its score as ``PRIMARY_SHARD_SCHEMA``.

        The primary shard is the middle shard of the zone with the highest estimated inner product.
        """
        zone_scores = (
            self._cosines(normalize_with_norms(queries)[0]) * self._zones["reach"]
        )
        primary_shards = self._middle_shards[zone_scores.argmax(axis=1)]
        return to_struct_array(promise=zone_scores.max(axis=1), home=primary_shards)

    def likely_shards(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, shard) pairs for the top-scoring zone and the nearest pivot's zones.

        A coarse zone's estimated score says little about the few vectors very close to a query.
        Those vectors share the query's nearest pivot, though possibly as outliers.
        """
        cosines = self._cosines(normalize_with_norms(queries)[0])
        zone_mask = cosines == cosines.max(axis=1, keepdims=True)
        zone_mask[
            np.arange(len(queries)), (cosines * self._zones["reach"]).argmax(axis=1)
        ] = True
        return self._shards_of(zone_mask)

    def hopeful_shards(
        self, queries: np.ndarray, thresholds: np.ndarray, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, shard) pairs where an inner product may meet the query's threshold.

        ``relaxation`` inflates the minimum angle to a zone, as it does distances in a tree search.
        """
        zones, (directions, norms) = self._zones, normalize_with_norms(queries)
        angles = _angle(self._cosines(directions))
        min_angles = (
            np.maximum(angles - zones["farthest"], zones["nearest"] - angles)
            - _ANGLE_SLACK
        )
        min_angles += (relaxation - 1) * np.minimum(min_angles, 2 * zones["farthest"])
        max_cosines = np.cos(np.clip(min_angles, 0, math.pi)) + _COSINE_SLACK
        upper_bounds = max_cosines * np.where(
            max_cosines > 0, zones["longest"], zones["shortest"]
        )
        return self._shards_of(upper_bounds >= (thresholds / norms)[:, None])

    def _shards_of(self, zone_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a query-by-zone boolean mask to sorted, distinct (query, shard) pairs."""
        query_indices, zone_indices = np.nonzero(zone_mask)
        shard_counts = self._shard_counts[zone_indices]
        query_indices = np.repeat(query_indices, shard_counts)
        shards = np.repeat(
            self._first_shards[zone_indices], shard_counts
        ) + positions_in_runs(shard_counts)
        is_new_pair = (np.diff(query_indices, prepend=-1) != 0) | (
            np.diff(shards, prepend=-1) != 0
        )
        return query_indices[is_new_pair], shards[is_new_pair]

    def _cosines(self, directions: np.ndarray) -> np.ndarray:
        return (directions @ self._pivots.T)[:, self._zones["pivot"]]


def stops(
    num_queries: int,
    query_indices: np.ndarray,
    shards: np.ndarray,
    shards_per_group: int,
) -> pa.ListArray:
    """Build each query's routes as ``ROUTES_SCHEMA`` from sorted (query, shard) pairs."""
    group_ids, bit_positions = np.divmod(shards, shards_per_group)
    route_starts = np.flatnonzero(
        (np.diff(query_indices, prepend=-1) != 0)
        | (np.diff(group_ids, prepend=-1) != 0)
    )
    routes = to_struct_array(
        rack=group_ids[route_starts],
        shards=np.bitwise_or.reduceat(1 << bit_positions, route_starts),
    )
    return lists(
        np.bincount(query_indices[route_starts], minlength=num_queries), routes
    )


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))

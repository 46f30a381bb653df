"""Capacity-constrained allocation that caps the number of clients each item is recommended to."""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct

from hearthwalk.config import RunConfig
from hearthwalk.operators.clickstream import PAIR
from hearthwalk.operators.joins import lookup_bytes, sized_lookup
from hearthwalk.operators.ordering import top_k
from hearthwalk.operators.recommend import filter_by_min_items
from hearthwalk.operators.waves import estimate_wave_count
from hearthwalk.sources.scratch import (
    release,
    short_lived_shuffles,
    stage,
    stage_and_measure,
)

MAX_LISTS_PER_ITEM = 50

# Optional candidate columns holding the capacity that the client and the item have already used.
_USED_CAPACITY_COLUMNS = {"client_id": "_client_taken", "item_id": "_item_taken"}

# Band size limit as a multiple of all earlier bands, since fewer later candidates find capacity.
_BAND_GROWTH = 4


def balanced_lists(
    visit_counts: DataFrame, config: RunConfig, item_capacity: int = MAX_LISTS_PER_ITEM
) -> DataFrame:
    """Build recommendation lists in which each item appears at most ``item_capacity`` times.

    ``visit_counts`` holds all (client_id, item_id, visits, first_seen, walk_rank) candidates,
    which are prioritised by most visits, then earliest visit, then ids. Lists that end up too
    short are dropped, and their capacity is not reallocated.

    Returns (client_id, list_rank, item_id, visits, walk_rank, item_lists), where ``item_lists``
    is the number of remaining lists that contain the item.
    """
    accepted = _allocate_in_bands(visit_counts, config.top_k, item_capacity)
    ranked = top_k(accepted, ["client_id"], ["priority"], config.top_k, "list_rank")
    item_lists = F.count("*").over(Window.partitionBy("item_id")).alias("item_lists")
    return filter_by_min_items(ranked, ["client_id"], config.min_items).select(
        "client_id", "list_rank", "item_id", "visits", "walk_rank", item_lists
    )


def share_out(
    candidates: DataFrame, client_capacity: int, item_capacity: int
) -> DataFrame:
    """Return the candidates that greedy matching accepts in ascending ``priority`` order.

    Priorities must be unique. A row needs remaining capacity for both its ``client_id`` and its
    ``item_id``. Deferred acceptance (Gale and Shapley, 1962) avoids a sequential pass: one side
    proposes its best remaining rows. If these fill a node on the other side, that node cannot
    accept any later row, so those rows are pruned. The sides alternate until nothing is pruned,
    and the final proposals are the result.
    """
    capacities = {"client_id": client_capacity, "item_id": item_capacity}
    if min(capacities.values()) < 1:
        raise ValueError("clients and homes need at least one place each")

    def remaining_capacity(key: str) -> Column:
        used_capacity = (
            col(_USED_CAPACITY_COLUMNS[key])
            if _USED_CAPACITY_COLUMNS[key] in candidates.columns
            else lit(0)
        )
        return capacities[key] - used_capacity

    def limit_to_capacity(df: DataFrame, key: str) -> DataFrame:
        ranked = top_k(df, [key], ["priority"], capacities[key], "_place")
        return ranked.filter(col("_place") <= remaining_capacity(key))

    remaining, previous_metrics = stage_and_measure(candidates, rows=F.count("*"))
    for proposer_key, acceptor_key in cycle([PAIR, PAIR[::-1]]):
        proposals = limit_to_capacity(remaining, proposer_key)
        cutoff_rows = limit_to_capacity(proposals, acceptor_key).filter(
            col("_place") == remaining_capacity(acceptor_key)
        )
        cutoffs, cutoff_metrics = stage_and_measure(
            cutoff_rows.selectExpr(acceptor_key, "priority _last"),
            size=F.sum(
                lookup_bytes(acceptor_key) + octet_length(col("_last").cast("string"))
            ),
        )
        with_cutoffs = sized_lookup(
            remaining, cutoffs, cutoff_metrics["size"] or 0, [acceptor_key], "left"
        )
        eligible = with_cutoffs.filter("(priority > _last) IS NOT TRUE").drop("_last")
        eligible, current_metrics = stage_and_measure(eligible, rows=F.count("*"))
        release(cutoffs)
        if current_metrics == previous_metrics:
            release(eligible)
            return proposals.drop("_place", *_USED_CAPACITY_COLUMNS.values())
        release(remaining)
        remaining = eligible
        previous_metrics = current_metrics


def _allocate_in_bands(
    visit_counts: DataFrame, client_capacity: int, item_capacity: int
) -> DataFrame:
    """Compute ``share_out`` over all candidates, one band of visit counts at a time.

    Later candidates cannot displace earlier ones, so each band allocates the remaining capacity.
    Most candidates have few visits and a client or item that is already at capacity, so they are
    read once and filtered out before any matching round.
    """
    priority = struct((-col("visits")).alias("rarity"), "first_seen", *PAIR)
    with short_lived_shuffles(visit_counts.sparkSession):
        visit_counts, allocations = stage(visit_counts), []
        for min_visits, max_visits in _bands(visit_counts):
            band = visit_counts.filter(col("visits").between(min_visits, max_visits))
            if allocations:
                accepted = reduce(DataFrame.unionByName, allocations)
                band = _filter_remaining_capacity(
                    band, accepted, "item_id", item_capacity
                )
                band = _filter_remaining_capacity(
                    band, accepted, "client_id", client_capacity
                )
            candidates = band.withColumn("priority", priority)
            allocations.append(
                stage(share_out(candidates, client_capacity, item_capacity))
            )
    release(visit_counts)
    return reduce(DataFrame.unionByName, allocations)


def _bands(visit_counts: DataFrame) -> list[tuple[int, int]]:
    """Return the (min, max) visit count of each band, in descending order.

    The collected histogram is small, as no visit count exceeds one client's number of steps.
    """
    bands, previous_rows, band_rows = [], 0, 0
    for visits, count in sorted(
        visit_counts.groupBy("visits").count().collect(), reverse=True
    ):
        merged_rows = band_rows + count
        if bands and (
            merged_rows <= _BAND_GROWTH * previous_rows
            or estimate_wave_count(visit_counts, merged_rows, 0) == 1
        ):
            bands[-1], band_rows = (visits, bands[-1][1]), merged_rows
        else:
            bands.append((visits, visits))
            previous_rows = previous_rows + band_rows
            band_rows = count
    return bands or [(0, 0)]


def _filter_remaining_capacity(
    band: DataFrame, accepted: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Keep the rows of ``band`` whose ``key`` is below capacity, and add its used capacity."""
    used_capacity, metrics = stage_and_measure(
        accepted.groupBy(key).agg(F.count("*").alias(_USED_CAPACITY_COLUMNS[key])),
        size=F.sum(lookup_bytes(key)),
    )
    with_usage = sized_lookup(band, used_capacity, metrics["size"] or 0, [key], "left")
    return with_usage.fillna({_USED_CAPACITY_COLUMNS[key]: 0}).filter(
        col(_USED_CAPACITY_COLUMNS[key]) < capacity
    )

"""Find the most similar homes within each country by size, stars and amenities.

This is an exact nearest-neighbour search under Manhattan distance. Items with identical features
are first grouped into one *profile*. Each profile is then joined only to the grid cells within a
search radius, which doubles for profiles that do not have enough neighbours yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from hearthwalk.operators.features import ITEM_FEATURES, item_views, view_features
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import latest_per_key, top_k
from hearthwalk.operators.pages import RECENCY
from hearthwalk.sources.scratch import stage, stage_and_measure

INITIAL_RADIUS = 2

# When at most this many profiles remain, fall back to a brute-force search of their country. The
# cost is still linear, and it avoids running a pass per radius doubling for a few outliers.
MAX_STRAGGLERS = 256
_UNBOUNDED_RADIUS = 2**40

_PROFILE_KEY = ["country", *ITEM_FEATURES]
_CELL_KEY = ["country", *(f"{name}_cell" for name in ITEM_FEATURES)]


def latest_item_features(pages: DataFrame) -> DataFrame:
    """Return each item's features from its most recent view across all clients."""
    latest_views = latest_per_key(
        item_views(pages), ["item_id"], [*RECENCY, "client_id"]
    )
    return view_features(latest_views).select("item_id", *ITEM_FEATURES)


def find_nearest_items(
    items: DataFrame, k: int, max_stragglers: int = MAX_STRAGGLERS
) -> DataFrame:
    """Return the ``k`` nearest neighbours as (country, item_id, list_rank, other_item, distance).

    ``items`` must include the country and feature columns. Ties are broken by the smallest id.
    """
    items = stage(items)
    # Search for k + 1 neighbours, since a profile's results can include the item itself.
    profiles, stats = stage_and_measure(_profiles(items, k + 1), open=count("*"))
    is_pending = size("nearest") < least(lit(k + 1), "country_homes")

    completed = []
    pending, radius = profiles, INITIAL_RADIUS
    while stats["open"] or not completed:
        if completed:
            radius = 2 * radius if stats["open"] > max_stragglers else _UNBOUNDED_RADIUS
        results = pending.join(
            _nearest_within(pending, profiles, radius, k + 1), _PROFILE_KEY
        )
        results, stats = stage_and_measure(results, open=count_if(is_pending))
        completed.append(results.filter(~is_pending).select(*_PROFILE_KEY, "nearest"))
        pending = results.filter(is_pending).drop("nearest")

    neighbors = F.filter("nearest", lambda entry: entry["other_item"] != col("item_id"))
    entries = lookup(
        items, reduce(DataFrame.unionByName, completed), _PROFILE_KEY
    ).select("country", "item_id", posexplode(F.slice(neighbors, 1, k)))
    return entries.selectExpr(
        "country", "item_id", "pos + 1 AS list_rank", "col.other_item", "col.distance"
    )


def _profiles(items: DataFrame, k: int) -> DataFrame:
    """Return each profile with its country's feature bounds and its ``k`` smallest item ids.

    Larger ids always lose the tie-break, so they are dropped.
    """
    smallest_ids = top_k(items, _PROFILE_KEY, ["item_id"], k, "place")
    profiles = smallest_ids.groupBy(*_PROFILE_KEY).agg(
        collect_list("item_id").alias("item_ids")
    )
    bounds = items.groupBy("country").agg(
        count("*").alias("country_homes"),
        *[F.min(name).cast("long").alias(f"{name}_min") for name in ITEM_FEATURES],
        *[F.max(name).cast("long").alias(f"{name}_max") for name in ITEM_FEATURES],
    )
    return lookup(profiles, bounds, ["country"])


def _nearest_within(
    pending: DataFrame, profiles: DataFrame, radius: int, k: int
) -> DataFrame:
    """Find up to ``k`` ``nearest`` (distance, other_item) within ``radius`` per pending profile."""
    cell_size = radius - 1
    indexed_profiles = profiles.selectExpr(
        "country",
        "item_ids",
        *[f"bigint({name}) AS other_{name}" for name in ITEM_FEATURES],
        *[
            f"({name} - {name}_min) div {cell_size} AS {name}_cell"
            for name in ITEM_FEATURES
        ],
    )
    distance = " + ".join(f"abs({name} - other_{name})" for name in ITEM_FEATURES)
    candidates = (
        lookup(indexed_profiles, _cells_within(pending, radius, cell_size), _CELL_KEY)
        .withColumn("distance", expr(distance))
        .filter(col("distance") <= radius)
        .select(*_PROFILE_KEY, "distance", explode("item_ids").alias("other_item"))
    )
    nearest = top_k(candidates, _PROFILE_KEY, ["distance", "other_item"], k, "place")
    entries = sort_array(collect_list(struct("distance", "other_item")))
    return nearest.groupBy(*_PROFILE_KEY).agg(entries.alias("nearest"))


def _cells_within(pending: DataFrame, radius: int, cell_size: int) -> DataFrame:
    """Expand each profile into one row per grid cell that has a point within ``radius`` of it.

    Cells are enumerated one feature at a time, subtracting each gap from the remaining radius.
    """
    cells = pending.withColumn("left_over", lit(radius).cast("long"))
    for name in ITEM_FEATURES:
        offset = f"({name} - {name}_min)"
        span = f"({name}_max - {name}_min)"
        lower = f"greatest({offset} - left_over, 0)"
        upper = f"least({offset} + left_over, {span})"
        cell_indices = expr(
            f"sequence({lower} div {cell_size}, {upper} div {cell_size})"
        )
        start = f"{name}_cell * {cell_size}"
        gap = expr(
            f"greatest({start} - {offset}, {offset} - ({start} + {cell_size - 1}), 0)"
        )
        cells = cells.withColumn(f"{name}_cell", explode(cell_indices))
        cells = cells.withColumn("left_over", col("left_over") - gap)
    return cells.select(*_CELL_KEY, *ITEM_FEATURES)

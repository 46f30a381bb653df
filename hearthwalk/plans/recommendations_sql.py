"""DuckDB reference queries for the exact results of ``recommendations``, using the default config."""

from hearthwalk.plans.clicks_sql import ATTACH_COUNTRY, CATALOG, IN_FEATURE_WINDOW
from hearthwalk.plans.features_sql import (
    ALL_ITEM_VIEWS,
    ITEM_COLUMNS,
    ITEM_FEATURE_EXPRS,
    NEWEST_FIRST,
)
from hearthwalk.plans.graph_sql import BUILD_GRAPH, SCORED_EDGES

FALLBACK_LISTS = f"""
WITH edges AS ({SCORED_EDGES}),
ranked AS (
    SELECT country, item_id, sum(score)::BIGINT AS item_score,
           (rank() OVER (PARTITION BY country ORDER BY sum(score) DESC, item_id))::INT AS list_rank,
           count(*) OVER (PARTITION BY country) AS homes
    FROM edges GROUP BY country, item_id
),
last_seen AS (
    SELECT client_id, first(country ORDER BY hit_sec DESC, country) AS country
    FROM ({ATTACH_COUNTRY})
    SEMI JOIN push_audience USING (client_id) ANTI JOIN edges USING (client_id)
    GROUP BY client_id
)
SELECT client_id, list_rank, item_id, country, item_score
FROM last_seen JOIN ranked USING (country) WHERE list_rank <= 25 AND homes >= 10
"""

SIMILAR_ITEMS = f"""
WITH hops AS (SELECT *, (hi - lo) / total AS chance FROM ({BUILD_GRAPH}) WHERE hi > lo),
pairs AS (
    SELECT a.country, a.src AS item_id, b.dst AS other_item, sum(a.chance * b.chance) AS similarity
    FROM hops a JOIN hops b ON a.country = b.country AND a.dst = b.src
    WHERE a.src_side = 'i' AND b.src_side = 'u' AND a.src <> b.dst
    GROUP BY ALL
)
SELECT country, item_id, (rank() OVER best_first)::INT AS list_rank, other_item, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY country, item_id ORDER BY round(similarity, 12) DESC, other_item)
QUALIFY list_rank <= 25
"""

_DISTANCE = " + ".join(
    f"abs(a.{name}::BIGINT - b.{name})" for name in ITEM_COLUMNS.split(", ")
)

LOOKALIKE_ITEMS = f"""
WITH described AS (
    SELECT item_id, {ITEM_FEATURE_EXPRS} FROM ({ALL_ITEM_VIEWS}) WHERE {IN_FEATURE_WINDOW}
    QUALIFY rank() OVER (PARTITION BY item_id ORDER BY {NEWEST_FIRST}, client_id DESC NULLS LAST)
        = 1
),
homes AS (SELECT * FROM described JOIN ({CATALOG}) USING (item_id)),
pairs AS (
    SELECT a.country, a.item_id, b.item_id AS other_item, {_DISTANCE} AS distance
    FROM homes a JOIN homes b ON a.country = b.country AND a.item_id <> b.item_id
)
SELECT country, item_id, (rank() OVER nearest_first)::INT AS list_rank, other_item, distance
FROM pairs
WINDOW nearest_first AS (PARTITION BY country, item_id ORDER BY distance, other_item)
QUALIFY list_rank <= 10
"""

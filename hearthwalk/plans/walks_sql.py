"""DuckDB reference queries for ``walks``, using the default config."""

from hearthwalk.plans.clicks_sql import EXTRACT_CLICKS
from hearthwalk.plans.graph_sql import BUILD_GRAPH, DOMINANT_COUNTRY


def _random_bits(key_exprs: str) -> str:
    return f"('0x' || md5(concat_ws(':', 42, {key_exprs}))[:15])::BIGINT"


WALK_STARTS = f"""
SELECT client_id, country FROM ({DOMINANT_COUNTRY}) SEMI JOIN push_audience USING (client_id)
"""

SAMPLE_NEIGHBORS = f"""
SELECT country, src_side, src, draw_no,
       {_random_bits("country, src_side, src, draw_no")} % total AS draw, dst
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS draw_no FROM ({BUILD_GRAPH}))
WHERE lo <= draw AND draw < hi
"""

SEED_WALKERS = f"SELECT *, unnest(range(300))::INT AS walk FROM ({WALK_STARTS})"

VISITS = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({BUILD_GRAPH}),
walkers AS (
    SELECT client_id, country, walk, 0 AS hop, 'u' AS side, client_id AS node,
           {_random_bits("client_id, walk, 0, 'u'")} AS bits
    FROM ({SEED_WALKERS})
    UNION ALL
    SELECT client_id, w.country, walk, hop + 1, if(side = 'u', 'i', 'u'), dst,
           {_random_bits("client_id, walk, (hop + 1) // 2, if(side = 'u', 'i', 'u')")}
    FROM walkers w JOIN arcs a ON a.country = w.country AND src_side = side AND src = node
    WHERE hop < 19 AND lo <= bits % total AND bits % total < hi
)
SELECT client_id, country, walk, hop // 2 AS step, node AS item_id FROM walkers WHERE side = 'i'
"""

RANDOM_WALKS = (
    f"SELECT country, item_id, step, count(*) AS walkers FROM ({VISITS}) GROUP BY ALL"
)

_RANKED = f"""
SELECT *, (rank() OVER (PARTITION BY client_id ORDER BY visits DESC, first_seen))::INT AS list_rank
FROM (
    SELECT client_id, country, item_id, count(*) AS visits, min(10 * walk + step) AS first_seen
    FROM ({VISITS}) GROUP BY ALL
)
"""

VISIT_COUNTS = f"SELECT client_id, item_id, visits, first_seen FROM ({_RANKED})"

REPLAYABLE_WALKS = f"SELECT * EXCLUDE (country) FROM ({_RANKED})"

TOP_K_ITEMS = f"""
SELECT client_id, list(item_id ORDER BY list_rank) AS items
FROM ({_RANKED}) WHERE list_rank <= 25 GROUP BY client_id
"""

KEEP_LONG_LISTS = f"""
SELECT client_id, list_rank, item_id, country, visits FROM ({_RANKED})
WHERE list_rank <= 25 QUALIFY count(*) OVER (PARTITION BY client_id) >= 10
"""

LIST_REASONS = f"""
WITH credits AS (
    SELECT client_id, item_id, because_item, count(*) AS credit, min(10 * walk + step) AS seen
    FROM (
        SELECT *, arg_min(item_id, step) OVER (PARTITION BY client_id, walk) AS because_item
        FROM ({VISITS})
    ) GROUP BY ALL
), best AS (
    SELECT *, (sum(credit) OVER home)::BIGINT AS visits, min(seen) OVER home AS first_seen,
           count(*) OVER home AS origins
    FROM credits WINDOW home AS (PARTITION BY client_id, item_id)
    QUALIFY rank() OVER (home ORDER BY credit DESC, because_item) = 1
), own AS (SELECT DISTINCT client_id, item_id, true AS clicked FROM ({EXTRACT_CLICKS}))
SELECT client_id, (rank() OVER (client ORDER BY visits DESC, first_seen))::INT AS list_rank,
       item_id, visits, because_item, credit AS because_visits, origins,
       clicked IS NOT NULL AS own_item
FROM best LEFT JOIN own USING (client_id, item_id) WINDOW client AS (PARTITION BY client_id)
QUALIFY list_rank <= 25 AND count(*) OVER client >= 10
"""

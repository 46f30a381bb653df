"""DuckDB reference queries for the exact results of ``network``, using the default config."""

from hearthwalk.plans.clicks_sql import (
    ALL_HITS,
    DISTINCT_CLICKS,
    EXTRACT_CLICKS,
    FEATURE_WINDOW_CLICKS,
    FLATTEN_PRODUCTS,
    IN_CLICK_WINDOW,
)
from hearthwalk.plans.graph_sql import BUILD_GRAPH, DOMINANT_COUNTRY
from hearthwalk.plans.walks_sql import WALK_STARTS


def _connected_components_sql(edges_sql: str) -> str:
    """Build a query that labels connected components by propagating the minimum client ID.

    ``edges_sql`` must return (country, client_id, item_id) rows.
    """
    return f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT country, unnest(['u', 'i']) AS side, unnest(['i', 'u']) AS next_side,
               unnest([client_id, item_id]) AS id, unnest([item_id, client_id]) AS next_id
        FROM ({edges_sql})
    ),
    spread(country, side, id, component) USING KEY (country, side, id) AS (
        SELECT DISTINCT country, side, id, id FROM links WHERE side = 'u'
        UNION ALL
        SELECT l.country, l.next_side, l.next_id, min(s.component)
        FROM spread s
        JOIN links l ON (l.country, l.side, l.id) = (s.country, s.side, s.id)
        LEFT JOIN recurring.spread known
            ON (known.country, known.side, known.id) = (l.country, l.next_side, l.next_id)
        WHERE known.component IS NULL OR s.component < known.component
        GROUP BY ALL
    )
    SELECT country, side AS node_side, id AS node_id, component,
           count(*) FILTER (side = 'u') OVER (PARTITION BY country, component) AS clients,
           count(*) FILTER (side = 'i') OVER (PARTITION BY country, component) AS items
    FROM spread
    """


DIMENSION_ENTRIES = f"""
SELECT session_date, client_id, entry.dim_index, entry.dim_value
FROM (SELECT session_date, client_id, unnest(hit.custom_dimensions) AS entry FROM ({ALL_HITS}))
WHERE client_id IS NOT NULL AND entry.dim_value IS NOT NULL
"""

CLICKED_PAIRS = f"SELECT DISTINCT client_id, item_id FROM ({FEATURE_WINDOW_CLICKS})"

GRAPH_COMPONENTS = _connected_components_sql(EXTRACT_CLICKS)

AUDIENCE_COVERAGE = f"""
SELECT a.client_id,
       CASE WHEN visited IS NULL THEN 'no_session' WHEN clicked IS NULL THEN 'no_click'
            WHEN d.country IS NULL THEN 'unlisted_items' WHEN items < 10 THEN 'too_few_items'
            ELSE 'eligible' END AS status,
       d.country, coalesce(items, 0) AS connected_items
FROM (SELECT DISTINCT client_id FROM push_audience WHERE client_id IS NOT NULL) a
LEFT JOIN (SELECT DISTINCT client_id, true AS visited FROM web_sessions WHERE {IN_CLICK_WINDOW})
    USING (client_id)
LEFT JOIN (SELECT DISTINCT client_id, true AS clicked FROM ({DISTINCT_CLICKS})) USING (client_id)
LEFT JOIN ({DOMINANT_COUNTRY}) d USING (client_id)
LEFT JOIN ({GRAPH_COMPONENTS}) c
    ON c.country = d.country AND c.node_side = 'u' AND c.node_id = a.client_id
"""

GRAPH_CORE = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest(['u', 'i']) AS side, unnest(['i', 'u']) AS next_side,
           unnest([client_id, item_id]) AS id, unnest([item_id, client_id]) AS next_id
    FROM ({CLICKED_PAIRS})
),
peeled(side, id) USING KEY (side, id) AS (
    SELECT side, id FROM links GROUP BY ALL HAVING count(*) < 3
    UNION ALL
    SELECT l.side, l.id
    FROM links l
    LEFT JOIN recurring.peeled own ON (own.side, own.id) = (l.side, l.id)
    LEFT JOIN recurring.peeled gone ON (gone.side, gone.id) = (l.next_side, l.next_id)
    WHERE own.id IS NULL AND EXISTS (SELECT 1 FROM peeled)
    GROUP BY ALL HAVING count(*) - count(gone.id) < 3
)
SELECT l.side AS node_side, l.id AS node_id, count(*) - count(gone.id) AS core_degree,
       count(*) AS degree
FROM links l
ANTI JOIN peeled own ON (own.side, own.id) = (l.side, l.id)
LEFT JOIN peeled gone ON (gone.side, gone.id) = (l.next_side, l.next_id)
GROUP BY ALL
"""

EXPECTED_ITEM_EXPOSURE = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({BUILD_GRAPH}),
flow AS (
    SELECT 0 AS hop, country, 'u' AS src_side, client_id AS src, 300::DOUBLE AS walkers
    FROM ({WALK_STARTS})
    UNION ALL
    SELECT hop + 1, country, if(src_side = 'u', 'i', 'u'), dst, sum(walkers * (hi - lo) / total)
    FROM flow JOIN arcs USING (country, src_side, src) WHERE hop < 19 GROUP BY ALL
)
SELECT country, src AS item_id, coalesce(sum(walkers), 0) AS expected_visits,
       coalesce(sum(walkers) FILTER (hop = 1), 0) AS first_step_visits
FROM (SELECT DISTINCT country, src_side, src FROM arcs WHERE src_side = 'i')
LEFT JOIN flow USING (country, src_side, src)
GROUP BY ALL
"""

_SIGN_INS = f"""
SELECT '' AS country, client_id, dim_value AS item_id FROM ({DIMENSION_ENTRIES})
WHERE dim_index = 2 AND dim_value NOT IN ('', 'Not Applicable')
"""

STITCH_IDENTITIES = f"""
SELECT client_id, coalesce(component, client_id) AS group_id, coalesce(clients, 1) AS clients,
       coalesce(items, 0) AS accounts
FROM (SELECT DISTINCT client_id FROM web_sessions WHERE client_id IS NOT NULL)
LEFT JOIN ({_connected_components_sql(_SIGN_INS)}) ON node_side = 'u' AND node_id = client_id
"""

SHARED_AUDIENCES = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS clients FROM ({CLICKED_PAIRS})
    QUALIFY clients >= 5
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared_clients,
       count(*) / (max(a.clients) + max(b.clients) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.client_id = b.client_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id HAVING jaccard >= 0.3::DOUBLE
"""

ITEM_ASSOCIATION_RULES = f"""
WITH entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, visit_id) AS basket, item_id
    FROM ({FLATTEN_PRODUCTS})
    WHERE action_type = '2' AND client_id IS NOT NULL AND item_id IS NOT NULL
),
antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY first_item, second_item) AS held
    FROM (
        SELECT basket, item_id AS first_item, NULL::VARCHAR AS second_item FROM entries
        UNION ALL
        SELECT basket, a.item_id, b.item_id
        FROM entries a JOIN entries b USING (basket) WHERE a.item_id < b.item_id
    )
    QUALIFY held >= 5
),
consequents AS (
    SELECT basket, item_id AS consequent,
           count(*) OVER (PARTITION BY item_id) / max(basket) OVER () AS share
    FROM entries
)
SELECT first_item, second_item, consequent, count(*) AS baskets, count(*) / held AS confidence,
       count(*) / held / share AS lift
FROM antecedents JOIN consequents USING (basket)
WHERE consequent <> first_item AND consequent IS DISTINCT FROM second_item
GROUP BY first_item, second_item, consequent, held, share
HAVING baskets >= 5 AND 5 * baskets >= held
"""

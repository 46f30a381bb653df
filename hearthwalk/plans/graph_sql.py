"""DuckDB SQL equivalents of the ``graph`` queries, using the default config."""

from hearthwalk.plans.clicks_sql import EXTRACT_CLICKS

FEED = "SELECT client_id, product_id AS item_id, prediction FROM propensity_feed"


def recency_decay_sql(clicks_sql: str) -> str:
    """Build SQL that adds ``age_days`` and ``decay`` to the rows of ``clicks_sql``."""
    return f"""
    SELECT *, pow(0.94::DOUBLE, age_days) AS decay
    FROM (SELECT *, (max(hit_sec) OVER () + 3600 - hit_sec) / 86400 AS age_days FROM ({clicks_sql}))
    """


def scored_edges_sql(clicks_sql: str, predictions_sql: str) -> str:
    """Build SQL that scores edges by blending click affinity with booking predictions."""
    return f"""
    SELECT *, floor((affinity + 0.9::DOUBLE * prediction) * 1000)::BIGINT AS score
    FROM (
        SELECT client_id, item_id, country, sum(decay) AS affinity,
               coalesce(max(best), 0) AS prediction
        FROM ({recency_decay_sql(clicks_sql)})
        LEFT JOIN (
            SELECT client_id, item_id, max(prediction) AS best
            FROM ({predictions_sql}) WHERE prediction BETWEEN 0 AND 1 GROUP BY ALL
        ) USING (client_id, item_id)
        GROUP BY client_id, item_id, country
    )
    """


def dominant_country_sql(country_affinity_sql: str) -> str:
    """Build SQL for each client's highest-affinity country, breaking ties by country ascending."""
    return f"""
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY client_id) AS countries FROM ({country_affinity_sql})
        QUALIFY affinity >= max(affinity) OVER (PARTITION BY client_id) * (1 - 1e-9)
    )
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY country) = 1
    """


DECAY_ANCHOR = f"SELECT max(hit_sec) + 3600 AS anchor FROM ({EXTRACT_CLICKS})"

RECENCY_DECAY = recency_decay_sql(EXTRACT_CLICKS)

SCORED_EDGES = scored_edges_sql(EXTRACT_CLICKS, FEED)

ITEM_AFFINITY = f"SELECT client_id, item_id, country, affinity FROM ({SCORED_EDGES})"

ATTACH_PREDICTION = f"SELECT * EXCLUDE (score) FROM ({SCORED_EDGES})"

REJECTED_PREDICTIONS = f"""
SELECT *, CASE WHEN client_id IS NULL OR item_id IS NULL THEN 'no_id'
               WHEN prediction IS NULL OR isnan(prediction) THEN 'missing'
               WHEN prediction < 0 OR prediction > 1 THEN 'out_of_range' END AS reason
FROM ({FEED}) WHERE reason IS NOT NULL
"""

COUNTRY_AFFINITY = f"""
SELECT client_id, country, sum(decay) AS affinity FROM ({RECENCY_DECAY}) GROUP BY ALL
"""

DOMINANT_COUNTRY = dominant_country_sql(COUNTRY_AFFINITY)

DENSE_USER_IDS = f"""
SELECT client_id, row_number() OVER (ORDER BY client_id) AS user_idx
FROM ({EXTRACT_CLICKS}) GROUP BY client_id
"""

DISTINCT_COUNTRIES = f"SELECT DISTINCT country FROM ({EXTRACT_CLICKS})"

ARCS = f"""
SELECT country, unnest(['u', 'i']) AS src_side, unnest([client_id, item_id]) AS src,
       unnest([item_id, client_id]) AS dst, score
FROM ({SCORED_EDGES})
"""

NODE_TOTALS = f"""
SELECT country, src_side, src, count(*) AS degree, sum(score)::BIGINT AS total_score
FROM ({ARCS}) GROUP BY ALL
"""

_CUMULATIVE_SCORES = f"""
SELECT country, src, dst, hi - score AS lo, hi
FROM (
    SELECT *, (sum(score) OVER (PARTITION BY country, src_side, src ORDER BY dst))::BIGINT AS hi
    FROM ({ARCS})
)
"""

USER_CUMULATIVE_WEIGHTS = f"{_CUMULATIVE_SCORES} WHERE src_side = 'u'"

ITEM_CUMULATIVE_WEIGHTS = f"{_CUMULATIVE_SCORES} WHERE src_side = 'i'"

BUILD_GRAPH = f"""
WITH weighted AS (
    SELECT *, if(sum(score) OVER node = 0 AND dst = max(dst) OVER node, 1, score) AS weight
    FROM ({ARCS})
    WINDOW node AS (PARTITION BY country, src_side, src)
)
SELECT country, src_side, src, dst,
       (sum(weight) OVER so_far - weight)::BIGINT AS lo, (sum(weight) OVER so_far)::BIGINT AS hi,
       (sum(weight) OVER (PARTITION BY country, src_side, src))::BIGINT AS total
FROM weighted
WINDOW so_far AS (PARTITION BY country, src_side, src ORDER BY dst)
"""

_NEIGHBORS = """
list(dst ORDER BY dst) AS neighbors, list(hi ORDER BY dst) AS cumulative,
count(*) AS degree, max(total) AS total
"""

ADJACENCY_LISTS = (
    f"SELECT country, src_side, src, {_NEIGHBORS} FROM ({BUILD_GRAPH}) GROUP BY ALL"
)

ADJACENCY_PAGES = f"""
SELECT country, src_side, src, page, {_NEIGHBORS}
FROM (
    SELECT *, (rank() OVER (PARTITION BY country, src_side, src ORDER BY dst) - 1) // 100 AS page
    FROM ({BUILD_GRAPH})
)
GROUP BY ALL
"""

COUNTRY_GRAPH_SUMMARY = f"""
SELECT country, count(DISTINCT client_id) AS clients, count(DISTINCT item_id) AS items,
       count(*) AS edges, count(*) FILTER (prediction > 0) AS predicted_edges,
       sum(score)::BIGINT AS total_score, max(client_degree) AS max_client_degree,
       max(item_degree) AS max_item_degree,
       first(item_id ORDER BY item_score DESC, item_id) AS top_item
FROM (
    SELECT *, count(*) OVER (PARTITION BY country, client_id) AS client_degree,
              count(*) OVER (PARTITION BY country, item_id) AS item_degree,
              sum(score) OVER (PARTITION BY country, item_id) AS item_score
    FROM ({SCORED_EDGES})
)
GROUP BY country
"""

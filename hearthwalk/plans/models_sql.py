"""DuckDB reference queries for the exact results of ``models``, using the default config."""

from hearthwalk.plans.features_sql import FEATURE_COLUMNS, LABELLED_FEATURES


def score_pairs_sql(pairs_sql: str) -> str:
    """Build a query that adds the pretrained model's ``prediction`` column to ``pairs_sql``."""
    return f"""
    WITH RECURSIVE pairs AS MATERIALIZED (SELECT *, [{FEATURE_COLUMNS}] AS vector FROM ({pairs_sql})),
    descent AS (
        SELECT vector, node_id
        FROM (SELECT DISTINCT vector FROM pairs), model_nodes WHERE node_depth = 0
        UNION ALL
        SELECT vector, if(vector[feature_index + 1] < node_value, yes_id, no_id)
        FROM descent JOIN model_nodes USING (node_id) WHERE feature_index >= 0
    ),
    margins AS (
        SELECT vector, sum(node_value ORDER BY tree_id) AS margin
        FROM descent JOIN model_nodes USING (node_id) WHERE feature_index < 0 GROUP BY vector
    )
    SELECT * EXCLUDE (vector, margin), 1 / (1 + exp(-margin)) AS prediction
    FROM pairs JOIN margins USING (vector)
    """


SCORED_FEATURES = score_pairs_sql(LABELLED_FEATURES)

SCORE_PROPENSITY = f"SELECT client_id, item_id, prediction FROM ({SCORED_FEATURES})"

PROPENSITY_JOB = f"{SCORE_PROPENSITY} WHERE booker"

SCORE_ALL_VIEWERS = f"""
SELECT *, (rank() OVER best_first)::INT AS item_rank FROM ({SCORE_PROPENSITY})
WINDOW best_first AS (PARTITION BY client_id ORDER BY round(prediction, 9) DESC, item_id)
"""

EVALUATE_PROPENSITY = f"""
WITH members AS (
    SELECT unnest(if(booker, ['all', 'bookers'], ['all'])) AS population,
           prediction AS p, booking_flag AS y
    FROM ({SCORED_FEATURES})
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY population ORDER BY round(p, 9))
              + (count(*) OVER (PARTITION BY population, round(p, 9)) - 1) / 2 AS mid_rank
    FROM members
)
SELECT population, count(p) AS pairs, count(*) FILTER (y = 1) AS bookings,
       (sum(mid_rank * y) - bookings * (bookings + 1) / 2)
           / nullif(bookings * (pairs - bookings), 0) AS auc,
       avg(-ln(greatest(if(y = 1, p, 1 - p), 1e-15))) FILTER (p IS NOT NULL) AS log_loss,
       avg((p - y) ^ 2) AS brier, avg(p) AS mean_prediction
FROM (SELECT unnest(['all', 'bookers']) AS population) LEFT JOIN ranked USING (population)
GROUP BY population
"""

# Isotonic regression via the max-min formula: the fitted value at bin i is the maximum over
# j <= i of the minimum over k >= i of the pooled booking rate of bins j..k.
CALIBRATE_PROPENSITY = f"""
WITH bins AS (
    SELECT least(floor(1000 * prediction), 999)::INT AS score_bin, count(*) AS pairs,
           sum(booking_flag)::BIGINT AS bookings
    FROM ({SCORED_FEATURES}) GROUP BY ALL
),
runs AS (
    SELECT a.score_bin AS first_bin, b.*, sum(b.bookings) OVER run / sum(b.pairs) OVER run AS rate
    FROM bins a JOIN bins b ON a.score_bin <= b.score_bin
    WINDOW run AS (PARTITION BY a.score_bin ORDER BY b.score_bin)
)
SELECT score_bin, pairs, bookings, max(least_rate) AS calibrated
FROM (
    SELECT *, min(rate) OVER (PARTITION BY first_bin ORDER BY score_bin DESC) AS least_rate
    FROM runs
)
GROUP BY ALL
"""

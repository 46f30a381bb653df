"""DuckDB SQL equivalents of the ``lists`` queries, using the default config."""

from hearthwalk.plans.clicks_sql import CATALOG, DAILY_BOOKINGS, DAILY_CLICKS, LISTINGS

ARCHIVED_LISTS = r"""
SELECT client_id, list_date, regexp_extract_all(list_text, $$'([^']+)'$$, 1) AS items
FROM pushed_lists
WHERE regexp_full_match(list_text, $$\['[^']+'(, '[^']+')*\]$$) AND list_unique(items) = len(items)
QUALIFY row_number() OVER (PARTITION BY client_id, list_date ORDER BY list_text DESC) = 1
"""

LIST_ENTRIES = f"""
SELECT client_id, list_date, unnest(items) AS item_id,
       generate_subscripts(items, 1)::INT AS list_rank, len(items)::INT AS list_size
FROM ({ARCHIVED_LISTS})
"""

CURRENT_LISTS = f"""
SELECT * FROM ({ARCHIVED_LISTS}) QUALIFY list_date = max(list_date) OVER (PARTITION BY client_id)
"""

REPAIR_STALE_LISTS = f"""
WITH checked AS (
    SELECT *, item_id IN (
        SELECT item_id FROM ({LISTINGS}) WHERE snapshot_date = DATE '2024-01-31'
    ) AS available
    FROM ({LIST_ENTRIES}) SEMI JOIN ({CURRENT_LISTS}) USING (client_id, list_date)
)
SELECT client_id, list_date,
       CASE WHEN count(*) FILTER (available) < 10 THEN 'withdrawn'
            WHEN bool_and(available) THEN 'unchanged' ELSE 'shortened' END AS status,
       (count(*) FILTER (NOT available))::INT AS removed,
       if(status = 'withdrawn', [], list(item_id ORDER BY list_rank) FILTER (available)) AS items
FROM checked GROUP BY client_id, list_date
"""

LIST_CHURN = f"""
WITH entries AS ({LIST_ENTRIES}),
successions AS (
    SELECT client_id, list_date, lag(list_date) OVER by_date AS previous_date,
           lag(len(items)) OVER by_date AS previous_size
    FROM ({ARCHIVED_LISTS})
    WINDOW by_date AS (PARTITION BY client_id ORDER BY list_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT s.client_id, s.list_date, previous_date, count(earlier.item_id)::INT AS kept,
       (count(*) - kept)::INT AS added, (previous_size - kept)::INT AS dropped,
       avg(abs(later.list_rank - earlier.list_rank)) AS mean_shift
FROM successions s
JOIN entries later USING (client_id, list_date)
LEFT JOIN entries earlier
    ON earlier.client_id = s.client_id AND earlier.list_date = previous_date
   AND earlier.item_id = later.item_id
GROUP BY s.client_id, s.list_date, previous_date, previous_size
"""

LIST_HIT_RATES = f"""
WITH wanted AS (
    SELECT client_id, session_date - 1 AS list_date, list(DISTINCT item_id) AS clicked
    FROM ({DAILY_CLICKS}) GROUP BY ALL
),
judged AS (
    SELECT list_date, len(items) AS listed, len(clicked) AS wanted,
           [r FOR r IN range(1, len(items) + 1) IF list_contains(clicked, items[r])] AS ranks
    FROM ({ARCHIVED_LISTS}) LEFT JOIN wanted USING (client_id, list_date)
)
SELECT list_date, count(*) AS lists, count(wanted) AS active_lists,
       avg((len(ranks) > 0)::INT) FILTER (wanted > 0) AS hit_rate,
       avg(len(ranks) / listed) FILTER (wanted > 0) AS mean_precision,
       avg(len(ranks) / wanted) AS mean_recall,
       avg(coalesce(list_sum([1 / log2(r + 1) FOR r IN ranks]), 0)
           / list_sum([1 / log2(r + 1) FOR r IN range(1, least(listed, wanted) + 1)]))
           FILTER (wanted > 0) AS mean_ndcg
FROM judged GROUP BY list_date
"""

BOOKING_ATTRIBUTION = f"""
SELECT b.*, max(list_date) AS list_date, arg_max(list_rank, list_date) AS list_rank,
       count(list_date) AS exposures
FROM (
    SELECT client_id, item_id, min(session_date) AS booking_date
    FROM ({DAILY_BOOKINGS}) GROUP BY ALL
) b
LEFT JOIN ({LIST_ENTRIES}) e
    ON e.client_id = b.client_id AND e.item_id = b.item_id
   AND list_date BETWEEN booking_date - 7 AND booking_date - 1
GROUP BY ALL
"""

LIST_CATALOG_COVERAGE = f"""
WITH exposed AS (
    SELECT country, item_id, count(list_date) AS exposure
    FROM ({CATALOG}) LEFT JOIN ({LIST_ENTRIES}) USING (item_id) GROUP BY ALL
),
differences AS (
    SELECT country, sum(abs(a.exposure - b.exposure)) AS difference
    FROM exposed a JOIN exposed b USING (country) GROUP BY country
)
SELECT country, count(*) AS items, count(*) FILTER (exposure > 0) AS listed_items,
       sum(exposure)::BIGINT AS slots, difference / nullif(2 * items * slots, 0) AS gini
FROM exposed JOIN differences USING (country) GROUP BY country, difference
"""

"""DuckDB SQL equivalents of the ``clicks`` queries, using the default config."""

YESTERDAY = "DATE '2024-01-30'"
IN_CLICK_WINDOW = f"session_date = {YESTERDAY}"
IN_FEATURE_WINDOW = f"session_date BETWEEN DATE '2023-12-02' AND {YESTERDAY}"

ALL_HITS = """
SELECT session_date, client_id, visit_id, visit_start, hit, hit.time_ms, hit.hit_number,
       hit.event_info.event_category, hit.event_info.event_action,
       hit.ecommerce_action.action_type,
       visit_start + (hit.time_ms - (hit.time_ms % 1000 + 1000) % 1000) // 1000 AS hit_sec
FROM (SELECT session_date, client_id, visit_id, visit_start, unnest(hits) AS hit FROM web_sessions)
"""

ALL_PRODUCT_ENTRIES = f"""
SELECT * EXCLUDE (entry), entry.product_sku AS item_id
FROM (
    SELECT * EXCLUDE (hit), unnest(hit.product) AS entry,
           generate_subscripts(hit.product, 1)::INT AS product_pos
    FROM ({ALL_HITS})
)
"""

DAILY_CLICKS = f"""
SELECT DISTINCT session_date, client_id, hit_sec, item_id
FROM ({ALL_PRODUCT_ENTRIES})
WHERE action_type = '2' AND client_id IS NOT NULL AND hit_sec IS NOT NULL AND item_id IS NOT NULL
"""

DAILY_BOOKINGS = f"""
SELECT DISTINCT session_date, client_id, hit_sec, item_id
FROM ({ALL_PRODUCT_ENTRIES})
WHERE action_type = '6' AND client_id IS NOT NULL AND item_id IS NOT NULL
"""

FEATURE_WINDOW_CLICKS = f"""
SELECT DISTINCT client_id, hit_sec, item_id FROM ({DAILY_CLICKS}) WHERE {IN_FEATURE_WINDOW}
"""

ALL_SNAPSHOTS = """
SELECT 'main' AS catalog_name, snapshot_date, property_code AS item_id, country FROM catalog_main
UNION ALL
SELECT 'partner', snapshot_date, property_code, country FROM catalog_partner
"""

LISTINGS = f"""
SELECT DISTINCT * FROM ({ALL_SNAPSHOTS}) WHERE item_id IS NOT NULL AND country IS NOT NULL
"""

CATALOG = f"SELECT DISTINCT item_id, country FROM ({LISTINGS}) WHERE snapshot_date = {YESTERDAY}"

SCAN_SESSIONS = f"""
SELECT session_date, client_id, visit_id, visit_start, len(hits)::INT AS hit_count
FROM web_sessions WHERE {IN_FEATURE_WINDOW}
"""

DATE_WINDOW = f"""
SELECT session_date, count(*) AS sessions,
       {IN_CLICK_WINDOW} AS in_click_window, {IN_FEATURE_WINDOW} AS in_feature_window
FROM web_sessions GROUP BY session_date
"""

HIT_SECONDS = f"SELECT * EXCLUDE (hit) FROM ({ALL_HITS}) WHERE {IN_FEATURE_WINDOW}"

FLATTEN_HITS = f"SELECT * EXCLUDE (hit_sec) FROM ({HIT_SECONDS})"

FILTER_ACTION = f"SELECT * FROM ({FLATTEN_HITS}) WHERE action_type IN ('2', '6')"

FILTER_EVENT = f"""
SELECT * FROM ({FLATTEN_HITS})
WHERE event_category IN ('product detail', 'lister') AND event_action = 'page open'
"""

FLATTEN_PRODUCTS = f"""
SELECT session_date, client_id, visit_id, visit_start, action_type, item_id
FROM ({ALL_PRODUCT_ENTRIES}) WHERE {IN_FEATURE_WINDOW}
"""

FLATTEN_HIT_PRODUCTS = f"""
SELECT session_date, client_id, visit_id, hit_number, hit_sec,
       event_category, event_action, action_type, product_pos, item_id
FROM (
    SELECT * FROM ({ALL_PRODUCT_ENTRIES})
    UNION ALL BY NAME
    SELECT * EXCLUDE (hit) FROM ({ALL_HITS})
    WHERE hit IS NOT NULL AND coalesce(len(hit.product), 0) = 0
)
WHERE {IN_FEATURE_WINDOW}
"""

DISTINCT_CLICKS = f"""
SELECT client_id, hit_sec, item_id FROM ({DAILY_CLICKS}) WHERE {IN_CLICK_WINDOW}
"""

DISTINCT_BOOKINGS = f"""
SELECT client_id, item_id, min(session_date) AS first_date
FROM ({DAILY_BOOKINGS}) WHERE {IN_FEATURE_WINDOW} GROUP BY ALL
"""

SCAN_SNAPSHOT = f"SELECT * FROM ({ALL_SNAPSHOTS}) WHERE snapshot_date = {YESTERDAY}"

UNION_CATALOGS = f"""
SELECT item_id, country,
       bool_or(catalog_name = 'main') AS in_main, bool_or(catalog_name = 'partner') AS in_partner,
       count(*) OVER (PARTITION BY item_id) AS item_countries
FROM ({LISTINGS}) WHERE snapshot_date = {YESTERDAY} GROUP BY item_id, country
"""

EXTRACT_CLICKS = f"SELECT * FROM ({DISTINCT_CLICKS}) JOIN ({CATALOG}) USING (item_id)"

ATTACH_COUNTRY = (
    f"SELECT * FROM ({FEATURE_WINDOW_CLICKS}) JOIN ({CATALOG}) USING (item_id)"
)

UNCATALOGUED_CLICKS = f"""
SELECT item_id, count(*) AS click_count, count(DISTINCT client_id) AS clients,
       (SELECT max(snapshot_date) FROM ({LISTINGS}) l
        WHERE l.item_id = c.item_id AND snapshot_date < {YESTERDAY}) AS last_listed
FROM ({DISTINCT_CLICKS}) c
WHERE item_id NOT IN (SELECT item_id FROM ({CATALOG}))
GROUP BY item_id
"""

CATALOG_HISTORY = f"""
WITH listed AS ({LISTINGS}),
days AS (SELECT DISTINCT catalog_name, snapshot_date FROM ({ALL_SNAPSHOTS})),
gaps AS (
    SELECT catalog_name, days.snapshot_date, item_id, country
    FROM listed JOIN days USING (catalog_name)
    EXCEPT SELECT * FROM listed
),
ended AS (
    SELECT *, (
        SELECT min(g.snapshot_date) FROM gaps g
        WHERE g.catalog_name = l.catalog_name AND g.item_id = l.item_id AND g.country = l.country
          AND g.snapshot_date > l.snapshot_date
    ) AS valid_to
    FROM listed l
)
SELECT catalog_name, item_id, country, min(snapshot_date) AS valid_from, valid_to,
       count(*) AS snapshots
FROM ended GROUP BY ALL
"""

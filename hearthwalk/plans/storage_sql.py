"""DuckDB reference queries for ``storage``, using the default config."""

from hearthwalk.plans.clicks_sql import (
    DAILY_CLICKS,
    FEATURE_WINDOW_CLICKS,
    LISTINGS,
    YESTERDAY,
)
from hearthwalk.plans.delivery_sql import delivery_order_sql
from hearthwalk.plans.features_sql import ITEM_FEATURE_EXPRS, latest_views_where
from hearthwalk.plans.graph_sql import FEED, recency_decay_sql
from hearthwalk.plans.lists_sql import ARCHIVED_LISTS

LAND_SESSIONS = """
WITH received AS (
    SELECT session_date, count(*) AS rows_read, count(*) FILTER (client_id IS NULL) AS no_client,
           count(client_id) FILTER (coalesce(len(hits), 0) = 0) AS no_hits
    FROM web_sessions GROUP BY session_date
),
kept AS (
    SELECT session_date, count(*) - 1 AS copies, len(hits) AS hit_count
    FROM web_sessions WHERE client_id IS NOT NULL AND len(hits) > 0
    GROUP BY session_date, client_id, visit_id, visit_start, hits
)
SELECT received.*, coalesce(sum(copies), 0)::BIGINT AS repeats, count(hit_count) AS rows_kept,
       coalesce(sum(hit_count), 0)::BIGINT AS hits_kept
FROM received LEFT JOIN kept USING (session_date) GROUP BY ALL
"""

SESSIONS_FROM_EVENTS = """
WITH numbered AS (
    SELECT user_id::VARCHAR AS client_id, ts::DATE AS session_date,
           floor(min(epoch_us(ts)) OVER one_day / 1000000)::BIGINT AS visit_start,
           row_number() OVER (one_day ORDER BY ts, event_id, event_type, props) AS hit_number,
           floor(epoch_us(ts) / 1000)::BIGINT AS epoch_ms,
           CASE event_type WHEN 'click' THEN '2' WHEN 'purchase' THEN '6' ELSE '0' END
               AS action_type,
           if(json_type(try_cast(props AS JSON), '$.k') IN ('BIGINT', 'UBIGINT'),
              try_cast(try_cast(props AS JSON) ->> '$.k' AS BIGINT)::VARCHAR, NULL) AS product_sku
    FROM (SELECT DISTINCT event_id, ts, user_id, event_type, props FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW one_day AS (PARTITION BY user_id, ts::DATE)
)
SELECT client_id, session_date, visit_start,
       list(struct_pack(hit_number, time_ms := epoch_ms - 1000 * visit_start,
                        action_type, product_sku)
            ORDER BY hit_number) AS hits
FROM numbered GROUP BY ALL
"""

BACKFILL_CLICKS = f"""
SELECT DISTINCT session_date AS click_date, client_id, hit_sec, item_id, country
FROM ({DAILY_CLICKS}) JOIN ({LISTINGS}) USING (item_id)
WHERE session_date = snapshot_date AND session_date BETWEEN DATE '2024-01-25' AND {YESTERDAY}
"""

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

_LINES_WITH_HEADERS = f"""
WITH split AS (
    SELECT *, if(regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*'), [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)
    ], NULL) AS fields
    FROM inbox_lines
)
SELECT body.*, head.fields AS titles, body.line_text = head.line_text AS is_header,
       len(body.fields) = len(head.fields) AS fits
FROM split body LEFT JOIN split head ON head.file_name = body.file_name AND head.line_no = 1
WHERE body.line_no <> 1
"""

READ_PREDICTION_FILES = rf"""
WITH picked AS (
    SELECT *, fits AND list_has_all(titles, ['clientId', 'product_id', 'prediction']) AS usable,
           fields[list_position(titles, 'clientId')] AS client,
           fields[list_position(titles, 'product_id')] AS item,
           fields[list_position(titles, 'prediction')] AS value
    FROM ({_LINES_WITH_HEADERS}) WHERE starts_with(file_name, 'predictions_')
)
SELECT file_name, line_no,
       CASE WHEN usable IS NOT TRUE THEN 'malformed' WHEN is_header THEN 'header'
            WHEN client IS NULL OR item IS NULL THEN 'no_id'
            WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND try_cast(value AS DOUBLE) BETWEEN 0 AND 1 THEN 'ok'
            ELSE 'bad_value' END AS status,
       if(status = 'ok', client, NULL) AS client_id, if(status = 'ok', item, NULL) AS item_id,
       if(status = 'ok', try_cast(value AS DOUBLE), NULL) AS prediction
FROM picked
"""

READ_AUDIENCE_FILES = delivery_order_sql(f"""
SELECT fields[list_position(titles, 'clientId')] AS client_id,
       fields[list_position(titles, 'last_date')] AS last_date
FROM ({_LINES_WITH_HEADERS})
WHERE starts_with(file_name, 'audience_') AND fits AND NOT is_header
  AND list_has_all(titles, ['clientId', 'last_date'])
""")

WRITE_PREDICTIONS = FEED

WRITE_RECOMMENDATIONS = (
    f"SELECT * FROM ({ARCHIVED_LISTS}) WHERE list_date = DATE '2024-01-29'"
)

MIGRATE_LIST_ARCHIVE = f"SELECT *, len(items)::INT AS list_size FROM ({ARCHIVED_LISTS})"

UPSERT_SERVING_LISTS = f"""
SELECT client_id, max(list_date) AS list_date, arg_max(items, list_date) AS items,
       min(list_date) AS first_date
FROM ({ARCHIVED_LISTS}) GROUP BY client_id
"""

UPSERT_VIEW_STORE = f"""
SELECT client_id, item_id, session_date, visit_start, {ITEM_FEATURE_EXPRS}
FROM ({latest_views_where("session_date <= DATE '2024-01-31'")})
WHERE session_date >= DATE '2023-12-03'
"""

INCREMENTAL_AFFINITY = f"""
SELECT client_id, item_id, count(*) AS click_count, max(hit_sec) AS last_sec, sum(decay) AS affinity
FROM ({recency_decay_sql(FEATURE_WINDOW_CLICKS)}) GROUP BY ALL
"""

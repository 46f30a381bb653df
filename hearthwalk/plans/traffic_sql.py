"""DuckDB reference queries for the exact results of ``traffic``, using the default config."""

from hearthwalk.plans.clicks_sql import (
    ALL_HITS,
    DAILY_BOOKINGS,
    DAILY_CLICKS,
    DISTINCT_BOOKINGS,
    FLATTEN_HITS,
    IN_FEATURE_WINDOW,
    LISTINGS,
)
from hearthwalk.plans.network_sql import DIMENSION_ENTRIES

CHECK_NIGHTLY_INPUTS = f"""
WITH things(click_date, measure) AS (
    SELECT session_date, 'clients'
    FROM (SELECT DISTINCT session_date, client_id FROM web_sessions WHERE client_id IS NOT NULL)
    UNION ALL
    SELECT session_date, 'clicks' FROM ({DAILY_CLICKS})
    UNION ALL
    SELECT session_date, if(event_category = 'lister', 'searches', 'views')
    FROM (SELECT DISTINCT * EXCLUDE (hit, action_type) FROM ({ALL_HITS}))
    WHERE event_category IN ('product detail', 'lister') AND event_action = 'page open'
    UNION ALL
    SELECT session_date, 'booked_pairs'
    FROM (SELECT DISTINCT session_date, client_id, item_id FROM ({DAILY_BOOKINGS}))
    UNION ALL
    SELECT snapshot_date, catalog_name || '_pairs' FROM ({LISTINGS})
    UNION ALL
    SELECT session_date, 'listed_clicks' FROM ({DAILY_CLICKS}) c
    SEMI JOIN ({LISTINGS}) l ON c.item_id = l.item_id AND session_date = snapshot_date
), counts AS (SELECT *, count(*) AS n FROM things GROUP BY ALL),
grid AS (
    SELECT DATE '2024-01-25' + range::INT AS day,
           unnest(['clients', 'clicks', 'views', 'searches', 'booked_pairs', 'main_pairs',
                   'partner_pairs', 'listed_clicks']) AS measure
    FROM range(7)
), judged AS (
    SELECT day, measure, coalesce(max(n) FILTER (click_date = day), 0) AS observed,
           median(n::DOUBLE) FILTER (click_date BETWEEN day - 28 AND day - 1) AS baseline,
           CASE WHEN observed = 0 THEN 'missing' WHEN observed < baseline / 2 THEN 'low'
                WHEN observed > 2 * baseline THEN 'high' ELSE 'ok' END AS status
    FROM grid LEFT JOIN counts USING (measure) GROUP BY day, measure
)
SELECT day AS click_date, * EXCLUDE (day),
       bool_and(status IN ('ok', 'high')) OVER (PARTITION BY day) AS ready
FROM judged
"""

BOOKING_FUNNEL = f"""
WITH steps AS (
    SELECT session_date, client_id, visit_id,
           min(hit_number)
               FILTER (event_category = 'lister' AND event_action = 'page open') AS search,
           list(hit_number)
               FILTER (event_category = 'product detail' AND event_action = 'page open')
               AS views,
           max(hit_number) FILTER (action_type = '6') AS booking
    FROM ({FLATTEN_HITS}) GROUP BY ALL
),
visits AS (
    SELECT session_date, search, list_min([v FOR v IN views IF v > search]) AS next_view, booking
    FROM (
        SELECT DISTINCT session_date, client_id, visit_id FROM web_sessions
        WHERE client_id IS NOT NULL AND {IN_FEATURE_WINDOW}
    )
    LEFT JOIN steps USING (session_date, client_id, visit_id)
)
SELECT session_date, count(*) AS visits, count(search) AS searched, count(next_view) AS viewed,
       count(*) FILTER (booking > next_view) AS booked
FROM visits GROUP BY session_date
"""

VARIANT_CONVERSION = f"""
WITH seen AS (
    SELECT client_id, dim_value AS variant, count(*) OVER (PARTITION BY client_id) = 1 AS loyal,
           client_id IN (SELECT client_id FROM ({DISTINCT_BOOKINGS})) AS booked
    FROM ({DIMENSION_ENTRIES}) WHERE dim_index = 6 AND {IN_FEATURE_WINDOW}
    GROUP BY client_id, dim_value
)
SELECT variant, count(*) FILTER (loyal) AS clients, count(*) FILTER (NOT loyal) AS mixed_clients,
       count(*) FILTER (loyal AND booked) AS bookers, bookers / nullif(clients, 0) AS booking_rate,
       sqrt(booking_rate * (1 - booking_rate) / clients) AS std_error
FROM seen GROUP BY variant
"""

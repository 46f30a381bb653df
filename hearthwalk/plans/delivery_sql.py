"""Exact DuckDB SQL equivalents of the ``delivery`` queries, using the default config."""

from hearthwalk.plans.clicks_sql import DISTINCT_BOOKINGS, EXTRACT_CLICKS
from hearthwalk.plans.graph_sql import DENSE_USER_IDS
from hearthwalk.plans.lists_sql import ARCHIVED_LISTS


def delivery_order_sql(audience_sql: str) -> str:
    """Build SQL that ranks the distinct clients in ``audience_sql`` by latest ``last_date``."""
    return f"""
    SELECT client_id, max(last_date) AS last_date, count(*) AS mentions,
           rank() OVER (ORDER BY max(last_date) DESC NULLS LAST, client_id) AS send_position
    FROM ({audience_sql}) WHERE client_id IS NOT NULL GROUP BY client_id
    """


def _payloads_sql(batched_lists_sql: str) -> str:
    return f"""
    SELECT list_date, batch_id, count(*) AS clients,
           min(client_id) AS first_client, max(client_id) AS last_client,
           '{{' || string_agg(to_json(client_id) || ':' || to_json(items), ',' ORDER BY client_id)
                || '}}' AS payload
    FROM ({batched_lists_sql}) GROUP BY list_date, batch_id
    """


ORDER_AUDIENCE = delivery_order_sql("SELECT * FROM push_audience")

RESOLVE_AUDIENCE = f"""
SELECT client_id, last_date, send_position, coalesce(user_idx, -1) AS user_idx
FROM ({ORDER_AUDIENCE}) LEFT JOIN ({DENSE_USER_IDS}) USING (client_id)
"""

KEEP_KNOWN_USERS = f"""
SELECT client_id, last_date, mentions
FROM ({ORDER_AUDIENCE}) SEMI JOIN ({EXTRACT_CLICKS}) USING (client_id)
"""

RESOLVE_BOOKINGS = f"""
SELECT client_id, item_id, first_date, coalesce(user_idx, -1) AS user_idx,
       coalesce(clicked, false) AS clicked
FROM ({DISTINCT_BOOKINGS})
LEFT JOIN ({DENSE_USER_IDS}) USING (client_id)
LEFT JOIN (SELECT DISTINCT client_id, item_id, true AS clicked FROM ({EXTRACT_CLICKS}))
    USING (client_id, item_id)
"""

ASSIGN_BATCHES = f"""
SELECT *, (send_position - 1) // 3000 AS batch_id
FROM (
    SELECT client_id, list_date, items,
           rank() OVER (ORDER BY last_date DESC NULLS LAST, client_id) AS send_position
    FROM ({ARCHIVED_LISTS}) LEFT JOIN ({ORDER_AUDIENCE}) USING (client_id)
    WHERE list_date = DATE '2024-01-29'
)
"""

BATCH_PAYLOADS = _payloads_sql(ASSIGN_BATCHES)

DELIVER_BATCHES = f"""
SELECT printf('lists-%s-%06d', list_date::VARCHAR, batch_id) AS batch_key, true AS delivered,
       'stored' AS status, strlen(payload) || ' bytes' AS response, 1 AS run_no
FROM ({BATCH_PAYLOADS})
"""

DELIVER_LISTS = (
    f"SELECT client_id, send_position, batch_id, items FROM ({ASSIGN_BATCHES})"
)

_BACKLOG = f"""
SELECT *, (rank() OVER (PARTITION BY list_date ORDER BY client_id) - 1) // 3000 AS batch_id
FROM ({ARCHIVED_LISTS})
"""

RESUME_DELIVERY = f"""
SELECT list_date, batch_id,
       if(rank() OVER (ORDER BY list_date, batch_id) <= count(*) OVER () // 2, 1, 2) AS run_no,
       clients, first_client, last_client, payload
FROM ({_payloads_sql(_BACKLOG)})
"""

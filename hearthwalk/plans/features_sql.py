"""DuckDB SQL equivalents of the ``features`` queries, using the default config."""

from hearthwalk.plans.clicks_sql import (
    ALL_HITS,
    DAILY_BOOKINGS,
    DISTINCT_BOOKINGS,
    IN_FEATURE_WINDOW,
    YESTERDAY,
)

ITEM_COLUMNS = "product_pax, product_stars, product_bedrooms, product_wifi, product_pool, product_pets"
FEATURE_COLUMNS = f"{ITEM_COLUMNS}, pax, pets, wifi, pool"
NEWEST_FIRST = """
visit_start DESC, hit_number DESC NULLS LAST, time_ms DESC NULLS LAST, visit_id DESC,
session_date DESC
"""

# Names of item dimensions 59 to 79, without the "product_" prefix.
_ITEM_DIMENSIONS = """
id name country region ski_region city type pax bedrooms stars picture_count review_count
average_rating discount_percentage discount_absolute contract_type wifi pool pets deposit
additional_cost
"""


def _pages(category: str, dimensions: dict[int, str]) -> str:
    dim_names = {1: "user_id_session", 2: "user_id_user", 6: "variant"} | dimensions
    pivot_exprs = [
        f"max(d.dim_value) FILTER (d.dim_index = {i}) AS {name}"
        for i, name in dim_names.items()
    ]
    return f"""
    SELECT session_date, client_id, visit_id, visit_start, time_ms, hit_number, hit_sec,
           {", ".join(pivot_exprs)}
    FROM (
        SELECT * EXCLUDE (hit), unnest(list_append(hit.custom_dimensions, NULL)) AS d
        FROM ({ALL_HITS}) WHERE event_category = '{category}' AND event_action = 'page open'
    )
    GROUP BY ALL
    """


def _is_integer_sql(column: str) -> str:
    return f"regexp_full_match({column}, ' *[+-]?[0-9]{{1,9}} *')"


def _cast_integers_sql(columns: str) -> str:
    names = columns.split(", ")
    return ", ".join(
        f"if({_is_integer_sql(name)}, try_cast({name} AS INT), 0) AS {name}"
        for name in names
    )


ITEM_FEATURE_EXPRS = _cast_integers_sql(ITEM_COLUMNS)
_AMENITY_FLAG_EXPRS = """
coalesce(contains(amenities, 'wifi'), false)::INT AS wifi,
coalesce(contains(amenities, 'pool'), false)::INT AS pool
"""
SEARCH_FEATURE_EXPRS = f"{_cast_integers_sql('pax, pets')}, {_AMENITY_FLAG_EXPRS}"

ALL_VIEWS = _pages(
    "product detail",
    {i: f"product_{name}" for i, name in enumerate(_ITEM_DIMENSIONS.split(), 59)},
)
ALL_SEARCHES = _pages("lister", {13: "pax", 27: "amenities", 29: "pets"})
ALL_ITEM_VIEWS = f"""
SELECT *, product_id AS item_id FROM ({ALL_VIEWS}) WHERE product_id <> 'Not Applicable'
"""


def latest_views_where(predicate: str) -> str:
    """Build SQL for each pair's latest view matching ``predicate``, with string dimensions."""
    return f"""
    SELECT * FROM ({ALL_ITEM_VIEWS}) WHERE client_id IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY client_id, item_id ORDER BY {NEWEST_FIRST}) = 1
    """


def latest_searches_where(predicate: str) -> str:
    """Build SQL for each client's latest search matching ``predicate``, with string dimensions."""
    return f"""
    SELECT * FROM ({ALL_SEARCHES}) WHERE client_id IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY {NEWEST_FIRST}) = 1
    """


def pair_features_where(predicate: str) -> str:
    """Build SQL for each viewed pair's ten features, over the dates matching ``predicate``."""
    return f"""
    SELECT client_id, item_id, v.session_date, {ITEM_FEATURE_EXPRS}, {SEARCH_FEATURE_EXPRS}
    FROM ({latest_views_where(predicate)}) v LEFT JOIN ({latest_searches_where(predicate)}) USING (client_id)
    """


ITEM_VIEW_DIMENSIONS = (
    f"SELECT * EXCLUDE (hit_sec) FROM ({ALL_VIEWS}) WHERE {IN_FEATURE_WINDOW}"
)

SEARCH_DIMENSIONS = (
    f"SELECT * EXCLUDE (hit_sec) FROM ({ALL_SEARCHES}) WHERE {IN_FEATURE_WINDOW}"
)

DROP_PLACEHOLDER_ITEMS = f"""
SELECT client_id, item_id, visit_start, hit_number, time_ms, visit_id, session_date, {ITEM_COLUMNS}
FROM ({ALL_ITEM_VIEWS}) WHERE {IN_FEATURE_WINDOW}
"""

CAST_FEATURES = (
    f"SELECT * REPLACE ({ITEM_FEATURE_EXPRS}) FROM ({DROP_PLACEHOLDER_ITEMS})"
)

LATEST_ITEM_VIEWS = f"""
SELECT client_id, item_id, {ITEM_FEATURE_EXPRS} FROM ({latest_views_where(IN_FEATURE_WINDOW)})
"""

_SEARCH_PLACEHOLDERS = "('None', 'Not Applicable', '', '5 normandie', 'n')"

REPLACE_TOKENS = f"""
SELECT * REPLACE (if(pax IN {_SEARCH_PLACEHOLDERS}, '0', pax) AS pax,
                  if(pets IN {_SEARCH_PLACEHOLDERS}, '0', pets) AS pets)
FROM ({SEARCH_DIMENSIONS})
"""

AMENITY_FLAGS = f"""
SELECT amenities, count(*) AS searches, {_AMENITY_FLAG_EXPRS} FROM ({SEARCH_DIMENSIONS}) GROUP BY amenities
"""

LATEST_SEARCHES = f"""
SELECT client_id, {SEARCH_FEATURE_EXPRS} FROM ({latest_searches_where(IN_FEATURE_WINDOW)})
"""

ATTACH_SEARCH_FEATURES = f"""
SELECT * FROM ({LATEST_ITEM_VIEWS}) LEFT JOIN ({LATEST_SEARCHES}) USING (client_id)
"""

_LABELS = f"SELECT client_id, item_id, 1 AS booking_flag FROM ({DISTINCT_BOOKINGS})"

ATTACH_BOOKING_LABEL = f"""
SELECT * FROM ({LATEST_ITEM_VIEWS}) LEFT JOIN ({_LABELS}) USING (client_id, item_id)
"""

FILL_NULLS = pair_features_where(IN_FEATURE_WINDOW)

ASSEMBLE_FEATURES = f"""
SELECT client_id, item_id, [{FEATURE_COLUMNS}] AS features FROM ({FILL_NULLS})
"""

LABELLED_FEATURES = f"""
SELECT client_id, item_id, {FEATURE_COLUMNS}, coalesce(l.booking_flag, 0) AS booking_flag,
       count(l.booking_flag) OVER (PARTITION BY client_id) > 0 AS booker
FROM ({FILL_NULLS}) LEFT JOIN ({_LABELS}) l USING (client_id, item_id)
"""

KEEP_BOOKERS = f"""
SELECT * FROM ({FILL_NULLS})
WHERE client_id IN (SELECT client_id FROM ({LABELLED_FEATURES}) WHERE booker)
"""


def _features_as_of(as_of: str) -> str:
    in_history = f"session_date BETWEEN {as_of} - 59 AND {as_of}"
    in_outcome = f"session_date BETWEEN {as_of} + 1 AND {as_of} + 7"
    return f"""
    SELECT {as_of} AS as_of, client_id, item_id, {FEATURE_COLUMNS},
           coalesce(earlier, false)::INT AS booked_before,
           coalesce(later, false)::INT AS booked_next
    FROM ({pair_features_where(in_history)}) LEFT JOIN (
        SELECT client_id, item_id, bool_or({in_history}) AS earlier, bool_or({in_outcome}) AS later
        FROM ({DAILY_BOOKINGS}) GROUP BY ALL
    ) USING (client_id, item_id)
    """


POINT_IN_TIME_FEATURES = " UNION ALL ".join(
    _features_as_of(f"DATE '2024-01-{day:02d}'") for day in (2, 9, 16, 23)
)

SEARCH_BEFORE_VIEW = f"""
WITH views AS (
    SELECT DISTINCT client_id, item_id, hit_sec AS view_sec FROM ({ALL_ITEM_VIEWS})
    WHERE {IN_FEATURE_WINDOW} AND client_id IS NOT NULL AND hit_sec IS NOT NULL
),
searches AS (
    SELECT client_id, hit_sec AS search_sec, {SEARCH_FEATURE_EXPRS} FROM ({ALL_SEARCHES})
    WHERE {IN_FEATURE_WINDOW} AND client_id IS NOT NULL AND hit_sec IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, hit_sec ORDER BY {NEWEST_FIRST}) = 1
)
SELECT views.*, search_sec, pax, pets, wifi, pool
FROM views
ASOF LEFT JOIN searches ON views.client_id = searches.client_id AND view_sec >= search_sec
"""

FEATURE_NULL_PROFILE = f"""
WITH pairs AS (
    SELECT {ITEM_COLUMNS}, pax, pets, amenities AS wifi, amenities AS pool, booking_flag
    FROM ({latest_views_where(IN_FEATURE_WINDOW)})
    LEFT JOIN ({latest_searches_where(IN_FEATURE_WINDOW)}) USING (client_id)
    LEFT JOIN ({_LABELS}) USING (client_id, item_id)
)
SELECT column_name, total_rows, total_rows - filled AS null_rows
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM pairs)
UNPIVOT (filled FOR column_name IN ({FEATURE_COLUMNS}, booking_flag))
"""

FEATURE_CAST_FAILURES = f"""
WITH view_values AS (
    SELECT session_date, unnest([66, 68, 67, 75, 76, 77]) AS dim_index,
           unnest([{ITEM_COLUMNS}]) AS raw_value
    FROM ({ITEM_VIEW_DIMENSIONS}) WHERE product_id IS DISTINCT FROM 'Not Applicable'
),
search_values AS (
    SELECT session_date, unnest([13, 29]) AS dim_index, unnest([pax, pets]) AS raw_value
    FROM ({SEARCH_DIMENSIONS})
)
SELECT dim_index, raw_value, count(*) AS occurrences,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM (
    SELECT * FROM view_values WHERE raw_value <> 'NaN'
    UNION ALL
    SELECT * FROM search_values WHERE raw_value NOT IN {_SEARCH_PLACEHOLDERS}
)
WHERE NOT {_is_integer_sql("raw_value")}
GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH counts AS (
    SELECT feature, value, count(*) FILTER (session_date = {YESTERDAY}) AS recent,
           count(*) FILTER (session_date <> {YESTERDAY}) AS earlier
    FROM ({FILL_NULLS}) UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS}))
    GROUP BY ALL
),
shares AS (
    SELECT *, (recent + 0.5)::DOUBLE / sum(recent + 0.5) OVER (PARTITION BY feature) AS p,
              (earlier + 0.5)::DOUBLE / sum(earlier + 0.5) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature, count(value) AS bins, coalesce(sum(recent), 0)::BIGINT AS recent_rows,
       coalesce(sum(earlier), 0)::BIGINT AS earlier_rows,
       if(sum(recent) > 0 AND sum(earlier) > 0, sum((p - q) * ln(p / q)), NULL) AS psi
FROM (SELECT unnest(string_split('{FEATURE_COLUMNS}', ', ')) AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
"""

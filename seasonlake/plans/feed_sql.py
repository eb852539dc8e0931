"""The results of :mod:`seasonlake.plans.feed` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    IS_LATEST,
    LISTING_KEY_SQL,
    build_listing_ctes,
    json_integer,
    query,
    build_validation_ctes,
)

_VALIDATION_CTES = build_validation_ctes("listing_records")

RETRY_YIELD = f"""
    SELECT media_type, attempt, count(*) AS pages, coalesce(attempt <= 5, false) AS in_time
    FROM (SELECT {LISTING_KEY_SQL}, page, min(attempt) FILTER (status = 200 AND json_valid(body)) AS attempt
        FROM listing_responses GROUP BY {LISTING_KEY_SQL}, page)
    GROUP BY 1, 2"""

SHIFTED_ITEMS = query(
    build_listing_ctes("listing_responses"),
    f"""SELECT {LISTING_KEY_SQL}, mal_id, count(*) AS occurrences, min(page) AS first_page,
        max(page) AS last_page
    FROM (SELECT *, {json_integer("record", "$.mal_id")} AS mal_id FROM page_records)
    WHERE mal_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT page) > 1""",
)

LISTING_CHURN = query(
    _VALIDATION_CTES,
    "newest AS (SELECT year, season, max(load_id) AS newest_id FROM listing_records GROUP BY ALL)",
    """SELECT year, season, newest_id AS load_id, count(*) FILTER (is_listed) AS listed,
        count(*) FILTER (is_listed AND NOT was_listed) AS added,
        count(*) FILTER (NOT is_listed) AS dropped
    FROM (SELECT year, season, newest_id, mal_id, bool_or(load_id = newest_id) AS is_listed,
            bool_or(load_id < newest_id) AS was_listed
        FROM newest LEFT JOIN well_formed USING (year, season) GROUP BY ALL)
    GROUP BY ALL""",
)

RECORD_SHAPES = query(
    _VALIDATION_CTES,
    """SELECT key, CASE found WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(found)
        END AS json_type,
        count(*) AS occurrences, min(load_id) AS first_load_id, max(load_id) AS last_load_id
    FROM (SELECT load_id, unnest(json_keys(doc)) AS key, unnest(json_type(doc, '$.*')) AS found
        FROM checked WHERE reason IS DISTINCT FROM 'not_object')
    GROUP BY ALL""",
)

STALE_FIELDS = query(
    _VALIDATION_CTES,
    f"newest AS (FROM well_formed QUALIFY {IS_LATEST})",
    """SELECT a.mal_id, field, to_json(a) ->> field AS stored,
        if(field = 'approved', n.approved::VARCHAR, doc ->> field) AS latest
    FROM anime a JOIN newest n ON n.mal_id = a.mal_id,
        unnest(['url', 'approved', 'title', 'title_english', 'title_japanese', 'rating', 'season',
            'year', 'source']) fields(field)
    WHERE stored IS DISTINCT FROM latest""",
)

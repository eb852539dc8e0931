"""The final results of :mod:`seasonlake.plans.streams` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    LISTING_KEY_SQL,
    build_listing_ctes,
    query,
    build_normalization_ctes,
    build_validation_ctes,
)
from seasonlake.plans.loads_sql import item_totals

INCREMENTAL_LOAD = query(item_totals("listing_records"), "SELECT * FROM item_totals")

FETCH_HEALTH = """
    SELECT date_trunc('hour', fetched_at) AS hour_start, media_type, count(*) AS attempts,
        count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
        count(*) FILTER (status IS NULL) AS no_response,
        count(*) FILTER (status NOT IN (200, 429)) AS failed,
        count(*) FILTER (attempt > 1) AS retries
    FROM (SELECT DISTINCT * FROM listing_responses) GROUP BY ALL"""

LISTING_PROGRESS = query(
    build_listing_ctes("listing_responses"),
    f"""SELECT {LISTING_KEY_SQL}, page_count::INT AS needed_pages, count(page)::INT AS answered_pages,
        coalesce(page_count = count(page), false) AS complete
    FROM listings LEFT JOIN (FROM needed WHERE NOT skipped) USING ({LISTING_KEY_SQL})
    GROUP BY {LISTING_KEY_SQL}, page_count""",
)

TAG_COUNTS = query(
    build_validation_ctes("listing_records"),
    build_normalization_ctes("(SELECT * REPLACE (year AS load_id) FROM well_formed)"),
    """SELECT load_id AS year, l.kind, tag_id, name AS tag_name,
        count(DISTINCT anime_id) AS anime_count
    FROM links l JOIN taxonomy t ON t.kind = l.kind AND mal_id = tag_id GROUP BY ALL""",
)

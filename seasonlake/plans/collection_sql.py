"""The results of :mod:`seasonlake.plans.collection` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    LISTING_KEY_SQL,
    PAGE_URL,
    SEASON_NAMES,
    SNAPSHOT_CTES,
    TAG_ENTRY_CTES,
    to_spark_json,
    build_listing_ctes,
    json_integer,
    query,
)

_LISTING_CTES = build_listing_ctes("listing_responses")
_ITEM_ID = f"{json_integer('record', '$.mal_id')} AS mal_id"
_RECORD = f"{_ITEM_ID}, {to_spark_json('record')} AS record"

SEASON_COVERAGE = f"""
    SELECT run_id, year, season, '/seasons/' || year || '/' || season AS path,
        count(DISTINCT page) AS landed_pages, count(page) AS attempts
    FROM (SELECT DISTINCT run_id, wanted_year AS year, wanted_season AS season
        FROM listing_responses, unnest([2023, 2024, 2025]) years(wanted_year),
            unnest({SEASON_NAMES}) names(wanted_season)
        WHERE media_type = 'tv')
    LEFT JOIN (SELECT DISTINCT run_id, year, season, page, attempt FROM listing_responses
        WHERE media_type = 'tv') USING (run_id, year, season)
    GROUP BY ALL"""

EXPECTED_PAGES = query(
    _LISTING_CTES, f"SELECT {LISTING_KEY_SQL}, page, {PAGE_URL} AS url FROM needed"
)

PAGE_ANSWERS = query(
    _LISTING_CTES,
    f"""SELECT {LISTING_KEY_SQL}, page, if(attempt IS NULL, 'exhausted', 'answered') AS outcome,
        attempt, body
    FROM (SELECT DISTINCT {LISTING_KEY_SQL}, page FROM listing_responses)
    LEFT JOIN answers USING ({LISTING_KEY_SQL}, page)""",
)

PAGE_RECORDS = query(
    _LISTING_CTES, f"SELECT {LISTING_KEY_SQL}, page, pos, {_RECORD} FROM page_records"
)

TAG_LIST_ENTRIES = query(TAG_ENTRY_CTES, "SELECT * FROM tag_entries")

SNAPSHOT_RECORDS = query(
    SNAPSHOT_CTES, f"SELECT run_id, year, season, pos, {_RECORD} FROM snapshot_records"
)

COLLECT_OR_REUSE_SNAPSHOTS = query(
    _LISTING_CTES,
    SNAPSHOT_CTES,
    f"""SELECT run_id, year, season, pos, 'cached' AS origin, {_ITEM_ID} FROM snapshot_records
    UNION ALL
    SELECT run_id, year, season,
        (row_number() OVER (PARTITION BY {LISTING_KEY_SQL} ORDER BY page, pos) - 1)::INT,
        'collected', {_ITEM_ID}
    FROM page_records
    WHERE media_type = 'tv' AND year BETWEEN 2023 AND 2025
        AND run_id NOT IN (SELECT run_id FROM saved_files WHERE kind = 'snapshot')""",
)

ARCHIVE_BATCHES = """
    SELECT DISTINCT year, season, page, pos, load_id, record FROM listing_records
    QUALIFY load_id = max(load_id) OVER (PARTITION BY year, season) AND record IS NOT NULL"""

BACKFILL_ARCHIVE = query(
    _LISTING_CTES,
    "latest AS (SELECT media_type, year, season, max(run_id) AS run_id FROM usable GROUP BY ALL)",
    f"sizes AS (SELECT {LISTING_KEY_SQL}, count(*) AS records FROM page_records GROUP BY ALL)",
    f"gaps AS (SELECT {LISTING_KEY_SQL}, count(*) AS pages FROM needed WHERE skipped GROUP BY ALL)",
    f"""SELECT media_type, year, season, run_id, coalesce(records, 0) AS records,
        coalesce(pages, 0) AS skipped_pages,
        CASE WHEN run_id IS NULL THEN 'missing' WHEN pages > 0 THEN 'incomplete' ELSE 'complete'
        END AS state
    FROM (SELECT media_type, year::INT AS year, season
        FROM unnest(['tv', 'ova', 'ona', 'movie']) types(media_type),
            generate_series(2000, 2025) years(year), unnest({SEASON_NAMES}) names(season))
    LEFT JOIN latest USING (media_type, year, season)
    LEFT JOIN sizes USING ({LISTING_KEY_SQL})
    LEFT JOIN gaps USING ({LISTING_KEY_SQL})""",
)

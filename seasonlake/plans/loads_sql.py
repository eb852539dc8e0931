"""The results of :mod:`seasonlake.plans.loads` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    DEFAULT_LISTING_CTES,
    IS_LATEST,
    SEASON_NAMES,
    SNAPSHOT_CTES,
    TAG_ENTRY_CTES,
    query,
    build_normalization_ctes,
    build_validation_ctes,
)
from seasonlake.plans.recovery_sql import FETCH_LEDGER

_ACCEPTED = f"{build_validation_ctes('listing_records')}, {build_normalization_ctes('accepted')}"
_RECORD_TABLES = """['seasons', 'anime', 'anime_genres', 'anime_explicit_genres', 'anime_themes',
    'anime_demographics', 'anime_studios', 'anime_producers', 'anime_aired_schedule',
    'anime_broadcast']"""
_ALL_TABLES = f"""unnest({_RECORD_TABLES}
    || ['genres', 'explicit_genres', 'themes', 'demographics']) names(table_name)"""
_STORED_DETAILS = """
    SELECT 'anime_aired_schedule' AS table_name, anime_id FROM anime_aired_schedule
    UNION ALL SELECT 'anime_' || kind, anime_id FROM anime_companies"""
_STORED_KEYS = f"""stored(table_name, key) AS (
    SELECT 'seasons', id FROM seasons
    UNION ALL SELECT 'anime', mal_id FROM anime
    UNION ALL SELECT kind, mal_id FROM taxonomy
    UNION ALL SELECT 'anime_' || kind, anime_id FROM anime_tags
    UNION ALL {_STORED_DETAILS})"""
_APPENDED_DETAILS = """
    SELECT unnest(['anime_broadcast', 'anime_aired_schedule']), mal_id FROM accepted
    UNION ALL SELECT 'anime_' || kind, anime_id FROM credits"""
_NEW_LINKS = """
    SELECT kind, anime_id, tag_id FROM links EXCEPT SELECT kind, anime_id, tag_id FROM anime_tags"""
_NEW_SEASONS = (
    "SELECT year, season FROM listing_records EXCEPT SELECT year, season FROM seasons"
)


def item_totals(source: str, loaded: str = "accepted") -> str:
    """Build the CTEs that compute ``item_totals`` for a catalog loaded only from ``source``."""
    return f"""{build_validation_ctes(source)}, {build_normalization_ctes(loaded)},
    item_totals AS (
        SELECT mal_id, year AS listing_year, season AS listing_season, title, score,
            (SELECT count(DISTINCT (kind, tag_id)) FROM links WHERE anime_id = mal_id) AS tag_links,
            (SELECT count(*) FROM airings WHERE anime_id = mal_id) AS schedule_rows,
            (SELECT count(*) FROM credits WHERE anime_id = mal_id) AS company_rows
        FROM firsts)"""


COLLECT_AND_LOAD_CATALOG = query(
    TAG_ENTRY_CTES,
    DEFAULT_LISTING_CTES,
    item_totals("(SELECT run_id AS load_id, * FROM page_records)"),
    """known AS (SELECT DISTINCT anime_id, l.kind, tag_id FROM links l
        JOIN first_tags t ON t.kind = l.kind AND t.mal_id = l.tag_id)""",
    """SELECT mal_id, listing_year, listing_season, title, score, tag_links,
        (SELECT count(*) FROM known WHERE anime_id = mal_id) AS known_links,
        schedule_rows, company_rows
    FROM item_totals""",
)

LOAD_SNAPSHOTS_INTO_CATALOG = query(
    SNAPSHOT_CTES,
    item_totals("(SELECT run_id AS load_id, 1 AS page, * FROM snapshot_records)"),
    "SELECT * FROM item_totals",
)

IMPORT_CATALOG = query(
    _STORED_KEYS,
    f"""SELECT table_name, count(stored.table_name) AS row_count,
        count(DISTINCT key) AS distinct_keys, count(stored.table_name) - count(key) AS null_keys
    FROM {_ALL_TABLES} LEFT JOIN stored USING (table_name) GROUP BY 1""",
)

LOAD_CATALOG = query(
    TAG_ENTRY_CTES,
    _ACCEPTED,
    _STORED_KEYS,
    f"""added AS (
        SELECT 'seasons', (SELECT coalesce(max(id), 0) FROM seasons) + row_number() OVER ()
        FROM ({_NEW_SEASONS})
        UNION ALL SELECT 'anime', mal_id FROM firsts ANTI JOIN anime USING (mal_id)
        UNION ALL SELECT kind, mal_id FROM first_tags ANTI JOIN taxonomy USING (kind, mal_id)
        UNION ALL SELECT 'anime_' || kind, anime_id FROM ({_NEW_LINKS})
        UNION ALL {_APPENDED_DETAILS})""",
    f"""SELECT table_name, count(*) FILTER (was_stored) AS rows_before,
        count(was_stored) AS rows_after, count(DISTINCT key) AS distinct_keys
    FROM {_ALL_TABLES}
    LEFT JOIN (SELECT *, true AS was_stored FROM stored UNION ALL SELECT *, false FROM added)
        USING (table_name)
    GROUP BY 1""",
)

LOAD_RECORD_BY_RECORD = query(
    item_totals("listing_records", loaded="well_formed"), "SELECT * FROM item_totals"
)

LOAD_TAXONOMY = query(
    TAG_ENTRY_CTES,
    """SELECT kind, mal_id, name, url, count, false AS is_new FROM taxonomy
    UNION ALL SELECT *, true FROM first_tags ANTI JOIN taxonomy USING (kind, mal_id)""",
)

LOAD_SEASONS = f"""
    SELECT year, season, id, false AS is_new FROM seasons
    UNION ALL
    SELECT year, season, (SELECT coalesce(max(id), 0) FROM seasons)
        + row_number() OVER (ORDER BY year, list_position({SEASON_NAMES}, season)), true
    FROM ({_NEW_SEASONS})"""

LOAD_ITEMS = query(
    _ACCEPTED,
    """SELECT mal_id, year AS listing_year, season AS listing_season, title, title_english,
        approved, score, scored_by
    FROM firsts ANTI JOIN anime USING (mal_id)""",
)

LOAD_LINKS = query(_ACCEPTED, _NEW_LINKS)

APPEND_DETAILS = query(
    _ACCEPTED,
    f"""SELECT table_name, anime_id, count(*) FILTER (was_stored) AS rows_before,
        count(*) AS rows_after
    FROM (SELECT *, true AS was_stored FROM ({_STORED_DETAILS})
        UNION ALL SELECT *, false FROM ({_APPENDED_DETAILS}))
    GROUP BY ALL""",
)

LOAD_DISTINCT_DETAILS = query(
    _ACCEPTED,
    """added AS (
        SELECT 'anime_broadcast', anime_id FROM (SELECT DISTINCT * EXCLUDE load_id FROM slots)
        UNION ALL SELECT 'anime_aired_schedule', anime_id
            FROM (SELECT * EXCLUDE load_id FROM airings EXCEPT FROM anime_aired_schedule)
        UNION ALL SELECT 'anime_' || kind, anime_id
            FROM (SELECT * EXCLUDE load_id FROM credits EXCEPT FROM anime_companies))""",
    f"""SELECT table_name, anime_id, count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
    FROM (SELECT *, false AS is_new FROM ({_STORED_DETAILS}) UNION ALL SELECT *, true FROM added)
    GROUP BY ALL HAVING bool_or(is_new)""",
)

COMPACT_DETAILS = """
    SELECT 'anime_aired_schedule' AS table_name, anime_id, count(*) AS rows_before,
        count(DISTINCT (aired_from, aired_to, string_text)) AS rows_after
    FROM anime_aired_schedule GROUP BY ALL
    UNION ALL
    SELECT 'anime_' || kind, anime_id, count(*), count(DISTINCT (company_id, type, name, url))
    FROM anime_companies GROUP BY ALL"""

SCREEN_RECORDS = query(
    _ACCEPTED,
    """SELECT load_id, year, season, page, pos, reason,
        CASE WHEN reason IS NOT NULL THEN 'malformed'
            WHEN count(reason) OVER (PARTITION BY load_id, year, season) > 0 THEN 'withheld'
            ELSE 'accepted' END AS verdict
    FROM checked""",
)

SALVAGE_REJECTED_BATCHES = query(
    _ACCEPTED,
    "salvaged AS (FROM well_formed SEMI JOIN rejected USING (load_id, year, season))",
    build_normalization_ctes("salvaged", prefix="salvaged_"),
    """gained AS (
        SELECT kind, anime_id, tag_id FROM salvaged_links
        EXCEPT SELECT kind, anime_id, tag_id FROM links
        EXCEPT SELECT kind, anime_id, tag_id FROM anime_tags)""",
    """items AS (
        FROM (SELECT mal_id, title, score, 0 AS step FROM anime
            UNION ALL SELECT mal_id, title, score, 1 FROM firsts
            UNION ALL SELECT mal_id, title, score, 2 FROM salvaged_firsts)
        QUALIFY step = min(step) OVER (PARTITION BY mal_id))""",
    """SELECT mal_id, salvaged_records, step = 2 AS is_new,
        (SELECT count(*) FROM gained WHERE anime_id = mal_id) AS new_links, title, score
    FROM (SELECT mal_id, count(*) AS salvaged_records FROM salvaged GROUP BY ALL)
    JOIN items USING (mal_id)""",
)

RESUME_INTERRUPTED_LOAD = query(
    build_validation_ctes("listing_records"),
    "phases(phase, end_year) AS (VALUES ('stopped', 2024), ('resumed', 2147483647))",
    build_normalization_ctes(
        "(SELECT * REPLACE (phase AS load_id) FROM accepted JOIN phases ON year < end_year)"
    ),
    """visible(phase, table_name) AS (
        SELECT phase, 'seasons'
        FROM (SELECT DISTINCT year, season FROM listing_records) JOIN phases ON year < end_year
        UNION ALL SELECT load_id, 'anime' FROM (SELECT DISTINCT load_id, anime_id FROM airings)
        UNION ALL SELECT load_id, 'anime_' || kind FROM (SELECT DISTINCT * FROM links)
        UNION ALL SELECT load_id, 'anime_' || kind FROM credits
        UNION ALL SELECT load_id, 'anime_aired_schedule' FROM airings
        UNION ALL SELECT load_id, 'anime_broadcast' FROM slots)""",
    f"""SELECT phase, table_name, count(visible.phase) AS row_count
    FROM (FROM phases, unnest({_RECORD_TABLES}) names(table_name))
    LEFT JOIN visible USING (phase, table_name) GROUP BY 1, 2""",
)

ISOLATE_FAILED_YEAR = query(
    DEFAULT_LISTING_CTES,
    build_validation_ctes("(SELECT run_id AS load_id, * FROM page_records)"),
    build_normalization_ctes("(SELECT * REPLACE (year AS load_id) FROM accepted)"),
    """years AS (
        SELECT phase, year::INT AS year, phase = 'recovered' OR year <> 2024 AS is_stored
        FROM (VALUES ('failed'), ('recovered')) phases(phase), range(2023, 2026) r(year))""",
    """stored AS (FROM accepted JOIN years USING (year) WHERE is_stored)""",
    """link_counts AS (
        SELECT phase, anime_id AS mal_id, count(DISTINCT (kind, tag_id)) AS n_links
        FROM links JOIN years ON year = load_id WHERE is_stored GROUP BY ALL)""",
    f"""kept AS (
        SELECT phase, year, season, mal_id, count(*) OVER (PARTITION BY phase, mal_id) AS n_airings
        FROM stored
        QUALIFY row_number() OVER (PARTITION BY phase, mal_id ORDER BY
            year = 2024, year, run_id, list_position({SEASON_NAMES}, season), page, pos) = 1)""",
    f"""SELECT y.phase, y.year, s.season,
        is_stored AND EXISTS (FROM usable u WHERE u.year = y.year AND u.season = s.season)
            AS has_season,
        NOT is_stored AND EXISTS (FROM usable u WHERE u.year = y.year) AS year_logged,
        (SELECT count(*) FROM page_records p
            WHERE p.year = 2024 AND p.year = y.year AND p.season = s.season) AS saved_records,
        count(mal_id) AS items, coalesce(sum(n_links), 0)::BIGINT AS tag_links,
        coalesce(sum(n_airings), 0)::BIGINT AS schedule_rows
    FROM years y CROSS JOIN unnest({SEASON_NAMES}) s(season)
    LEFT JOIN (FROM kept LEFT JOIN link_counts USING (phase, mal_id)) k
        ON k.phase = y.phase AND k.year = y.year AND k.season = s.season
    GROUP BY y.phase, y.year, s.season, is_stored""",
)

RERUN_COLLECTION = query(
    TAG_ENTRY_CTES,
    DEFAULT_LISTING_CTES,
    build_validation_ctes("(SELECT run_id AS load_id, * FROM page_records)"),
    "starts(start_no) AS (VALUES (1), (2))",
    """runs AS (
        SELECT run_id, if(min(fetched_at) < TIMESTAMP '2025-10-01', 1, 2) AS taken_by
        FROM (SELECT run_id, fetched_at FROM taxonomy_responses
            UNION ALL SELECT run_id, fetched_at FROM listing_responses)
        GROUP BY run_id)""",
    "given AS (FROM runs JOIN starts ON taken_by <= start_no)",
    """batches AS (
        SELECT start_no, run_id, year, season, taken_by = 1 AND year = 2024 AS failed
        FROM usable JOIN given USING (run_id))""",
    """stored AS (
        SELECT * REPLACE (start_no AS load_id)
        FROM accepted JOIN batches USING (run_id, year, season) WHERE NOT failed)""",
    build_normalization_ctes("stored"),
    f"""visible(start_no, table_name) AS (
        SELECT start_no, 'seasons'
        FROM (SELECT DISTINCT start_no, year, season FROM batches WHERE NOT failed)
        UNION ALL SELECT start_no, kind
        FROM (SELECT DISTINCT start_no, kind, mal_id FROM tag_entries JOIN given USING (run_id))
        WHERE mal_id IS NOT NULL
        UNION ALL SELECT load_id, 'anime' FROM (SELECT DISTINCT load_id, anime_id FROM airings)
        UNION ALL SELECT load_id, 'anime_' || kind FROM (SELECT DISTINCT * FROM links)
        UNION ALL SELECT load_id, 'anime_' || kind FROM credits
        UNION ALL SELECT load_id, 'anime_aired_schedule' FROM airings
        UNION ALL SELECT load_id, 'anime_broadcast' FROM slots
        UNION ALL SELECT taken_by, 'fetch_ledger' FROM ({FETCH_LEDGER}) JOIN runs USING (run_id)
        WHERE media_type = 'tv' AND year BETWEEN 2023 AND 2025
        UNION ALL SELECT DISTINCT 1, 'year_ledger' FROM batches WHERE failed)""",
    f"""names AS (
        SELECT table_name FROM {_ALL_TABLES} UNION ALL VALUES ('fetch_ledger'), ('year_ledger'))""",
    """SELECT start_no, table_name, count(visible.start_no) AS row_count
    FROM (FROM starts, names) LEFT JOIN visible USING (start_no, table_name) GROUP BY 1, 2""",
)

UPSERT_LATEST_SCORES = query(
    _ACCEPTED,
    f"latest AS (FROM well_formed QUALIFY {IS_LATEST})",
    """SELECT mal_id, l.score, l.scored_by,
        CASE WHEN a.mal_id IS NULL THEN 'inserted'
            WHEN l.score IS DISTINCT FROM a.score OR l.scored_by IS DISTINCT FROM a.scored_by
            THEN 'updated' ELSE 'unchanged' END AS action
    FROM latest l LEFT JOIN anime a USING (mal_id)
    UNION ALL
    SELECT mal_id, score, scored_by, 'unchanged' FROM anime ANTI JOIN latest USING (mal_id)""",
)

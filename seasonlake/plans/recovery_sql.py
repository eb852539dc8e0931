"""The results of :mod:`seasonlake.plans.recovery` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    ARRIVAL_ORDER,
    DEFAULT_LISTING_CTES,
    LISTING_KEY_SQL,
    PAGE_URL,
    SEASON_NAMES,
    to_spark_json,
    build_listing_ctes,
    json_integer,
    json_kind,
    query,
    build_normalization_ctes,
    try_parse_json,
    build_validation_ctes,
)

_ENTRIES = f"""entries AS (
    SELECT run_id, kind, pos, entry ->> 'type' AS type, entry ->> 'path' AS path,
        entry ->> 'url' AS url, entry ->> 'year' AS year, entry ->> 'error' AS error,
        entry ->> 'message' AS message,
        {json_kind("entry", "$.data")} NOT IN ('ABSENT', 'NULL') AS has_data
    FROM (SELECT run_id, kind, (generate_subscripts(elements, 1) - 1)::INT AS pos,
            unnest(elements) AS entry
        FROM (SELECT *, json_extract({try_parse_json("content")}, '$[*]') AS elements FROM saved_files
            WHERE kind <> 'snapshot')))"""

_TARGETS = rf"""{_ENTRIES},
    located AS (
        SELECT run_id, type IS NOT DISTINCT FROM 'paginate' AS by_url,
            if(by_url, string_split(regexp_extract(url, '^(\w+://[^/?#]*)?([^?#]*)', 2), '/')[4:5],
                string_split(path, '/')[3:4]) AS pieces,
            TRY_CAST(regexp_extract(url, '[?&]page=(\d+)(&|#|$)', 1) AS INT) AS url_page,
            coalesce(regexp_full_match(pieces[1], '\d{{4}}') AND pieces[2] IN {SEASON_NAMES}, false)
                AS readable
        FROM entries WHERE kind = 'fetch_errors'),
    targets AS MATERIALIZED (
        SELECT *, if(page = 0, 'season', 'page') AS scope
        FROM (SELECT DISTINCT run_id, TRY_CAST(pieces[1] AS INT) AS year, pieces[2] AS season,
            if(by_url AND url_page > 1, url_page, 0) AS page FROM located WHERE readable)
        QUALIFY page = 0 OR min(page) OVER (PARTITION BY run_id, year, season) > 0)"""


def _build_recovered_ctes(responses_table: str) -> str:
    """Build the CTEs that extract and validate the ``recovered`` records for ``targets``."""
    return f"""{build_listing_ctes(f"(FROM {responses_table} WHERE media_type = 'tv')")},
    season_targets AS (SELECT run_id, year, season FROM targets WHERE scope = 'season'),
    recovered_pages AS (
        SELECT run_id, year, season, page, json_extract(body, '$.data[*]') AS elements
        FROM targets JOIN answers USING (run_id, year, season, page)
        WHERE scope = 'page' AND {json_kind("body", "$")} = 'OBJECT'
            AND {json_kind("body", "$.data")} IN ('ARRAY', 'ABSENT')),
    recovered AS (
        SELECT run_id, year, season, page, pos, 'season' AS scope, record
        FROM page_records JOIN season_targets USING (run_id, year, season)
        UNION ALL
        SELECT run_id, year, season, page, (generate_subscripts(elements, 1) - 1)::INT, 'page',
            coalesce(unnest(elements)::VARCHAR, 'null')
        FROM recovered_pages),
    {build_validation_ctes("(SELECT run_id AS load_id, * FROM recovered)")}"""


_RECOVERED = f"{_TARGETS}, {_build_recovered_ctes('replay_responses')}"
_ITEM_ID = f"{json_integer('record', '$.mal_id')} AS mal_id"
_RECORD = f"{_ITEM_ID}, {to_spark_json('record')} AS record"

SAVED_ERRORS = query(_ENTRIES, "SELECT * FROM entries")

FETCH_LEDGER = query(
    build_listing_ctes("listing_responses"),
    f"""SELECT {LISTING_KEY_SQL}, page, 'paginate' AS type, '' AS path, {PAGE_URL} AS url,
        'no attempt delivered the page' AS error
    FROM (SELECT {LISTING_KEY_SQL}, 1 AS page FROM listings WHERE NOT opened
        UNION ALL SELECT {LISTING_KEY_SQL}, page FROM needed JOIN listings USING ({LISTING_KEY_SQL})
            WHERE skipped AND starts_with_data)
    UNION ALL
    SELECT {LISTING_KEY_SQL}, 0, 'path', '/seasons/' || year || '/' || season, '',
        coalesce('page ' || broken || ' has no data array', 'page 1 gives no page count')
    FROM listings ANTI JOIN usable USING ({LISTING_KEY_SQL})
    LEFT JOIN (SELECT {LISTING_KEY_SQL}, min(page) AS broken FROM needed WHERE NOT (skipped OR has_data)
        GROUP BY ALL) USING ({LISTING_KEY_SQL})
    WHERE opened""",
)

LOAD_LEDGER = query(
    build_validation_ctes("listing_records"),
    f"""SELECT if(grouping(season) = 0, 'DB_HANDLER', 'YEAR') AS type, load_id, year,
        coalesce(season, 'all') AS season, count(*) AS records, count(reason) AS bad_records,
        first(reason ORDER BY {ARRIVAL_ORDER}) FILTER (reason IS NOT NULL) AS error
    FROM checked SEMI JOIN rejected USING (load_id, year, season)
    GROUP BY load_id, year, ROLLUP (season)""",
)

REPLAY_TARGETS = query(_TARGETS, "SELECT * FROM targets")

RECOVERED_RECORDS = query(
    _RECOVERED,
    f"SELECT run_id, year, season, page, pos, scope, {_RECORD} FROM recovered",
)

RECOVERED_PAGE_RECORDS = query(
    _RECOVERED,
    f"""SELECT run_id, year, season, page, pos, {_RECORD}
    FROM recovered WHERE scope = 'page'""",
)

REPLAY_RESIDUAL = query(
    _RECOVERED,
    """SELECT run_id, 'page' AS problem, year, season, page
    FROM targets ANTI JOIN recovered_pages USING (run_id, year, season, page) WHERE scope = 'page'
    UNION ALL
    SELECT run_id, 'page', year, season, page
    FROM needed JOIN usable USING (run_id, year, season)
    JOIN season_targets USING (run_id, year, season) WHERE skipped
    UNION ALL
    SELECT run_id, 'season', year, season, 0
    FROM season_targets ANTI JOIN usable USING (run_id, year, season)
    UNION ALL SELECT load_id, 'rejected', year, season, 0 FROM rejected
    UNION ALL SELECT run_id, 'unreadable', NULL, NULL, 0 FROM located WHERE NOT readable""",
)

REPLAY_INTO_CATALOG = query(
    _RECOVERED,
    build_normalization_ctes("accepted"),
    """all_links AS (
        FROM anime_tags
        UNION ALL (SELECT anime_id, kind, tag_id FROM links EXCEPT FROM anime_tags))""",
    """all_airings AS (
        SELECT anime_id FROM anime_aired_schedule UNION ALL SELECT anime_id FROM airings)""",
    """SELECT f.mal_id, a.mal_id IS NULL AS is_new, if(is_new, f.title, a.title) AS title,
        if(is_new, f.score, a.score) AS score,
        (SELECT count(*) FROM all_links WHERE anime_id = f.mal_id) AS tag_links,
        (SELECT count(*) FROM all_airings WHERE anime_id = f.mal_id) AS schedule_rows
    FROM firsts f LEFT JOIN anime a ON a.mal_id = f.mal_id""",
)

_INITIAL_ACCEPTED = query(
    DEFAULT_LISTING_CTES,
    build_validation_ctes("(SELECT run_id AS load_id, * FROM page_records)"),
    "FROM accepted",
)
_REPLAY_ACCEPTED = query(
    f"""targets AS MATERIALIZED (
        SELECT *, if(page = 0, 'season', 'page') AS scope
        FROM (SELECT DISTINCT run_id, year, season, if(page > 1, page, 0) AS page
            FROM ({FETCH_LEDGER}) WHERE media_type = 'tv' AND year BETWEEN 2023 AND 2025)
        QUALIFY page = 0 OR min(page) OVER (PARTITION BY run_id, year, season) > 0)""",
    _build_recovered_ctes("followup_responses"),
    "FROM accepted",
)

COLLECT_THEN_REPLAY = query(
    f"""loaded AS MATERIALIZED (
        SELECT * REPLACE ({{'is_replay': false, 'run': load_id}} AS load_id) FROM ({_INITIAL_ACCEPTED})
        UNION ALL BY NAME
        SELECT * REPLACE ({{'is_replay': true, 'run': load_id}} AS load_id) FROM ({_REPLAY_ACCEPTED})
    )""",
    build_normalization_ctes("loaded"),
    """stored_links AS (
        SELECT anime_id, kind, tag_id, bool_and(load_id.is_replay) AS is_gained
        FROM links GROUP BY ALL)""",
    """SELECT mal_id, f.load_id.is_replay AS is_new, year AS listing_year,
        season AS listing_season, title, score,
        (SELECT count(*) FROM stored_links WHERE anime_id = mal_id) AS tag_links,
        (SELECT count(*) FROM airings WHERE anime_id = mal_id) AS schedule_rows,
        (SELECT count(*) FROM credits WHERE anime_id = mal_id) AS company_rows,
        (SELECT count(*) FROM stored_links WHERE anime_id = mal_id AND is_gained) AS links_gained,
        (SELECT count(*) FROM airings a WHERE anime_id = mal_id AND a.load_id.is_replay)
            AS schedule_gained,
        (SELECT count(*) FROM credits c WHERE anime_id = mal_id AND c.load_id.is_replay)
            AS company_gained
    FROM firsts f""",
)

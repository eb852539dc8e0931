"""Shared DuckDB SQL fragments for the ``*_sql`` modules, which expect each table as a view."""

TAG_KINDS = (
    "(VALUES ('genres'), ('explicit_genres'), ('themes'), ('demographics')) kinds(kind)"
)
COMPANY_KINDS = "(VALUES ('studios'), ('producers')) kinds(kind)"
SEASON_NAMES = "['winter', 'spring', 'summer', 'fall']"
ARRIVAL_ORDER = f"load_id, year, list_position({SEASON_NAMES}, season), page, pos"
IS_LATEST = f"row_number() OVER (PARTITION BY mal_id ORDER BY (fetched_at, {ARRIVAL_ORDER}) DESC) = 1"
LISTING_KEY_SQL = "run_id, media_type, year, season"
PAGE_URL = """'https://api.example/v4/seasons/' || year || '/' || season
    || '?page=' || page || '&filter=' || media_type"""


def query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def try_parse_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def json_kind(document: str, path: str) -> str:
    """Build SQL for the JSON type at ``path``.

    Both integer types map to ``INTEGER``, and a missing path maps to ``ABSENT``.
    """
    type_expr = f"coalesce(json_type({document}, '{path}'), 'ABSENT')"
    return f"regexp_replace({type_expr}, 'U?BIGINT', 'INTEGER')"


def json_integer(document: str, path: str) -> str:
    value = f"TRY_CAST(json_extract_string({document}, '{path}') AS BIGINT)"
    return f"CASE WHEN {json_kind(document, path)} = 'INTEGER' THEN {value} END"


def to_spark_json(json_text: str) -> str:
    """Build SQL that escapes characters above U+FFFF in compact JSON to match Spark's output."""
    surrogate_pair = "55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)"
    escaped = f"printf('\\u%04X\\u%04X', {surrogate_pair})"
    return rf"""list_reduce(regexp_extract_all({json_text}, '[\x{{10000}}-\x{{10FFFF}}]'),
        lambda text, c: replace(text, c, {escaped}), {json_text})"""


def parse_utc_timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text},
            '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
        THEN TRY_CAST({text}[1:19] AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST({text}[20:22] AS INT) * 60 + TRY_CAST({text}[20] || {text}[24:25] AS INT), 0))
        END"""


def answers(cte_name: str, table: str, request_key: str) -> str:
    """Build a CTE that selects the first successful attempt for each request."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT {request_key}, min(attempt) AS attempt, arg_min(body, attempt) AS body
        FROM {table} WHERE attempt <= 5 AND status = 200 AND json_valid(body) GROUP BY ALL)"""


def build_listing_ctes(responses: str) -> str:
    """Build the ``answers``, ``listings``, ``needed``, ``usable`` and ``page_records`` CTEs.

    ``needed`` holds the expected pages and ``usable`` holds the valid listings.
    """
    last_page_path = "$.pagination.last_visible_page"
    return f"""{answers("answers", responses, f"{LISTING_KEY_SQL}, page")},
    listings AS MATERIALIZED (
        SELECT {LISTING_KEY_SQL}, body IS NOT NULL AS opened,
            {json_kind("body", "$.data")} = 'ARRAY' AS starts_with_data,
            CASE WHEN {json_kind("body", "$.pagination")} = 'OBJECT' THEN
                CASE {json_kind("body", last_page_path)} WHEN 'ABSENT' THEN 1
                    WHEN 'INTEGER'
                    THEN TRY_CAST(greatest({json_integer("body", last_page_path)}, 1) AS INT) END
            END AS page_count
        FROM (SELECT DISTINCT {LISTING_KEY_SQL} FROM {responses})
        LEFT JOIN (FROM answers WHERE page = 1) USING ({LISTING_KEY_SQL})),
    needed AS MATERIALIZED (
        SELECT {LISTING_KEY_SQL}, page, body, {json_kind("body", "$")} IN ('ABSENT', 'NULL') AS skipped,
            {json_kind("body", "$.data")} = 'ARRAY' AS has_data
        FROM (SELECT {LISTING_KEY_SQL}, unnest(generate_series(1, page_count))::INT AS page FROM listings)
        LEFT JOIN answers USING ({LISTING_KEY_SQL}, page)),
    usable AS (SELECT {LISTING_KEY_SQL} FROM needed GROUP BY ALL HAVING bool_and(skipped OR has_data)),
    page_records AS MATERIALIZED (
        SELECT {LISTING_KEY_SQL}, page, (generate_subscripts(elements, 1) - 1)::INT AS pos,
            coalesce(unnest(elements)::VARCHAR, 'null') AS record
        FROM (SELECT *, json_extract(body, '$.data[*]') AS elements
            FROM needed SEMI JOIN usable USING ({LISTING_KEY_SQL})))"""


def _array_has_only_types(array: str, json_types: str, subpath: str = "") -> str:
    matches = f"list_filter(json_type(doc, '$.{array}[*]{subpath}'), lambda t: t IN ({json_types}))"
    return f"len({matches}) = json_array_length(doc, '$.{array}')"


_TAG_ARRAYS = ("genres", "explicit_genres", "themes", "demographics")
_ARRAYS_ARE_VALID = " AND ".join(
    f"{json_kind('doc', f'$.{array}')} = 'ARRAY' AND {_array_has_only_types(array, repr('OBJECT'))}"
    for array in (*_TAG_ARRAYS, "studios", "producers")
)
_TAGS_ARE_VALID = " AND ".join(
    _array_has_only_types(array, "'BIGINT', 'UBIGINT'", ".mal_id")
    for array in _TAG_ARRAYS
)


def build_validation_ctes(records: str) -> str:
    """Build the ``checked`` (with rejection reason), ``well_formed`` and ``accepted`` CTEs."""
    return f"""checked AS MATERIALIZED (
        SELECT *, {json_integer("doc", "$.mal_id")} AS mal_id, CASE
            WHEN {json_kind("doc", "$")} <> 'OBJECT' THEN 'not_object'
            WHEN {json_kind("doc", "$.mal_id")} <> 'INTEGER' THEN 'bad_id'
            WHEN NOT ({_ARRAYS_ARE_VALID}) THEN 'bad_array'
            WHEN NOT ({_TAGS_ARE_VALID}) THEN 'bad_tag'
            WHEN {json_kind("doc", "$.aired")} NOT IN ('OBJECT', 'ABSENT')
                OR {json_kind("doc", "$.broadcast")} NOT IN ('OBJECT', 'ABSENT') THEN 'bad_object'
            WHEN {json_kind("doc", "$.approved")} NOT IN ('BOOLEAN', 'NULL', 'ABSENT')
                OR {json_kind("doc", "$.score")} NOT IN ('DOUBLE', 'INTEGER', 'NULL', 'ABSENT')
                OR {json_kind("doc", "$.year")} NOT IN ('INTEGER', 'NULL', 'ABSENT')
                OR {json_kind("doc", "$.scored_by")} NOT IN ('INTEGER', 'NULL', 'ABSENT')
                THEN 'bad_type'
            END AS reason
        FROM (SELECT DISTINCT *, {try_parse_json("record")} AS doc FROM {records} WHERE record NOT NULL)),
    rejected AS (SELECT DISTINCT load_id, year, season FROM checked WHERE reason IS NOT NULL),
    well_formed AS MATERIALIZED (
        SELECT *, doc ->> 'title' AS title, doc ->> 'title_english' AS title_english,
            TRY_CAST(doc ->> 'score' AS DOUBLE) AS score,
            TRY_CAST(doc ->> 'scored_by' AS BIGINT) AS scored_by,
            TRY_CAST(doc ->> 'approved' AS BOOLEAN)::INT AS approved
        FROM checked WHERE reason IS NULL),
    accepted AS (FROM well_formed ANTI JOIN rejected USING (load_id, year, season))"""


def build_normalization_ctes(records: str, prefix: str = "") -> str:
    """Build the ``firsts``, ``links``, ``credits``, ``airings`` and ``slots`` CTEs.

    ``records`` must contain only well-formed records.
    """
    unnest_expr = "unnest(json_extract(doc, '$.' || kind)::JSON[]) AS element"
    return f"""{prefix}firsts AS (
        FROM {records} QUALIFY row_number() OVER (PARTITION BY mal_id ORDER BY {ARRIVAL_ORDER}) = 1),
    {prefix}links AS (
        SELECT load_id, kind, mal_id AS anime_id, (element ->> 'mal_id')::BIGINT AS tag_id
        FROM (SELECT load_id, kind, mal_id, {unnest_expr} FROM {records}, {TAG_KINDS})),
    {prefix}credits AS (
        SELECT load_id, mal_id AS anime_id, kind,
            {json_integer("element", "$.mal_id")} AS company_id,
            element ->> 'type' AS type, element ->> 'name' AS name, element ->> 'url' AS url
        FROM (SELECT load_id, kind, mal_id, {unnest_expr} FROM {records}, {COMPANY_KINDS})),
    {prefix}airings AS (
        SELECT load_id, mal_id AS anime_id, doc ->> '$.aired.from' AS aired_from,
            doc ->> '$.aired.to' AS aired_to, doc ->> '$.aired.string' AS string_text
        FROM {records}),
    {prefix}slots AS (
        SELECT load_id, mal_id AS anime_id, doc ->> '$.broadcast.day' AS day,
            doc ->> '$.broadcast.time' AS time, doc ->> '$.broadcast.timezone' AS timezone,
            doc ->> '$.broadcast.string' AS string_text
        FROM {records})"""


def tokens(items: str) -> str:
    """Build the ``titles`` and ``tokens`` CTEs; ``tokens`` excludes stop words."""
    whitespace = r"\t-\r\x1c-\x20\x85\p{Z}"
    return f"""titles AS (
        SELECT mal_id, CASE WHEN is_english THEN title_english ELSE title END AS effective_title,
            is_english
        FROM (SELECT *, coalesce(regexp_matches(title_english, '[^{whitespace}]'), false)
            AS is_english FROM {items})),
    tokens AS (
        SELECT mal_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
        FROM (SELECT mal_id, list_filter(
                regexp_split_to_array(
                    regexp_replace(lower(effective_title), '[^a-z{whitespace}]', '', 'g'),
                    '[{whitespace}]+'),
                lambda word: len(word) > 1 AND NOT list_contains(stop_list, word)) AS words
            FROM titles, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)))"""


DEFAULT_LISTING_CTES = build_listing_ctes(
    "(FROM listing_responses WHERE media_type = 'tv' AND year BETWEEN 2023 AND 2025)"
)

TAG_ENTRY_CTES = f"""{answers("tag_answers", "taxonomy_responses", "run_id, kind")},
    tag_entries AS (
        SELECT run_id, kind, pos, {json_integer("entry", "$.mal_id")} AS mal_id,
            entry ->> 'name' AS name, entry ->> 'url' AS url,
            {json_integer("entry", "$.count")} AS count
        FROM (SELECT run_id, kind, (generate_subscripts(entries, 1) - 1)::INT AS pos,
                unnest(entries) AS entry
            FROM (SELECT *, json_extract(body, '$.data[*]') AS entries FROM tag_answers))),
    first_tags AS (
        SELECT kind, mal_id, name, url, count FROM tag_entries WHERE mal_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY kind, mal_id ORDER BY run_id, pos) = 1)"""

SNAPSHOT_CTES = rf"""snapshot_years AS (
        SELECT run_id, doc, unnest(json_keys(doc)) AS year_key
        FROM (SELECT run_id, {try_parse_json("content")} AS doc FROM saved_files
            WHERE kind = 'snapshot')),
    snapshot_records AS MATERIALIZED (
        SELECT run_id, year, season, (generate_subscripts(elements, 1) - 1)::INT AS pos,
            coalesce(unnest(elements)::VARCHAR, 'null') AS record
        FROM (SELECT run_id, TRY_CAST(year_key AS INT) AS year, season, json_extract(
                json_extract(doc, '$."' || year_key || '".' || season), '$.data[*]') AS elements
            FROM (FROM snapshot_years WHERE regexp_full_match(year_key, '\d{{4}}')),
                unnest({SEASON_NAMES}) names(season)))"""

"""The results of :mod:`seasonlake.plans.insights` in DuckDB SQL, by brute force where need be."""

from seasonlake.plans.common_sql import (
    ARRIVAL_ORDER,
    SEASON_NAMES,
    TAG_ENTRY_CTES,
    json_integer,
    query,
    parse_utc_timestamp,
    try_parse_json,
    build_validation_ctes,
)
from seasonlake.plans.reports_sql import ITEM_AIRING_TAGS, ITEM_AIRINGS, NAMED_LINKS

_KNOWN_LINKS_CTE = (
    f"known AS (SELECT DISTINCT * FROM ({NAMED_LINKS}) WHERE anime_id IS NOT NULL)"
)
_AIRING_PERIODS_CTE = f"""runs AS (
    SELECT mal_id, title, min(start) AS first_aired,
        max(greatest(start, {parse_utc_timestamp("aired_to")})) AS last_aired
    FROM (SELECT *, {parse_utc_timestamp("aired_from")} AS start FROM ({ITEM_AIRINGS}))
    WHERE start IS NOT NULL GROUP BY ALL)"""
_PARTNERSHIP_CTES = """credits AS (
        SELECT DISTINCT anime_id, company_id FROM anime_companies
        WHERE anime_id IS NOT NULL AND company_id IS NOT NULL),
    partnerships AS MATERIALIZED (
        SELECT a.company_id, b.company_id AS partner_id,
            count(*) / sum(count(*)) OVER (PARTITION BY a.company_id) AS share
        FROM credits a JOIN credits b ON a.anime_id = b.anime_id AND a.company_id <> b.company_id
        GROUP BY 1, 2)"""

BROKEN_KEYS = """
    SELECT table_name, column_name, bad_id, count(*) AS row_count
    FROM (SELECT 'anime' AS table_name, 'season_id' AS column_name, season_id AS bad_id
        FROM anime ANTI JOIN seasons ON id = season_id
        UNION ALL SELECT 'anime_tags', 'tag_id', tag_id
            FROM anime_tags l ANTI JOIN taxonomy t ON t.kind = l.kind AND mal_id = tag_id
        UNION ALL SELECT 'anime_tags', 'anime_id', anime_id
            FROM anime_tags ANTI JOIN anime ON mal_id = anime_id
        UNION ALL SELECT 'anime_aired_schedule', 'anime_id', anime_id
            FROM anime_aired_schedule ANTI JOIN anime ON mal_id = anime_id
        UNION ALL SELECT 'anime_companies', 'anime_id', anime_id
            FROM anime_companies ANTI JOIN anime ON mal_id = anime_id)
    GROUP BY ALL"""

TAG_COPY_DRIFT = query(
    f"""copied AS (
        SELECT mal_id, replace(name, '_json', '') AS kind,
            {json_integer("element", "$.mal_id")} AS tag_id
        FROM (SELECT mal_id, name, unnest(json_extract({try_parse_json("value")}, '$[*]')) AS element
            FROM anime UNPIVOT (value FOR name IN
                (genres_json, explicit_genres_json, themes_json, demographics_json)))
        WHERE tag_id IS NOT NULL)""",
    """linked AS (
        SELECT mal_id, kind, tag_id FROM anime_tags JOIN anime ON mal_id = anime_id
        WHERE tag_id IS NOT NULL)""",
    """SELECT *, 'json' AS found_in FROM (FROM copied EXCEPT FROM linked)
    UNION ALL SELECT *, 'links' FROM (FROM linked EXCEPT FROM copied)""",
)

TAXONOMY_DRIFT = query(
    TAG_ENTRY_CTES,
    """newest AS (
        FROM (FROM tag_entries QUALIFY run_id = max(run_id) OVER (PARTITION BY kind))
        WHERE mal_id IS NOT NULL
        QUALIFY pos = min(pos) OVER (PARTITION BY kind, mal_id))""",
    """SELECT kind, mal_id AS tag_id, s.name AS stored_name, n.name AS newest_name,
        s.count AS stored_count, n.count AS newest_count,
        CASE WHEN s.mal_id IS NULL THEN 'added' WHEN n.mal_id IS NULL THEN 'dropped'
            WHEN s.name IS DISTINCT FROM n.name THEN 'renamed' ELSE 'same' END AS state
    FROM (FROM taxonomy SEMI JOIN tag_entries USING (kind)) s
    FULL JOIN newest n USING (kind, mal_id)""",
)

YEAR_DISAGREEMENT = f"""
    SELECT listing_year, own_year, aired_year, count(*) AS anime_count,
        coalesce(listing_year = own_year AND own_year = aired_year, false) AS agree
    FROM (SELECT s.year AS listing_year, a.year AS own_year,
            year({parse_utc_timestamp("aired_from")})::INT AS aired_year
        FROM (SELECT *, ({try_parse_json("aired_json")}) ->> 'from' AS aired_from FROM anime) a
        LEFT JOIN seasons s ON id = season_id)
    GROUP BY 1, 2, 3"""

TAG_SHARE_BY_YEAR = query(
    f"""counts AS (
        SELECT kind, tag_id, aired_year, tag_name, count(DISTINCT mal_id) AS anime_count
        FROM ({ITEM_AIRING_TAGS}) GROUP BY ALL)""",
    f"""years AS (
        SELECT aired_year, count(DISTINCT mal_id) AS year_count
        FROM ({ITEM_AIRINGS}) GROUP BY ALL)""",
    """SELECT c.*, year_count, c.anime_count / year_count AS share,
        c.anime_count - coalesce(p.anime_count, 0) AS count_change
    FROM counts c JOIN years y ON y.aired_year = c.aired_year
    LEFT JOIN counts p
        ON (p.kind, p.tag_id, p.aired_year + 1) = (c.kind, c.tag_id, c.aired_year)""",
)

GENRE_THEME_AFFINITY = query(
    _KNOWN_LINKS_CTE,
    """pairs AS (
        SELECT g.tag_id AS genre_id, t.tag_id AS theme_id, g.tag_name AS genre_name,
            t.tag_name AS theme_name, count(DISTINCT anime_id) OVER () AS items,
            count(DISTINCT anime_id) OVER (PARTITION BY g.tag_id) AS genre_count,
            count(DISTINCT anime_id) OVER (PARTITION BY t.tag_id) AS theme_count
        FROM known g JOIN known t USING (anime_id)
        WHERE g.kind = 'genres' AND t.kind = 'themes')""",
    """SELECT genre_id, theme_id, genre_name, theme_name, count(*) AS both_count, genre_count,
        theme_count, count(*) * items / (genre_count * theme_count) AS lift
    FROM pairs GROUP BY 1, 2, 3, 4, genre_count, theme_count, items""",
)

PIONEERS = query(
    _KNOWN_LINKS_CTE,
    _AIRING_PERIODS_CTE,
    """SELECT tag_id AS theme_id,
        row_number() OVER (PARTITION BY tag_id ORDER BY first_aired, mal_id)::INT AS place,
        tag_name AS theme_name, mal_id, title, first_aired
    FROM known JOIN runs ON mal_id = anime_id WHERE kind = 'themes' QUALIFY place <= 10""",
)

ON_AIR_PER_SEASON = query(
    _AIRING_PERIODS_CTE,
    f"""SELECT year, season, count(mal_id) AS on_air,
        count(*) FILTER (first_aired >= opening) AS premieres
    FROM (SELECT *, make_date(year, list_position({SEASON_NAMES}, season) * 3 - 2, 1) AS opening
        FROM seasons)
    LEFT JOIN runs ON first_aired < opening + INTERVAL 3 MONTH AND last_aired >= opening
    GROUP BY id, year, season""",
)

STUDIO_LEADERBOARD = query(
    """credits AS (
        SELECT DISTINCT company_id AS studio_id, name, mal_id, score,
            CASE WHEN score IS NOT NULL AND scored_by > 0 THEN scored_by END AS votes
        FROM anime_companies JOIN anime ON mal_id = anime_id
        WHERE kind = 'studios' AND company_id IS NOT NULL)""",
    """names AS (
        SELECT studio_id, name AS studio_name FROM credits WHERE name IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY studio_id ORDER BY count(*) DESC, name) = 1)""",
    """SELECT studio_id, studio_name, count(*) AS anime_count, count(votes) AS rated_count,
        coalesce(sum(votes), 0)::BIGINT AS votes, sum(score * votes) / sum(votes) AS weighted_score
    FROM (SELECT DISTINCT * EXCLUDE name FROM credits) LEFT JOIN names USING (studio_id)
    GROUP BY 1, 2""",
)

BROADCAST_SLOTS = rf"""
    SELECT slot ->> 'timezone' AS timezone, slot ->> 'day' AS day,
        TRY_CAST(regexp_extract(slot ->> 'time', '^([01]\d|2[0-3]):[0-5]\d$', 1) AS INT)
            AS slot_hour,
        count(*) AS anime_count, avg(score) AS mean_score
    FROM (SELECT score, {try_parse_json("broadcast_json")} AS slot FROM anime) GROUP BY ALL"""

SCORE_HISTORY = query(
    build_validation_ctes("listing_records"),
    f"""sightings AS (
        FROM well_formed QUALIFY
            row_number() OVER (PARTITION BY mal_id, fetched_at ORDER BY ({ARRIVAL_ORDER}) DESC) = 1)""",
    """changes AS (
        SELECT mal_id, fetched_at, score,
            row_number() OVER item = 1 OR score IS DISTINCT FROM lag(score) OVER item AS opens
        FROM sightings WINDOW item AS (PARTITION BY mal_id ORDER BY fetched_at))""",
    """SELECT mal_id, version, score, min(fetched_at) AS valid_from,
        lead(min(fetched_at)) OVER (PARTITION BY mal_id ORDER BY version) AS valid_to,
        count(*) AS sightings
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY mal_id ORDER BY fetched_at)::INT AS version
        FROM changes)
    GROUP BY 1, 2, 3""",
)

COMPANY_GROUPS = query(
    _PARTNERSHIP_CTES,
    """reached(company_id, origin) AS (
        SELECT company_id, company_id FROM credits
        ANTI JOIN (FROM partnerships WHERE partner_id < company_id) USING (company_id)
        UNION SELECT partner_id, origin FROM reached JOIN partnerships USING (company_id))""",
    """SELECT company_id, min(origin) AS group_id,
        count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY 1""",
)

COMPANY_RANK = query(
    _PARTNERSHIP_CTES,
    """degrees AS (
        SELECT company_id, count(*) AS partners, count(*) OVER () AS companies
        FROM partnerships GROUP BY 1)""",
    """ranks(step, companies, company_id, influence) AS (
        SELECT 0, companies, company_id, 1 / companies FROM degrees
        UNION ALL
        SELECT step + 1, companies, partner_id,
            0.15::DOUBLE / companies + 0.85 * sum(influence * share)
        FROM ranks JOIN partnerships USING (company_id) WHERE step < 20 GROUP BY 1, 2, 3)""",
    """SELECT company_id, partners, influence FROM ranks JOIN degrees USING (company_id)
    WHERE step = 20""",
)

FREQUENT_TAG_SETS = query(
    """labels AS MATERIALIZED (
        SELECT DISTINCT anime_id, kind || ':' || tag_id AS tag,
            count(DISTINCT anime_id) OVER () AS items
        FROM anime_tags WHERE anime_id IS NOT NULL AND tag_id IS NOT NULL)""",
    """carriers(anime_id, items, tag_set, set_size, last_tag) AS (
        SELECT anime_id, items, tag, 1, tag FROM labels
        UNION ALL
        SELECT anime_id, l.items, tag_set || ',' || tag, set_size + 1, tag
        FROM carriers JOIN labels l USING (anime_id) WHERE tag > last_tag
        QUALIFY count(*) OVER (PARTITION BY tag_set, tag) >= greatest(5, l.items / 100))""",
    """SELECT tag_set, set_size, count(*) AS anime_count, count(*) / items AS support
    FROM carriers WHERE set_size >= 2 GROUP BY 1, 2, items""",
)

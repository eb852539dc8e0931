"""The results of :mod:`seasonlake.plans.projections` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    query,
    build_normalization_ctes,
    build_validation_ctes,
)

_ROWS = f"{build_validation_ctes('listing_records')}, {build_normalization_ctes('well_formed')}"

ITEM_ROWS = query(
    _ROWS,
    """SELECT load_id, year AS listing_year, season AS listing_season, page, pos, mal_id,
        doc ->> 'url' AS url, approved, title, title_english,
        doc ->> 'title_japanese' AS title_japanese, coalesce(doc ->> 'aired', '{}') AS aired_json,
        doc ->> 'rating' AS rating, doc ->> 'season' AS season,
        TRY_CAST(doc ->> 'year' AS INT) AS year,
        coalesce(doc ->> 'broadcast', '{}') AS broadcast_json, doc ->> 'studios' AS studios_json,
        doc ->> 'genres' AS genres_json, doc ->> 'explicit_genres' AS explicit_genres_json,
        doc ->> 'themes' AS themes_json, doc ->> 'demographics' AS demographics_json,
        score, scored_by, doc ->> 'source' AS source
    FROM well_formed""",
)

SLIM_RECORDS = query(
    _ROWS,
    """objects AS (
        SELECT *, list_sort(list_intersect(json_keys(doc), [
            'mal_id', 'year', 'scored_by', 'score', 'approved', 'url', 'title', 'title_english',
            'title_japanese', 'rating', 'season', 'source', 'aired', 'broadcast', 'genres',
            'explicit_genres', 'themes', 'demographics', 'studios', 'producers'])) AS kept
        FROM checked WHERE reason IS DISTINCT FROM 'not_object')""",
    """SELECT load_id, year, season, page, pos,
        coalesce(array_to_string(kept, ','), '') AS kept_keys,
        (len(json_keys(doc)) - len(kept))::INT AS dropped_keys,
        to_json(map(kept, list_transform(kept, lambda key: json_extract(doc, key))))::VARCHAR
            AS record
    FROM objects""",
)

LINK_ROWS = query(_ROWS, "SELECT * FROM links")

BROADCAST_ROWS = query(_ROWS, "SELECT * FROM slots")

SCHEDULE_ROWS = query(_ROWS, "SELECT * FROM airings")

STUDIO_ROWS = query(
    _ROWS,
    """SELECT load_id, anime_id, company_id AS studio_id, type, name, url
    FROM credits WHERE kind = 'studios'""",
)

PRODUCER_ROWS = query(
    _ROWS,
    """SELECT load_id, anime_id, company_id AS producer_id, type, name, url
    FROM credits WHERE kind = 'producers'""",
)

STAGE_ALL_ROW_SETS = query(
    _ROWS,
    """SELECT load_id, row_set, count(*) AS row_count, count(DISTINCT mal_id) AS anime_count
    FROM (SELECT load_id, unnest(['anime', 'anime_broadcast', 'anime_aired_schedule']) AS row_set,
            mal_id FROM well_formed
        UNION ALL SELECT load_id, 'anime_' || kind, anime_id FROM links
        UNION ALL SELECT load_id, 'anime_' || kind, anime_id FROM credits)
    GROUP BY ALL""",
)

"""The results of :mod:`seasonlake.plans.reports` in DuckDB SQL."""

from seasonlake.plans.common_sql import (
    build_listing_ctes,
    query,
    build_normalization_ctes,
    parse_utc_timestamp,
    try_parse_json,
    build_validation_ctes,
)

_AIRED = parse_utc_timestamp("aired_from")

SCHEDULE_IN_YEAR = f"""
    SELECT *, ({_AIRED})::DATE AS aired_date
    FROM anime_aired_schedule WHERE year(aired_date) = 2024"""

NAMED_LINKS = """
    SELECT anime_id, l.kind, tag_id, name AS tag_name
    FROM anime_tags l JOIN taxonomy t ON t.kind = l.kind AND t.mal_id = l.tag_id"""

_THEME_LINKS = f"SELECT anime_id FROM ({NAMED_LINKS}) WHERE kind = 'themes' AND tag_name = 'Isekai'"

ITEMS_WITH_THEME = f"""
    SELECT mal_id, title, title_english, score FROM anime WHERE mal_id IN ({_THEME_LINKS})"""

ITEM_AIRINGS = f"""
    SELECT mal_id, title, aired_from, aired_to, year({_AIRED})::INT AS aired_year
    FROM anime JOIN anime_aired_schedule ON anime_id = mal_id"""

ITEM_AIRING_TAGS = f"""
    SELECT mal_id, aired_year, kind, tag_id, tag_name
    FROM ({ITEM_AIRINGS}) JOIN ({NAMED_LINKS}) ON anime_id = mal_id"""

SEASON_ITEM_TAGS = f"""
    SELECT s.year, s.season, mal_id, title, kind, tag_id, tag_name
    FROM seasons s JOIN anime ON season_id = s.id JOIN ({NAMED_LINKS}) ON anime_id = mal_id"""

GENRE_THEME_PAIRS = """
    SELECT anime_id, g.tag_id AS genre_id, t.tag_id AS theme_id
    FROM anime_tags g JOIN anime_tags t USING (anime_id)
    WHERE g.kind = 'genres' AND t.kind = 'themes'"""

TOP_GENRES = f"""
    SELECT tag_id AS genre_id, tag_name AS genre_name, count(*) AS total FROM ({NAMED_LINKS})
    WHERE kind = 'genres' GROUP BY ALL ORDER BY total DESC, genre_id"""

GENRES_IN_YEAR = f"""
    SELECT tag_id AS genre_id, tag_name AS genre_name, count(*) AS total FROM ({ITEM_AIRING_TAGS})
    WHERE kind = 'genres' AND aired_year = 2024 GROUP BY ALL ORDER BY total DESC, genre_id"""

THEMES_IN_YEAR = f"""
    SELECT tag_id AS theme_id, tag_name AS theme_name, count(*) AS total FROM ({ITEM_AIRING_TAGS})
    WHERE kind = 'themes' AND aired_year = 2024 GROUP BY ALL ORDER BY total DESC, theme_id"""

ONE_THEME_IN_YEAR = f"""
    SELECT * FROM ({THEMES_IN_YEAR}) WHERE theme_name = 'Isekai' ORDER BY total DESC, theme_id"""

ENTRIES_IN_YEAR = (
    f"SELECT count(*) AS total FROM ({ITEM_AIRINGS}) WHERE aired_year = 2024"
)

THEME_BY_YEAR = f"""
    SELECT printf('%04d', aired_year) AS aired_year, count(DISTINCT mal_id) AS anime_count
    FROM ({ITEM_AIRINGS}) WHERE mal_id IN ({_THEME_LINKS}) GROUP BY 1 ORDER BY 1 NULLS FIRST"""

THEME_BY_OWN_YEAR = f"""
    SELECT year AS own_year, min(aired_year) AS first_aired_year,
        count(DISTINCT mal_id) AS anime_count
    FROM ({ITEM_AIRINGS}) JOIN anime USING (mal_id) WHERE mal_id IN ({_THEME_LINKS})
    GROUP BY 1 ORDER BY 1 NULLS FIRST"""

THEME_BY_SEASON = f"""
    SELECT year, season, count(DISTINCT mal_id) AS anime_count FROM ({SEASON_ITEM_TAGS})
    WHERE kind = 'themes' AND tag_name = 'Isekai' GROUP BY ALL ORDER BY ALL"""

GENRES_WITH_THEME = f"""
    SELECT tag_name AS genre_name, count(DISTINCT anime_id) AS anime_count FROM ({NAMED_LINKS})
    WHERE kind = 'genres' AND anime_id IN ({_THEME_LINKS})
    GROUP BY ALL ORDER BY anime_count DESC, genre_name NULLS FIRST"""

GENRES_WITH_THEME_FROM_PAGES = query(
    build_listing_ctes("listing_responses"),
    build_validation_ctes(
        "(SELECT (run_id, media_type) AS load_id, * FROM page_records)"
    ),
    build_normalization_ctes("accepted"),
    "anime_tags AS (FROM links)",
    GENRES_WITH_THEME,
)

EARLIEST_WITH_THEME = f"""
    SELECT row_number() OVER (ORDER BY aired_from NULLS FIRST, mal_id)::INT AS place, *
    FROM (SELECT mal_id, title, ({try_parse_json("aired_json")}) ->> 'from' AS aired_from
        FROM anime JOIN ({_THEME_LINKS}) ON anime_id = mal_id)
    QUALIFY place <= 10 ORDER BY place"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, {total_expr}::BIGINT AS total FROM ({report_sql})"
    for name, report_sql, total_expr in [
        ("agg_top_genres", TOP_GENRES, "coalesce(sum(total), 0)"),
        ("agg_genres_in_year", GENRES_IN_YEAR, "coalesce(sum(total), 0)"),
        ("agg_themes_in_year", THEMES_IN_YEAR, "coalesce(sum(total), 0)"),
        ("agg_one_theme_in_year", ONE_THEME_IN_YEAR, "coalesce(sum(total), 0)"),
        ("agg_items_in_year", ENTRIES_IN_YEAR, "coalesce(sum(total), 0)"),
        ("agg_theme_by_year", THEME_BY_YEAR, "coalesce(sum(anime_count), 0)"),
        ("agg_theme_by_season", THEME_BY_SEASON, "coalesce(sum(anime_count), 0)"),
        ("agg_genre_cooccurrence", GENRES_WITH_THEME, "coalesce(sum(anime_count), 0)"),
        ("topk_earliest_with_theme", EARLIEST_WITH_THEME, "NULL"),
    ]
)

"""The results of :mod:`seasonlake.plans.titles` in DuckDB SQL."""

from seasonlake.plans.common_sql import query, tokens
from seasonlake.plans.reports_sql import NAMED_LINKS

_TOKENS = tokens("anime")

EFFECTIVE_TITLES = query(_TOKENS, "SELECT * FROM titles WHERE effective_title <> ''")

TITLE_TOKENS = query(_TOKENS, "SELECT * FROM tokens")

WORD_COUNTS = query(
    _TOKENS,
    """SELECT word, count(*) AS occurrences, count(DISTINCT mal_id) AS anime_count,
        min(mal_id) AS first_mal_id
    FROM tokens GROUP BY word""",
)

TOP_WORDS = query(
    _TOKENS,
    """SELECT row_number() OVER (ORDER BY count(*) DESC, min((mal_id, pos)))::INT AS place, word,
        count(*) AS occurrences
    FROM tokens GROUP BY word QUALIFY place <= 30 ORDER BY place""",
)

TOP_WORDS_BY_THEME = query(
    _TOKENS,
    f"""SELECT tag_id AS theme_id, word, tag_name AS theme_name,
        row_number() OVER (PARTITION BY tag_id ORDER BY count(*) DESC, min((mal_id, pos)))::INT
            AS place,
        count(*) AS occurrences
    FROM tokens JOIN (SELECT DISTINCT * FROM ({NAMED_LINKS})) ON anime_id = mal_id
    WHERE kind = 'themes' GROUP BY tag_id, tag_name, word QUALIFY place <= 30""",
)

"""Title tokenization and word counts. ``stop_words`` is always a table with a ``word`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import top_rows, top_rows_per_group
from seasonlake.functions.skew import broadcast_if_small
from seasonlake.functions.words import display_title, has_english_title, tokenize_words
from seasonlake.operators import joins

# Stop word lists up to this size are inlined as literals in the plan; larger ones are anti-joined.
MAX_INLINE_STOP_WORDS = 2_000


def get_display_titles(items: DataFrame) -> DataFrame:
    """Return each item's non-empty display title and whether it is the English title."""
    return items.select(
        "mal_id",
        display_title().alias("effective_title"),
        has_english_title().alias("is_english"),
    ).filter(col("effective_title") != "")


def tokenize_titles(
    items: DataFrame, stop_words: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per title ``word``, excluding stop words; ``offset`` still counts them."""
    word = posexplode(tokenize_words(display_title())).alias("offset", "word")
    words = items.select("mal_id", *extra_cols, word)
    return words.join(broadcast_if_small(stop_words), "word", "left_anti")


def title_tokens(
    items: DataFrame, stop_words: DataFrame, inline_limit: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Build the word index: ``mal_id``, ``pos`` after stop word removal, and ``word``.

    With at most ``inline_limit`` stop words, tokens are filtered within each row without a shuffle.
    """
    stop_list = [row.word for row in stop_words.dropna().take(inline_limit + 1)]
    if len(stop_list) <= inline_limit:
        tokens = F.filter(
            tokenize_words(display_title()), lambda word: ~word.isin(stop_list)
        )
        return items.select("mal_id", posexplode(tokens).alias("pos", "word"))
    pos = row_number().over(Window.partitionBy("mal_id").orderBy("offset")) - 1
    return tokenize_titles(items, stop_words).select("mal_id", pos.alias("pos"), "word")


def count_title_words(items: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the occurrence count, item count and lowest item id for each word.

    Each title's distinct words are concatenated with its full word list. Counting the two parts
    separately gives both totals while shuffling one row per word and task, not per word and item.
    """
    is_distinct_part = col("offset") < col("distinct_words")
    return (
        items.select("mal_id", tokenize_words(display_title()).alias("words"))
        .withColumn("distinct", array_distinct("words"))
        .select(
            "mal_id",
            array_size("distinct").alias("distinct_words"),
            concat("distinct", "words").alias("both"),
        )
        .select(
            "mal_id", "distinct_words", posexplode_outer("both").alias("offset", "word")
        )
        .filter(isnotnull("word"))
        .groupBy("word")
        .agg(
            count_if(~is_distinct_part).alias("occurrences"),
            count_if(is_distinct_part).alias("anime_count"),
            F.min("mal_id").alias("first_mal_id"),
        )
        .join(stop_words, "word", "left_anti")
    )


def _count_words_by_group(words: DataFrame, *group_cols: str) -> DataFrame:
    return words.groupBy(*group_cols, "word").agg(
        count("*").alias("occurrences"),
        F.min(struct("mal_id", "offset")).alias("first_seen"),
    )


def top_words(items: DataFrame, stop_words: DataFrame, limit: int = 30) -> DataFrame:
    """Return the most frequent words, breaking ties by first occurrence (item id, then offset)."""
    word_counts = _count_words_by_group(tokenize_titles(items, stop_words))
    return top_rows(word_counts, [-col("occurrences"), "first_seen"], limit).drop(
        "first_seen"
    )


def top_words_by_theme(
    catalog: Catalog, stop_words: DataFrame, limit: int = 30
) -> DataFrame:
    """Return the most frequent words for each theme, ranked as in :func:`top_words`."""
    themes = (
        joins.known_links(catalog, "themes")
        .groupBy(col("anime_id").alias("mal_id"))
        .agg(collect_set("tag_id").alias("themes"))
    )
    words = tokenize_titles(catalog.anime.join(themes, "mal_id"), stop_words, "themes")
    word_counts = _count_words_by_group(
        words.withColumn("tag_id", explode("themes")), "tag_id"
    )
    return (
        top_rows_per_group(
            word_counts, ["tag_id"], [desc("occurrences"), "first_seen"], limit
        )
        .join(joins.tags(catalog, "themes"), "tag_id")
        .select(
            col("tag_id").alias("theme_id"),
            "word",
            col("tag_name").alias("theme_name"),
            "place",
            "occurrences",
        )
    )

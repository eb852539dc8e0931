import string
import sys
from collections import Counter

import pytest

from seasonlake.operators import titles
from tests.compare import collect_multiset

WHITE_SPACE = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
STOP_WORDS = ["the", "the", "don't", "no"]
TITLES = [
    ("Ex:Tra the Don't a UPSIDE-down extra", "unused"),
    ("".join(WHITE_SPACE), "Sora no Sora"),
    ("​", "hidden by a zero-width title"),
    (None, "".join(f"ab{space}" for space in WHITE_SPACE) + "cd​ef"),
    ("", "Café STRAßE İstanbul Kelvin ＦＵＬＬ 2nd 🌸x"),
    (None, " "),
    ("", ""),
    (None, None),
    ("long " * 5000 + "end", None),
]


@pytest.fixture(scope="module")
def items(build):
    rows = [
        {"mal_id": n, "title_english": e, "title": t} for n, (e, t) in enumerate(TITLES)
    ]
    return build.catalog(anime=rows).anime


def reference_title_words(mal_id):
    english, default = TITLES[mal_id]
    text = (default or "") if not english or english.isspace() else english
    normalized = "".join(
        c for c in text.lower() if c in string.ascii_lowercase or c.isspace()
    )
    return [word for word in normalized.split() if word[1:] and word not in STOP_WORDS]


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_tokens_match_python_reference_for_short_and_long_stop_lists(
    build, items, inline_limit
):
    tokens_df = titles.title_tokens(items, build.stop_words(*STOP_WORDS), inline_limit)
    assert collect_multiset(tokens_df) == Counter(
        (n, pos, word)
        for n in range(len(TITLES))
        for pos, word in enumerate(reference_title_words(n))
    )


def test_empty_stop_list_keeps_every_word(build, items):
    assert (
        titles.title_tokens(items, build.stop_words()).filter("word = 'the'").count()
        == 1
    )


def test_word_counts_distinguish_occurrences_from_distinct_items(build, items):
    counts_df = titles.count_title_words(items, build.stop_words(*STOP_WORDS))
    word_stats = {word: tuple(stats) for word, *stats in counts_df.collect()}
    assert (word_stats["extra"], word_stats["sora"], word_stats["long"]) == (
        (2, 1, 0),
        (2, 1, 1),
        (5000, 1, 8),
    )
    assert "the" not in word_stats


def test_display_titles_fall_back_on_blank_english_and_drop_empty_titles(items):
    is_english_by_id = dict(
        titles.get_display_titles(items).select("mal_id", "is_english").collect()
    )
    assert is_english_by_id == {
        0: True,
        1: False,
        2: True,
        3: False,
        4: False,
        5: False,
        8: True,
    }

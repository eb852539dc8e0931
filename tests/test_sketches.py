import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest

from seasonlake.operators import sketches
from tests.builders import batch, record


def test_approx_distinct_counts_roll_up_across_seasons_and_years(build):
    records_df = build.records(
        batch([record(n) for n in range(20_000)], season="winter"),
        batch(
            [record(n) for n in range(15_000, 25_000)] + ["null", None], season="fall"
        ),
        batch([record(1), record(1), record(2**40), record(-1, aired=None)], year=2023),
        batch([record(None)], year=2022),
    )
    actual = {
        tuple(key): count
        for *key, count in sketches.approx_count_listed_items(records_df).collect()
    }
    expected = {
        ("season", 2024, "winter"): 20_000,
        ("season", 2024, "fall"): 10_000,
        ("season", 2023, "fall"): 2,
        ("year", 2024, "all"): 25_000,
        ("year", 2023, "all"): 2,
        ("all", 0, "all"): 25_001,
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_empty_input_returns_grand_total_row(build):
    assert sketches.approx_count_listed_items(build.records()).collect() == [
        ("all", 0, "all", 0)
    ]


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(build):
    rng = random.Random(4)
    scores = [rng.randint(100, 1000) / 100 for _ in range(9_000)]
    links = [(n, "genres", 1) for n in range(9_002)] + [(0, "genres", 1)] * 5_000
    catalog = build.catalog(
        anime=[
            {"mal_id": n, "score": score} for n, score in enumerate([*scores, None])
        ],
        anime_tags=[*links, (9_000, "themes", 1), (0, "genres", 2)],
        taxonomy=[(1, "genres"), (1, "themes")],
    )
    (row,) = sketches.approx_score_quantiles(catalog).collect()
    assert row.scored_count == 9_000
    scores.sort()
    for quantile, estimate in [
        (0.25, row.p25),
        (0.5, row.p50),
        (0.75, row.p75),
        (0.9, row.p90),
    ]:
        assert estimate in scores
        min_rank = bisect_left(scores, estimate)
        max_rank = bisect_right(scores, estimate)
        assert min_rank - 20 <= quantile * 9_000 <= max_rank + 20


def test_frequent_word_counts_stay_within_error_bounds_on_sketch_overflow(build):
    rare_words = ["".join(letters) for letters in product(ascii_lowercase, repeat=4)][
        :50_000
    ]
    words = rare_words + ["giant"] * 9_461 + ["barely"] * 300 + ["under"] * 239
    random.Random(6).shuffle(words)
    titles = [
        " the ".join(words[start : start + 20]) for start in range(0, len(words), 20)
    ]
    rows = batch(
        [record(1, title=title) for title in titles]
        + [record(None, title="under " * 99)]
    )
    frequent_words_df = sketches.approx_frequent_title_words(
        build.records(rows, rows), build.stop_words("the")
    )
    expected = dict(Counter(words).most_common(2))
    assert dict(frequent_words_df.collect()) == pytest.approx(
        expected, abs=0.001 * len(words)
    )

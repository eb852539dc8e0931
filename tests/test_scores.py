import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest

from seasonlake.jobs.maintenance import upsert_scores
from seasonlake.operators.scores import classify_score_changes, build_score_history
from tests.builders import NOON, batch, record
from tests.compare import collect_multiset


def at(minute):
    return NOON + timedelta(minutes=minute)


def reference_score_versions(mal_id, scores_by_minute):
    runs = [
        list(run) for _, run in groupby(sorted(scores_by_minute), scores_by_minute.get)
    ]
    end_times = [at(run[0]) for run in runs[1:]] + [None]
    for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
        yield mal_id, version, scores_by_minute[run[0]], at(run[0]), end_time, len(run)


@pytest.mark.parametrize("minutes", [1, 7, 60, 100_000])
def test_score_history_is_independent_of_time_bucket_size(build, minutes):
    rng = random.Random(5)
    observations = [
        (
            rng.choice([1, 1, 1, 2, 3, n]),
            rng.randrange(300),
            rng.choice([7, 7.0, 8, None]),
        )
        for n in range(400)
    ]
    scores_by_id = {}
    for mal_id, minute, score in observations:
        scores_by_id.setdefault(mal_id, {})[minute] = score
    records_df = build.records(
        *[
            batch([record(mal_id, score=score)], load_id, fetched_at=at(minute))
            for load_id, (mal_id, minute, score) in enumerate(observations)
        ]
    )
    assert collect_multiset(
        build_score_history(records_df, timedelta(minutes=minutes))
    ) == Counter(
        version
        for item in scores_by_id.items()
        for version in reference_score_versions(*item)
    )


def test_late_arriving_data_does_not_overwrite_newer_scores(build, tmp_path):
    catalog = build.catalog(anime=[{"mal_id": n, "score": 5.0} for n in (1, 2, 3, 4)])
    newer_batch = batch(
        [record(1, score=8), record(2), record(3, score=5), record(9)], fetched_at=at(9)
    )
    late_batch = batch([record(1, score=2)], load_id=2, fetched_at=at(0))
    for rows in (newer_batch, late_batch, newer_batch):
        scores_df = upsert_scores(build.records(rows), catalog, tmp_path)
        assert collect_multiset(
            classify_score_changes(scores_df, catalog.anime),
            "mal_id",
            "score",
            "action",
        ) == Counter(
            [
                (1, 8.0, "updated"),
                (2, None, "updated"),
                (3, 5.0, "unchanged"),
                (4, 5.0, "unchanged"),
                (9, None, "inserted"),
            ]
        )

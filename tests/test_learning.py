import math
import random
from itertools import product
from string import ascii_lowercase

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from seasonlake.catalog import Catalog
from seasonlake.learning.clusters import cluster_items
from seasonlake.learning.predictions import predict_scores, predict_theme
from seasonlake.learning.topics import compute_title_topic_trends
from seasonlake.sources.tables import DataFolder
from tests.compare import collect_multiset


@pytest.fixture(scope="module")
def data(spark, test_data):
    return DataFolder(spark, test_data / "sf0.01")


def with_dataset(catalog, name, df):
    return Catalog(
        lambda requested_name: (
            df if requested_name == name else catalog.dataset(requested_name)
        )
    )


def to_pandas_by_id(df):
    return df.toPandas().set_index("mal_id").sort_index()


def test_score_model_beats_mean_baseline_on_held_out_items(data):
    predictions = to_pandas_by_id(predict_scores(data.catalog))
    test = predictions[predictions.split == "test"]
    train_mean = predictions[predictions.split == "train"].score.mean()
    model_mse, baseline_mse = (
        ((test.score - y_pred) ** 2).mean()
        for y_pred in (test.predicted_score, train_mean)
    )
    assert (model_mse / baseline_mse) ** 0.5 < 0.75
    assert predictions.predicted_score.between(1, 10).all()
    assert len(predictions) == data.catalog.anime.count()

    perturbed_score = when(col("mal_id") % 5 == 0, 1.0).otherwise(col("score"))
    perturbed_catalog = with_dataset(
        data.catalog, "anime", data.catalog.anime.withColumn("score", perturbed_score)
    )
    new_predictions = to_pandas_by_id(predict_scores(perturbed_catalog))
    assert list(new_predictions.predicted_score) == pytest.approx(
        list(predictions.predicted_score)
    )


def test_theme_model_has_high_auc_on_held_out_items(data):
    predictions = to_pandas_by_id(
        predict_theme(data.catalog, data.stop_words, "Isekai")
    )
    test = predictions[predictions.split == "test"]
    positives = test.has_theme.sum()
    negatives = (~test.has_theme).sum()
    u_statistic = (
        test.probability.rank()[test.has_theme].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.8
    assert predictions.probability.between(0, 1).all()

    links = data.catalog.links.where("kind != 'themes' OR anime_id % 5 != 0")
    perturbed_catalog = with_dataset(data.catalog, "anime_tags", links.union(links))
    new_predictions = to_pandas_by_id(
        predict_theme(perturbed_catalog, data.stop_words, "Isekai")
    )
    assert list(new_predictions.probability) == pytest.approx(
        list(predictions.probability)
    )


@pytest.fixture(scope="module")
def planted(build):
    """Build a synthetic catalog where score depends on genre and studio, and theme on a title word."""
    rng = random.Random(9)
    anime = [{"mal_id": -1, "title": None}, {"mal_id": -2, "title": "Unheard Words"}]
    links = [
        (None, "genres", 1),
        (-2, "genres", None),
        (-2, "genres", 77),
        (-9, "themes", 1),
    ]
    credits = [(None, "studios", 1), (-2, "studios", None), (-2, "producers", 77)]
    for mal_id in range(1_000):
        genre = rng.randrange(3)
        studio = rng.randrange(4)
        has_theme = rng.random() < 0.2
        title = (
            f"{'Portal' if has_theme else 'Garden'} {rng.choice(['Days', 'Nights'])}"
        )
        anime.append(
            {"mal_id": mal_id, "title": title, "score": 4.0 + genre + studio / 2}
        )
        links += [(mal_id, "genres", genre)] * 2 + [(mal_id, "themes", 1)] * has_theme
        credits += [(mal_id, "studios", studio)] * rng.randint(1, 3)
    return build.catalog(
        anime=anime,
        anime_tags=links,
        anime_companies=credits,
        taxonomy=[(1, "themes", "Isekai")],
    )


def test_recovers_synthetic_genre_and_studio_effects(planted):
    predictions = to_pandas_by_id(predict_scores(planted))
    test = predictions[predictions.split == "test"]
    assert (test.score - test.predicted_score).abs().max() < 0.15
    assert list(predictions.split[[-1, -2]]) == ["unscored", "unscored"]
    assert predictions.predicted_score[[-1, -2]].between(5.5, 6).all()


def test_predicts_theme_from_synthetic_title_word(build, planted):
    predictions = to_pandas_by_id(predict_theme(planted, build.stop_words(), "Isekai"))
    assert len(predictions) == 1_002
    assert ((predictions.probability > 0.5) == predictions.has_theme).all()


def test_assigns_one_cluster_per_synthetic_tag_set(planted):
    assignments = to_pandas_by_id(cluster_items(planted))
    assert (len(assignments), assignments.cluster_id.nunique()) == (1_001, 7)


@pytest.mark.parametrize(
    "scores", [{5: 9.0}, {1: 7.0, 2: None}, {1: 2.0, 2: 8.0, 3: math.nan}]
)
def test_models_predict_without_features_or_training_data(build, scores):
    catalog = build.catalog(
        anime=[{"mal_id": n, "score": score} for n, score in scores.items()]
    )
    assert to_pandas_by_id(predict_scores(catalog)).predicted_score.between(
        1, 10
    ).sum() == len(scores)
    themes = to_pandas_by_id(predict_theme(catalog, build.stop_words(), "Isekai"))
    assert themes.probability.between(0, 1).sum() == len(scores)


def test_clusters_explain_tag_variance_and_group_identical_tag_sets(data):
    assignments = to_pandas_by_id(cluster_items(data.catalog))
    links = data.catalog.links.dropna().distinct().toPandas()
    vectors = pd.crosstab(links.anime_id, links.kind + links.tag_id.astype(str)).loc[
        assignments.index
    ]
    centroids = vectors.groupby(assignments.cluster_id).transform("mean")
    within_ss, total_ss = (
        ((vectors - mean) ** 2).values.sum() for mean in (centroids, vectors.mean())
    )
    assert within_ss / total_ss < 0.8
    assert set(assignments.cluster_id) <= set(range(8))
    assert list(assignments.tag_count) == list(vectors.sum(axis=1))
    assert (
        assignments.groupby(vectors.apply(tuple, axis=1)).cluster_id.nunique().max()
        == 1
    )


def test_handles_fewer_tag_sets_than_clusters(build):
    catalog = build.catalog(
        anime=[(1,), (2,), (3,)], anime_tags=[(n, "genres", 1) for n in (1, 2)]
    )
    assert sorted(cluster_items(catalog).collect()) == [(1, 1, 0), (2, 1, 0)]


def test_recovers_synthetic_topics_and_yearly_share_changes(build):
    space = {"orbit", "comet", "pilot", "fleet"}
    magic = {"mage", "potion", "guild", "dragon"}
    title_specs = [(2020, space)] * 150 + [(2020, magic)] * 50 + [(2021, magic)] * 100
    rng = random.Random(7)
    titles = [" of ".join(rng.sample(sorted(words), 2)) for _, words in title_specs]
    catalog = build.catalog(
        anime=[
            {"mal_id": n, "title": title} for n, title in enumerate([*titles, None])
        ],
        anime_aired_schedule=[
            (n, f"{year}-04-01") for n, (year, _) in enumerate(title_specs)
        ]
        * 2,
    )
    actual = {
        (frozenset(row.top_words.split()), row.aired_year): (
            row.share,
            row.share_change,
        )
        for row in compute_title_topic_trends(
            catalog, build.stop_words("of"), topics=2
        ).collect()
    }
    assert actual == {
        (frozenset(space), 2020): (0.75, None),
        (frozenset(space), 2021): (0.0, -0.75),
        (frozenset(magic), 2020): (0.25, None),
        (frozenset(magic), 2021): (1.0, 0.75),
    }


def test_score_model_learns_rare_tag_effects_at_high_cardinality(build):
    rng = random.Random(11)
    effects = {tag: rng.uniform(-2, 2) for tag in range(1_200, 2_500)}
    anime, links = [], []
    for mal_id in range(15_000):
        rare_tag = rng.randrange(1_200, 2_500)
        anime.append({"mal_id": mal_id, "score": 6 + effects[rare_tag]})
        links += [
            (mal_id, "themes", tag) for tag in [rare_tag, *rng.sample(range(1_200), 4)]
        ]
    predictions = to_pandas_by_id(
        predict_scores(build.catalog(anime=anime, anime_tags=links))
    )
    test = predictions[predictions.split == "test"]
    assert (
        (test.score - test.predicted_score) ** 2
    ).mean() ** 0.5 <= 0.85 * test.score.std()


def test_assigns_topic_to_every_title_with_large_vocabulary(build):
    stems = ["".join(letters) for letters in product(ascii_lowercase[:13], repeat=4)][
        :26_000
    ]
    titles = [f"{stem}x {stem}y" for stem in stems] * 2
    catalog = build.catalog(
        anime=[{"mal_id": n, "title": title} for n, title in enumerate(titles)],
        anime_aired_schedule=[(n, "2020-04-01") for n in range(len(titles))],
    )
    trends_df = compute_title_topic_trends(catalog, build.stop_words(), topics=2)
    assert collect_multiset(trends_df.groupBy("year_count").sum("anime_count")) == {
        (52_000, 52_000): 1
    }

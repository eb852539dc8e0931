"""Supervised models. Vocabulary and weights are fitted on training items only."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    stddev_pop,
    when,
    zeroifnull,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import union_all
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.learning.features import (
    fit_vocabulary,
    is_held_out,
    tag_tokens,
    with_tokens,
)
from seasonlake.model import COMPANY_KINDS
from seasonlake.operators import joins
from seasonlake.operators.titles import tokenize_titles
from seasonlake.storage.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 10.0
_SCORE_ATTRIBUTES = ("source", "rating", "approved")


def _is_training() -> Column:
    return col("split") == "train"


def _is_valid_training_row() -> Column:
    """Match training rows with a finite score; a single NaN or infinity would corrupt the fit."""
    return _is_training() & (F.abs("score") < float("inf"))


def _estimate_from_tags(items: DataFrame, prior_count: float) -> DataFrame:
    """Fit a ridge regression on ``tokens`` and replace them with the predicted ``estimate``."""
    train_df = items.filter(_is_valid_training_row())
    count, mean, stddev = train_df.agg(
        F.count("*"), avg("score"), stddev_pop("score")
    ).first()
    if not stddev:
        fallback_score = (LOWEST_SCORE + HIGHEST_SCORE) / 2 if mean is None else mean
        return items.withColumn("estimate", lit(fallback_score)).drop("tokens")
    vectorizer = fit_vocabulary(train_df)
    model = LinearRegression(
        labelCol="score",
        predictionCol="estimate",
        solver="l-bfgs",
        standardization=False,
        regParam=prior_count / count,
    ).fit(vectorizer.transform(train_df))
    return materialize(
        model.transform(vectorizer.transform(items)).drop("tokens", "features")
    )


def _compute_company_effects(
    credits: DataFrame, estimates: DataFrame, prior_count: float
) -> DataFrame:
    """Compute each credited item's ``effect``: its mean studio effect plus mean producer effect.

    A company's effect is the mean residual of its training items, smoothed by ``prior_count``.
    """
    company_key = ["kind", "company_id"]
    credits = (
        credits.select(col("anime_id").alias("mal_id"), *company_key)
        .dropna()
        .distinct()
    )
    residual = col("score") - col("estimate")
    effects = materialize(
        credits.join(estimates.filter(_is_valid_training_row()), "mal_id")
        .groupBy(company_key)
        .agg((F.sum(residual) / (F.count("*") + prior_count)).alias("effect"))
    )
    mean_effects = [
        avg(when(col("kind") == kind, col("effect"))) for kind in COMPANY_KINDS
    ]
    return (
        SkewAwareLookup(effects, company_key)
        .join(credits, spread_by=["mal_id"])
        .groupBy("mal_id")
        .agg(sum(map(zeroifnull, mean_effects)).alias("effect"))
    )


def predict_scores(catalog: Catalog, prior_count: float = 5.0) -> DataFrame:
    """Predict each item's score from its tags and attributes, adjusted for company effects.

    Each feature and company is regularized as if it had ``prior_count`` extra average items, so a
    studio with two titles has little influence. ``split`` is ``train``, ``test`` or ``unscored``.
    """
    attribute_tokens = [concat_ws(":", lit(name), name) for name in _SCORE_ATTRIBUTES]
    split = (
        when(isnull("score"), "unscored").when(is_held_out(), "test").otherwise("train")
    )
    items = with_tokens(catalog.anime, tag_tokens(catalog.links)).select(
        "mal_id",
        split.alias("split"),
        "score",
        concat("tokens", array(*attribute_tokens)).alias("tokens"),
    )
    estimates = _estimate_from_tags(materialize(items), prior_count)
    effects = _compute_company_effects(catalog.companies, estimates, prior_count)
    prediction = col("estimate") + zeroifnull("effect")
    clipped_prediction = least(
        greatest(prediction, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE)
    )
    return estimates.join(effects, "mal_id", "left").select(
        "mal_id", "split", "score", clipped_prediction.alias("predicted_score")
    )


def _compute_token_log_odds(train_df: DataFrame, prior_count: float) -> DataFrame:
    """Compute each token's contribution to the log odds of the theme.

    Counts are smoothed with ``prior_count`` average items, so rare tokens have little influence.
    """
    token_occurrences = train_df.select(explode("tokens").alias("token"), "has_theme")
    positive_count = count_if("has_theme")
    negative_count = count_if(~col("has_theme"))
    base_rate = token_occurrences.agg(
        (positive_count + 1) / (F.count("*") + 2)
    ).first()[0]
    odds = (positive_count / base_rate + prior_count) / (
        negative_count / (1 - base_rate) + prior_count
    )
    return materialize(
        token_occurrences.groupBy("token").agg(ln(odds).alias("evidence"))
    )


def predict_theme(
    catalog: Catalog, stop_words: DataFrame, theme: str, prior_count: float = 20.0
) -> DataFrame:
    """Predict each item's ``probability`` of a theme using naive Bayes on title words and genres.

    The model is a table with one row per token, so the vocabulary size is unbounded. Items that
    lack the tag but have a high probability should be reviewed first.
    """
    words = tokenize_titles(catalog.anime, stop_words).select(
        "mal_id", col("word").alias("token")
    )
    genres = tag_tokens(catalog.links.filter(col("kind") == "genres"))
    tagged_items = joins.get_tagged_item_ids(
        catalog, "themes", theme
    ).withColumnRenamed("anime_id", "mal_id")
    items = materialize(
        with_tokens(catalog.anime.select("mal_id"), union_all([words, genres]))
        .join(tagged_items, "mal_id", "left")
        .select(
            "mal_id",
            when(is_held_out(), "test").otherwise("train").alias("split"),
            isnotnull("links").alias("has_theme"),
            "tokens",
        )
    )
    train_df = items.filter(_is_training())
    positive_count, train_count = train_df.agg(
        count_if("has_theme"), F.count("*")
    ).first()
    prior_log_odds = math.log(
        (positive_count + 0.5) / (train_count - positive_count + 0.5)
    )
    tokens = items.withColumn("token", explode_outer("tokens")).drop("tokens")
    log_odds = prior_log_odds + zeroifnull(F.sum("evidence"))
    return (
        SkewAwareLookup(_compute_token_log_odds(train_df, prior_count), ["token"])
        .join(tokens, "left", spread_by=["mal_id"])
        .groupBy("mal_id", "split", "has_theme")
        .agg((1 / (1 + exp(-log_odds))).alias("probability"))
    )

"""Bag-of-tokens item features and the train/test split shared by all models."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    sort_array,
)

HOLDOUT_MODULUS = 5
SEED = 17
# The largest vocabulary size MLlib accepts, so no token is dropped.
_MAX_VOCAB_SIZE = 2**31 - 1


def is_held_out() -> Column:
    """Return whether an item is in the holdout set. Only the id is used, so the split is stable."""
    return col("mal_id") % HOLDOUT_MODULUS == 0


def with_tokens(items: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``tokens``: each item's distinct ``token`` values as a sorted, possibly empty array."""
    tokens_by_item = tokens.groupBy("mal_id").agg(
        sort_array(collect_set("token")).alias("tokens")
    )
    return items.join(tokens_by_item, "mal_id", "left").withColumn(
        "tokens", coalesce("tokens", array())
    )


def tag_tokens(links: DataFrame) -> DataFrame:
    """Convert tag links to tokens like ``genres:301``, which cannot collide with title words."""
    return links.filter(isnotnull("tag_id")).select(
        col("anime_id").alias("mal_id"), concat_ws(":", "kind", "tag_id").alias("token")
    )


def fit_vocabulary(train_df: DataFrame, column: str = "tokens") -> CountVectorizerModel:
    """Fit a vectorizer that adds ``features``, a sparse binary vector of each row's known tokens.

    The vocabulary includes every token in ``train_df``, so use it for tags, whose cardinality is
    bounded by a taxonomy, rather than for free-text words.
    """
    return CountVectorizer(
        inputCol=column, outputCol="features", binary=True, vocabSize=_MAX_VOCAB_SIZE
    ).fit(train_df)

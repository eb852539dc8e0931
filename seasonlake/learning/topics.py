"""Topic modeling on titles, with topic trends by aired year.

Titles have two or three words, too few for a document-level model like LDA. Instead, the *words*
are clustered, each represented by the neighbours it co-occurs with far more often than expected by
chance. Titles are read only to count co-occurrences and assign topics, so the cost of fitting
depends only on the vocabulary size.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    ln,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import create_empty_df, last_by, top_rows_per_group
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.learning.features import SEED
from seasonlake.model import DOUBLE, INT, TEXT, schema
from seasonlake.operators import joins
from seasonlake.operators.titles import tokenize_titles
from seasonlake.storage.scratch import ScratchFolder

# Neighbours are hashed into this many features, so model size does not grow with the vocabulary.
_NUM_PROFILE_FEATURES = 1 << 15
_COOCCURRENCE_WINDOW = 3
# Two words are associated if their co-occurrence count, lift and log-likelihood ratio all reach
# these thresholds. The log-likelihood ratio threshold corresponds to p = 0.01.
_MIN_COOCCURRENCES = 2
_MIN_LIFT = 1.5
_MIN_SIGNIFICANCE = 6.6

_WORD_TOPICS_SCHEMA = schema(
    word=TEXT, topic_id=INT, strength=DOUBLE, specificity=DOUBLE
)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column by parsing its JSON form, as MLlib has no function for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), schema(vector=VectorUDT()))["vector"]


def _compute_word_associations(words: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return associated word pairs with their ``excess`` (observed minus expected) count."""
    title_window = Window.partitionBy("mal_id").orderBy("offset")
    context_window = title_window.rowsBetween(
        -_COOCCURRENCE_WINDOW, _COOCCURRENCE_WINDOW
    )
    pairs = scratch.materialize(
        words.withColumn("nearby", collect_set("word").over(context_window))
        .select("word", explode(array_remove("nearby", col("word"))).alias("neighbour"))
        .groupBy("word", "neighbour")
        .agg(count("*").cast("double").alias("meetings"))
    )
    observed = col("meetings")
    expected = col("by_chance")
    word_totals = scratch.materialize(
        pairs.groupBy("word").agg(F.sum(observed).alias("of_word"))
    )
    total_cooccurrences, vocab_size = word_totals.agg(
        zeroifnull(F.sum("of_word")), count("*")
    ).first()
    log_likelihood_ratio = 2 * (
        observed * ln(observed / expected) - (observed - expected)
    )
    frequent_pairs = SkewAwareLookup(word_totals, ["word"], vocab_size).join(
        pairs.filter(observed >= _MIN_COOCCURRENCES), spread_by=["neighbour"]
    )
    return (
        SkewAwareLookup(
            word_totals.toDF("neighbour", "of_neighbour"), ["neighbour"], vocab_size
        )
        .join(frequent_pairs, spread_by=["word"])
        .withColumn(
            "by_chance", col("of_word") * col("of_neighbour") / total_cooccurrences
        )
        .filter(
            (observed >= _MIN_LIFT * expected)
            & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
        )
        .select("word", "of_word", "neighbour", (observed - expected).alias("excess"))
    )


def _assign_word_topics(
    words: DataFrame, topics: int, scratch: ScratchFolder
) -> DataFrame:
    """Cluster the words that have associations into topics.

    ``strength`` is a word's total excess co-occurrence count, and ``specificity`` is that count as
    a fraction of all its co-occurrences.
    """
    associations = scratch.materialize(_compute_word_associations(words, scratch))
    if associations.isEmpty():
        return create_empty_df(words.sparkSession, _WORD_TOPICS_SCHEMA)
    word_stats = associations.groupBy("word").agg(
        F.sum("excess").alias("strength"),
        F.sum(col("excess") / col("of_word")).alias("specificity"),
        F.max("excess").alias("own_weight"),
    )

    # Add self-loops, or two words that co-occur only with each other would share no features.
    edges = associations.select("word", "neighbour", "excess").union(
        word_stats.select("word", "word", "own_weight")
    )
    entries = col("entries")
    word_vectors = scratch.materialize(
        edges.groupBy(
            "word", pmod(F.hash("neighbour"), _NUM_PROFILE_FEATURES).alias("index")
        )
        .agg(F.sum("excess").alias("excess"))
        .groupBy("word")
        .agg(sort_array(collect_list(struct("index", "excess"))).alias("entries"))
        .join(word_stats, "word")
        .withColumn(
            "features",
            _sparse_vector(_NUM_PROFILE_FEATURES, entries["index"], entries["excess"]),
        )
    )
    model = KMeans(
        k=topics,
        distanceMeasure="cosine",
        weightCol="strength",
        predictionCol="topic_id",
        seed=SEED,
    ).fit(word_vectors)
    return scratch.materialize(
        model.transform(word_vectors).select(_WORD_TOPICS_SCHEMA.names)
    )


def compute_title_topic_trends(
    catalog: Catalog, stop_words: DataFrame, topics: int = 16, num_top_words: int = 8
) -> DataFrame:
    """Compute the item count, share and year-over-year share change per topic and aired year.

    Each item is assigned the topic of its most specific title word, or none if no word has
    associations. Each topic is labeled with its ``top_words`` and has a row for every year.
    """
    scratch = ScratchFolder(stop_words.sparkSession)
    words = tokenize_titles(catalog.anime, stop_words)
    word_topics = _assign_word_topics(words, topics, scratch)

    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    labels = (
        top_rows_per_group(
            word_topics, ["topic_id"], [desc("strength"), "word"], num_top_words
        )
        .groupBy("topic_id")
        .agg(array_join(ranked_words, " ").alias("top_words"))
    )

    topic_words = SkewAwareLookup(word_topics, ["word"]).join(
        words, spread_by=["mal_id"]
    )
    item_topics = last_by(
        topic_words, ["mal_id"], struct("specificity", "word"), "topic_id"
    )
    topic_counts = array(
        *[count_if(col("topic_id") == topic) for topic in range(topics)]
    )
    yearly_counts = (
        joins.get_item_aired_years(catalog)
        .filter(isnotnull("aired_year"))
        .join(item_topics.withColumnRenamed("mal_id", "anime_id"), "anime_id", "left")
        .groupBy("aired_year")
        .agg(count("*").alias("year_count"), topic_counts.alias("counts"))
        .select(
            "aired_year",
            "year_count",
            posexplode("counts").alias("topic_id", "anime_count"),
        )
    )

    share = col("anime_count") / col("year_count")
    previous_year_window = (
        Window.partitionBy("topic_id").orderBy("aired_year").rangeBetween(-1, -1)
    )
    return yearly_counts.join(labels, "topic_id").select(
        "topic_id",
        "top_words",
        "aired_year",
        "anime_count",
        "year_count",
        share.alias("share"),
        (share - F.sum(share).over(previous_year_window)).alias("share_change"),
    )

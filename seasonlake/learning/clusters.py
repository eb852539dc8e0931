"""Cluster items by tag similarity."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit

from seasonlake.catalog import Catalog
from seasonlake.learning.features import SEED, fit_vocabulary
from seasonlake.operators.tag_sets import get_stored_tag_sets
from seasonlake.storage.scratch import materialize


def cluster_items(
    catalog: Catalog, num_clusters: int = 8, max_iterations: int = 20
) -> DataFrame:
    """Assign tagged items to at most ``num_clusters`` clusters using k-means on their tag vectors.

    The model is fitted on the distinct tag sets, each weighted by its item count.
    """
    items = materialize(get_stored_tag_sets(catalog))
    if items.isEmpty():
        clustered_df = items.withColumn("cluster_id", lit(0))
    else:
        tag_set_counts = materialize(items.groupBy("tags").count())
        vectorizer = fit_vocabulary(tag_set_counts, "tags")
        model = KMeans(
            k=num_clusters,
            maxIter=max_iterations,
            seed=SEED,
            weightCol="count",
            predictionCol="cluster_id",
        ).fit(vectorizer.transform(tag_set_counts))
        clustered_df = model.transform(vectorizer.transform(items))
    return clustered_df.select(
        col("anime_id").alias("mal_id"),
        array_size("tags").alias("tag_count"),
        "cluster_id",
    )

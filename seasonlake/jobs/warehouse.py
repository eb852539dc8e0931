"""Export the catalog as bucketed metastore tables for read-heavy workloads.

All large tables are bucketed by item id. Reports use that id as their grouping and join key, so on
this copy they scan each table once and shuffle only small aggregates.
"""

from functools import partial

from pyspark.sql import SparkSession

from seasonlake.catalog import DATASETS, Catalog
from seasonlake.session import run_concurrently


def _get_bucket_column(dataset: str) -> str | None:
    if dataset == "anime":
        return "mal_id"
    return "anime_id" if "anime_id" in DATASETS[dataset].schema.names else None


def export_bucketed(
    catalog: Catalog, database: str, location: str, buckets: int
) -> Catalog:
    """Write ``catalog`` to a new ``database`` at ``location`` and return the exported catalog.

    Each bucket is read by one task, so choose ``buckets`` to give a few hundred megabytes each. All
    rows of an item land in the same bucket; compact the detail tables first if one item skews them.
    """
    spark = catalog.anime.sparkSession
    spark.sql("CREATE DATABASE IDENTIFIER(?) LOCATION ?", [database, str(location)])

    def export_table(name: str) -> None:
        df = catalog.dataset(name)
        bucket_column = _get_bucket_column(name)
        if bucket_column is None:
            writer = df.write
        else:
            writer = (
                df.repartition(buckets, bucket_column)
                .write.bucketBy(buckets, bucket_column)
                .sortBy(bucket_column)
            )
            writer = writer.partitionBy(*DATASETS[name].partition_by)
        writer.saveAsTable(f"{database}.{name}", "parquet")

    run_concurrently(spark, [partial(export_table, name) for name in DATASETS])
    return read_bucketed(spark, database)


def read_bucketed(spark: SparkSession, database: str) -> Catalog:
    """Read the catalog that :func:`export_bucketed` wrote to ``database``."""
    return Catalog(
        lambda name: spark.table(f"{database}.{name}").select(
            DATASETS[name].schema.names
        )
    )

"""General DataFrame helpers: literal DataFrames, top-N selection, deduplication and upserts."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins against it."""
    return spark.range(0).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_values(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return explode(lit(list(values)))


def create_values_df(spark: SparkSession, col_name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame from a small collection of literals."""
    return spark.range(1, numPartitions=1).select(
        explode_values(values).alias(col_name)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is needed."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls first, with a 1-based ``place``.

    Each task emits only its local top rows, which avoids a global sort.
    """
    entry = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("index", "row"))
        .select((col("index") + 1).alias("place"), "row.*")
    )


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies limits of up to 1,000 both before and after the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_by(
    df: DataFrame, key_cols: Sequence[str], order_by: Column, *value_cols: str
) -> DataFrame:
    """Return ``value_cols`` at the minimum ``order_by`` per key, using map-side aggregation."""
    first_row = min_by(struct(*value_cols), order_by).alias("chosen")
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "chosen.*")


def last_by(
    df: DataFrame, key_cols: Sequence[str], order_by: Column, *value_cols: str
) -> DataFrame:
    """Return ``value_cols`` at the maximum ``order_by`` per key, using map-side aggregation."""
    last_row = max_by(struct(*value_cols), order_by).alias("chosen")
    return df.groupBy(*key_cols).agg(last_row).select(*key_cols, "chosen.*")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``. Keys must be unique within each input."""
    value_cols = [name for name in target_df.columns if name not in key_cols]
    combined_df = target_df.withColumn("_changed", lit(False)).unionByName(
        updates_df.withColumn("_changed", lit(True))
    )
    return last_by(combined_df, key_cols, col("_changed"), *value_cols)

"""Skew-resistant joins, row expansion and cumulative sums.

Adaptive query execution (AQE) splits a skewed join partition only if no downstream step relies on
the join's partitioning, and never splits an explode or a window. These helpers do not rely on AQE.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Maximum row count for broadcasting a table with a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000
# Maximum on-disk size for broadcasting a dimension table.
MAX_BROADCAST_BYTES = 10 << 20
# Number of salt buckets per hot key when a broadcast join is not possible.
NUM_SALT_BUCKETS = 1_024
# Maximum rows exploded from one input row without a shuffle, or summed in one window partition.
CHUNK_ROWS = 20_000
_ROW_GROUP_BYTES = 128 << 20


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's estimate of a table's file size, without running a job."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(dimension_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, such as the taxonomy, if its files are small enough.

    Its few keys are all hot, so the hint applies even when automatic broadcasts are disabled.
    Larger tables fall back to a shuffle join and AQE.
    """
    return (
        broadcast(dimension_df)
        if _estimate_size_bytes(dimension_df) <= MAX_BROADCAST_BYTES
        else dimension_df
    )


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether broadcasts are enabled and ``row_count`` narrow rows are within the limit."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and row_count <= MAX_BROADCAST_ROWS


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for a step that is far costlier than its input size suggests."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions)


class SkewAwareLookup:
    """A lookup table with at most one row per ``key``, for joining to data with skewed keys.

    The table is counted, unless its row count is given as ``size``, and broadcast if it is small.
    Otherwise the join is salted, and each lookup row is replicated only for the salt values that
    occur, so rare keys add no overhead. The table is scanned more than once and should be cheap
    to read.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], size: int | None = None):
        self._table = table
        self._key = list(key)
        self.is_small = can_broadcast(
            table.sparkSession, table.count() if size is None else size
        )

    def join(
        self, df: DataFrame, how: str = "inner", *, spread_by: Sequence[Column | str]
    ) -> DataFrame:
        """Join the lookup to ``df``, salting on ``spread_by`` columns that vary within a key.

        If the key is unique in ``df``, ``spread_by`` can be empty and ``df`` is scanned only once.
        """
        if self.is_small:
            return df.join(broadcast(self._table), self._key, how)
        if not spread_by:
            return df.join(self._table.hint("shuffle_hash"), self._key, how)
        salted_key = [*self._key, "_salt"]
        salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), NUM_SALT_BUCKETS))
        salted_lookup_df = (
            salted_df.select(salted_key).distinct().join(self._table, self._key)
        )
        return salted_df.join(salted_lookup_df, salted_key, how).drop("_salt")


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, key: str, size: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to ``groups_df``, which has one row per ``key``, salting only large groups.

    Both sides must hold the key's row count in the ``size`` column. Unlike in
    :class:`SkewAwareLookup`, neither side is scanned twice, which suits repeated joins.
    """
    num_buckets = ceil(col(size) / CHUNK_ROWS)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), num_buckets))
    replicated_df = groups_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.drop(size), [key, "_salt"]).drop("_salt")


def repartition_for_parsing(
    df: DataFrame, key: Sequence[str], task_bytes: int = _ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition a table that has too few files to be parsed on all cores.

    Compressed text is small on disk but slow to parse. A later grouping by ``key`` reuses this
    shuffle. A table with at least one file or ``task_bytes`` per core is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_size_bytes(df) >= num_cores * task_bytes
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores, *key)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch of a DataFrame with a few flat columns, without a shuffle.

    In batch mode, ``dropDuplicates`` already does this. In streaming mode, it sends every duplicate
    of a hot key to the single task that holds the key's state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def explode_range(
    df: DataFrame,
    output_col: str,
    first: int,
    last: Column,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Rows where ``last`` is null or less than ``first`` are dropped. Ranges are split into chunks
    and shuffled, so a long range is exploded across many tasks.
    """
    chunk_start = col("_chunk_start")
    chunk_starts = sequence(lit(first).cast("long"), last.cast("long"), lit(chunk_rows))
    chunk_values = sequence(chunk_start, least(chunk_start + (chunk_rows - 1), last))
    return (
        df.filter(last >= first)
        .withColumn("_chunk_start", explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, chunk_start
        )
        .withColumn(output_col, explode(chunk_values))
        .drop("_chunk_start")
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be positive.

    Only rows with a count above ``chunk_rows`` are shuffled; the rest are exploded in place.
    """
    count = col(count_col)
    low_count_df = df.filter(count <= chunk_rows).withColumn(
        "_copy", explode(sequence(lit(1), count))
    )
    high_count_df = explode_range(
        df.filter(count > chunk_rows), "_copy", 1, count, chunk_rows
    )
    return low_count_df.unionByName(high_count_df).drop("_copy", count_col)


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    size: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``offset``, the exclusive cumulative sum of ``size`` per group, ordered by ``order_col``.

    ``order_col`` must be a non-negative integer that is unique within its group. Sums are computed
    within chunks of ``order_col`` and then over the chunk totals, so no task sorts a whole group.
    """
    chunk_key = [*group_cols, "_chunk"]

    def sum_preceding(partition_cols: Sequence[str], sort_col: str) -> Column:
        return F.sum(size).over(
            Window.partitionBy(*partition_cols).orderBy(sort_col)
        ) - col(size)

    chunked_df = df.withColumn("_chunk", floor(col(order_col) / chunk_rows))
    chunk_offsets_df = (
        chunked_df.groupBy(chunk_key)
        .agg(F.sum(size).alias(size))
        .select(*chunk_key, sum_preceding(group_cols, "_chunk").alias("_chunk_offset"))
    )
    return (
        chunked_df.join(chunk_offsets_df, chunk_key)
        .withColumn(
            "offset", col("_chunk_offset") + sum_preceding(chunk_key, order_col)
        )
        .drop("_chunk", "_chunk_offset")
    )

"""Track exactly which occurrences a catalog has ingested, using about one log row per page.

Pages or individual records can arrive after their batch was loaded. Logging every position lets a
later load pick up only the late-arriving data, without reprocessing anything.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from seasonlake.functions.skew import SkewAwareLookup, can_broadcast
from seasonlake.model import BATCH_KEY

_BUCKET_KEY = [*BATCH_KEY, "page", "stretch"]


def _position() -> Column:
    """Return ``pos``, defaulting to -1 because it can be null for an empty-page marker."""
    return coalesce("pos", lit(-1)).cast("int")


def _with_position_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("stretch", shiftright(_position(), 6))


def _position_bitmask() -> Column:
    return call_function("shiftleft", lit(1).cast("long"), pmod(_position(), 64))


def build_position_log(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build a bitmask of the positions in ``df`` per page and 64-position bucket (``stretch``).

    ``extra_aggs`` are computed for each bucket in the same pass.
    """
    buckets = _with_position_bucket(df).groupBy(_BUCKET_KEY)
    return buckets.agg(bit_or(_position_bitmask()).alias("positions"), *extra_aggs)


def filter_unlogged_rows(df: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows whose position is not in ``log``, as built by :func:`build_position_log`."""
    log_count = log.count()
    if not log_count:
        return df
    bucketed = _with_position_bucket(df)
    if not can_broadcast(df.sparkSession, log_count):
        # The input may overlap little of a large log, so pruning it can avoid shuffling records.
        incoming_buckets = bucketed.select(_BUCKET_KEY).distinct()
        log = log.join(incoming_buckets, _BUCKET_KEY, "left_semi")
        log_count = None
    logged_positions = log.groupBy(_BUCKET_KEY).agg(
        bit_or("positions").alias("positions")
    )
    return (
        SkewAwareLookup(logged_positions, _BUCKET_KEY, log_count)
        .join(bucketed, "left", spread_by=[])
        .filter(zeroifnull("positions").bitwiseAND(_position_bitmask()) == 0)
        .select(df.columns)
    )

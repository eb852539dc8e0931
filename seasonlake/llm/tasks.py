"""Run this package's Python code on executors and manage scratch space for intermediate data."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonlake.session import use_default_settings
from seasonlake.storage.scratch import ScratchFolder
from seasonlake.workers import ship_library

ArrowData = pa.RecordBatch | pa.Table
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[ArrowData]]

_BATCH_ROWS = 1 << 16
TEXT_BATCH_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A step's shuffle files are no longer needed once its output is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _make_schema_aligner(
    spark: SparkSession, schema: StructType | str
) -> Callable[[ArrowData], pa.Table]:
    """Return a function that aligns Arrow data to ``schema``, null-filling missing columns."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def align_schema(data: ArrowData) -> pa.Table:
        # Release unused Arrow memory, since other operators reuse the same workers.
        pa.default_memory_pool().release_unused()
        columns = dict(zip(data.column_names, data.columns, strict=True))
        missing_columns = {
            f.name: pa.nulls(len(data), f.type)
            for f in arrow_schema
            if f.name not in columns
        }
        return (
            pa.table(columns | missing_columns)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return align_schema


def _release_memory() -> None:
    """Return freed memory to the OS so allocators do not retain it while the worker is idle."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    align_schema = _make_schema_aligner(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield from align_schema(result).to_batches(_BATCH_ROWS)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Like :func:`map_batches`, but limit batches to about ``TEXT_BATCH_BYTES``.

    By default a batch of documents can reach 64 MB, and both the JVM and the worker hold several
    copies. Spark reads the limit at execution time, so it is left set on the session. An existing
    session limit is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, TEXT_BATCH_BYTES)
    return map_batches(df, func, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], ArrowData],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    align_schema = _make_schema_aligner(df.sparkSession, schema)
    return df.groupBy(*group_keys).applyInArrow(
        lambda group: align_schema(func(group)), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    group_key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``group_key``."""
    align_schema = _make_schema_aligner(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(group_key).cogroup(right_df.groupBy(group_key))
    return cogrouped.applyInArrow(
        lambda left, right: align_schema(func(left, right)), schema
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Provide shared scratch space for a multi-step job, with eager shuffle file cleanup."""
    with use_default_settings(spark, _SHUFFLE_CLEANUP_CONF), ScratchFolder(
        spark
    ) as scratch:
        yield scratch

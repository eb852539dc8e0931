"""Materialize intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from seasonlake.session import is_local
from seasonlake.storage.paths import SharedPath


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


class ScratchFolder:
    """A temporary folder that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = (
            SharedPath(spark, get_scratch_root(spark)) / f"seasonlake-{uuid4().hex}"
        )
        self._folder.make_folder()
        self._folder.remove_on_exit()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Delete the folder. Call this only after all reads from it have finished."""
        self._folder.remove()

    def path(self, name: str) -> str:
        return str(self._folder / name)

    def materialize(
        self, rows: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0
    ) -> DataFrame:
        """Write ``rows`` as Parquet and read them back.

        This truncates lineage, enables column pruning downstream, and gives Spark accurate size
        statistics for choosing between a broadcast and a shuffle join. For very large rows, set a
        low ``rows_per_file`` to bound the memory usage of writers and readers.
        """
        path = self.path(uuid4().hex)
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Like :meth:`ScratchFolder.materialize`, but keep the files until the application exits.

    Use this when a lazily evaluated result depends on ``rows``.
    """
    return ScratchFolder(rows.sparkSession).materialize(rows)

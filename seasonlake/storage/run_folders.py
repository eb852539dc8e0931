"""Tables partitioned by run, so that a subset of runs can be read or overwritten independently.

Each partition folder costs a file, a directory listing and a rename, regardless of its size. Runs
therefore get their own folder only when they arrive in small batches, while a large backlog is
partitioned by id range::

    <table>/run_id=7/part-*
    <table>/run_id=8_to_1200/part-*

Ranges never overlap or change, so a run stays in the partition it was first written to. The data
files store each row's actual run id in the ``run`` column.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    isnotnull,
    lit,
    percentile_approx,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from seasonlake.model import LONG, TEXT, schema
from seasonlake.storage.paths import SharedPath

# Target number of ranges per write. More are used only if they would exceed _RUNS_PER_RANGE.
_RANGES = 16
_RUNS_PER_RANGE = 2_000
_MAX_RUN_ID = 2**63 - 1


class RunFolder(NamedTuple):
    """The partition folder for run ids from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> RunFolder:
        first, _, last = name.removeprefix("run_id=").partition("_to_")
        return cls(int(first), int(last or first))

    @property
    def label(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first}_to_{self.last}"
        )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _find_range_index(starts: Sequence[int]) -> Column:
    """Binary search ascending ``starts`` for the index of the last value <= ``run_id``, or -1."""
    values = _array_literal(starts, "bigint")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(starts).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step) <= col("run_id"), index + step).otherwise(
            index
        )

    return when(isnotnull("run_id"), aggregate(steps, lit(-1), advance)).otherwise(
        raise_error("a row has no run_id")
    )


@dataclass(frozen=True)
class RunTable:
    spark: SparkSession
    path: str
    row_schema: StructType

    def exists(self) -> bool:
        return SharedPath(self.spark, self.path).exists()

    def folders_for(self, df: DataFrame) -> list[RunFolder]:
        """Return the sorted partition folders, existing or new, that cover the runs in ``df``.

        Only range bounds are collected to the driver. ``df`` should be cheap to scan repeatedly.
        """
        runs = df.select("run_id").distinct()
        num_runs = runs.count()
        if not num_runs:
            return []
        num_ranges = max(_RANGES, math.ceil(num_runs / _RUNS_PER_RANGE))
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        splits = runs.agg(percentile_approx("run_id", quantiles)).first()[0]
        existing = sorted(
            map(RunFolder.named, SharedPath(self.spark, self.path).names("run_id=*"))
        )
        min_ids = [folder.first for folder in existing]
        max_ids = [folder.last for folder in existing]
        # Split at both ends of each existing folder, so a range lies inside one or outside all.
        starts = sorted(
            {*min_ids, *(last + 1 for last in splits + max_ids if last < _MAX_RUN_ID)}
        )
        ranges = (
            runs.groupBy(_find_range_index(starts))
            .agg(F.min("run_id"), F.max("run_id"))
            .collect()
        )

        def resolve_folder(first: int, last: int) -> RunFolder:
            index = bisect_right(min_ids, first) - 1
            return (
                existing[index]
                if index >= 0 and last <= max_ids[index]
                else RunFolder(first, last)
            )

        return sorted({resolve_folder(first, last) for _, first, last in ranges})

    def read(self, folders: Sequence[RunFolder] = ()) -> DataFrame:
        """Read the given partition ``folders``, or the whole table if none are given."""
        data_fields = [field for field in self.row_schema if field.name != "run_id"]
        reader = self.spark.read.schema(
            StructType([*data_fields, *schema(run=LONG, run_id=TEXT)])
        )
        paths = [f"{self.path}/run_id={folder.label}" for folder in folders] or [
            self.path
        ]
        df = reader.option("basePath", self.path).parquet(*paths)
        # Separate scans let a run_id filter prune single-run partitions and skip row groups in
        # multi-run partitions.
        single_run_id = col("run_id").try_cast("long")
        single_run_df = df.filter(single_run_id.isNotNull()).withColumn(
            "run_id", single_run_id
        )
        multi_run_df = df.filter(single_run_id.isNull()).withColumn(
            "run_id", col("run")
        )
        return single_run_df.unionByName(multi_run_df).select(self.row_schema.names)

    def append(self, df: DataFrame, folders: Sequence[RunFolder]) -> None:
        """Append ``df`` to the ``folders`` that :meth:`folders_for` returned for its runs."""
        self._writer(df, folders).parquet(self.path, mode="append")

    def replace(self, df: DataFrame, folders: Sequence[RunFolder]) -> None:
        """Like :meth:`append`, but overwrite each partition that receives rows."""
        writer = self._writer(df, folders).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def _writer(self, df: DataFrame, folders: Sequence[RunFolder]) -> DataFrameWriter:
        """Build a partitioned writer for ``df``.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        labels = _array_literal([folder.label for folder in folders], "string")
        label = labels[_find_range_index([folder.first for folder in folders])]
        return (
            df.select(*self.row_schema.names, col("run_id").alias("run"))
            .withColumn("run_id", label)
            .hint("rebalance", "run_id")
            .write.partitionBy("run_id")
        )

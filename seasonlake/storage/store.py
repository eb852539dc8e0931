"""A versioned table store with atomic multi-table commits.

Spark commits each write separately, but a load updates many tables. Each write therefore goes to a
new subfolder and becomes visible only once a versioned manifest references it::

    <root>/<table>/write=<id>/part-*
    <root>/_versions/00000007.json

Committed files are never modified or deleted, which gives readers snapshot isolation.
Only one job may write at a time. A second writer that started from the same version fails to commit
on file systems where rename never overwrites, such as HDFS. Elsewhere the conflict check runs just
before the rename, so two simultaneous commits can both succeed, the later overwriting the earlier.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.functions.frames import create_empty_df, union_all
from seasonlake.session import run_concurrently
from seasonlake.storage.paths import SharedPath


@dataclass(frozen=True)
class Table:
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"


def _manifest_path(root: SharedPath, version_number: int) -> SharedPath:
    return root / "_versions" / f"{version_number:08d}.json"


class TableStore:
    """Opens the tables under ``root``, creating them if they do not exist.

    ``start_from`` maps table names to existing files that seed a new store. The files are read in
    place and never modified, so even a large catalog can be cloned without copying data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Table],
        start_from: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.tables = tables
        if not self.exists(spark, root):
            external_paths = {
                name: SharedPath(spark, path).absolute()
                for name, path in (start_from or {}).items()
            }
            self.publish(
                Version(self, 0, external_paths, {name: [] for name in tables})
            )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return _manifest_path(SharedPath(spark, root), 0).exists()

    def version(self, version_number: int) -> Version:
        manifest = json.loads(_manifest_path(self.root, version_number).read_text())
        return Version(self, version_number, manifest["adopted"], manifest["writes"])

    def current(self) -> Version:
        """Find the latest version by exponential search, as version numbers are contiguous."""
        version_number, step = 0, 1
        while step:
            if _manifest_path(self.root, version_number + step).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return self.version(version_number)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def unused_folders(self) -> list[str]:
        """List the write folders that the latest version does not reference.

        These were superseded by an overwrite or orphaned by killed jobs. They are safe to delete
        once no job is writing and no reader is using an older version.
        """
        writes = self.current().writes
        return [
            str(self.root / name / folder)
            for name in self.tables
            for folder in (self.root / name).names("write=*")
            if folder not in writes.get(name, [])
        ]

    def begin(self) -> Transaction:
        return Transaction(self.current())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or rolls back if it raises."""
        transaction = self.begin()
        try:
            yield transaction
        except Exception:
            transaction.abort()
            raise
        transaction.commit()

    def publish(self, version: Version) -> None:
        manifest = {
            "schemas": {
                name: table.schema.simpleString() for name, table in self.tables.items()
            },
            "adopted": version.adopted,
            "writes": version.writes,
        }
        temp_path = self.root / "_versions" / f"_{uuid4().hex}.json"
        temp_path.write_text(json.dumps(manifest, indent=1))
        temp_path.publish_as(_manifest_path(self.root, version.number))


@dataclass(frozen=True)
class Version:
    """A committed snapshot of all tables."""

    store: TableStore
    number: int
    adopted: dict[str, str]
    writes: dict[str, list[str]]

    def read(self, name: str) -> DataFrame:
        spark = self.store.spark
        table = self.store.tables[name]
        dfs = []
        if name in self.adopted:
            dfs.append(
                spark.read.load(self.adopted[name], table.file_format, table.schema)
            )
        if self.writes.get(name):
            base_path = str(self.store.root / name)
            paths = [f"{base_path}/{folder}" for folder in self.writes[name]]
            dfs.append(
                spark.read.load(
                    paths, table.file_format, table.schema, basePath=base_path
                )
            )
        if not dfs:
            return create_empty_df(spark, table.schema)
        return union_all(df.select(table.schema.names) for df in dfs)

    def added_since(self, base_version: Version, name: str) -> DataFrame:
        """Return the rows written to a table after ``base_version``."""
        base_folders = set(base_version.writes.get(name, []))
        new_folders = [
            folder for folder in self.writes.get(name, []) if folder not in base_folders
        ]
        return Version(self.store, self.number, {}, {name: new_folders}).read(name)


class Transaction:
    """Stages writes on top of version ``base``, invisible to readers until :meth:`commit`."""

    def __init__(self, base: Version):
        self.base = base
        self._store = base.store
        self._writes: dict[str, list[str]] = {}
        self._replaced: set[str] = set()
        self._own_folders: list[SharedPath] = []

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        self.write(tables)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        self.write(tables, replace=tables)

    def write(
        self, tables: Mapping[str, DataFrame], replace: Collection[str] = ()
    ) -> None:
        """Write ``tables`` concurrently, overwriting those in ``replace`` and appending to others."""
        folder = f"write=v{self.base.number + 1}-{uuid4().hex}"
        self._own_folders += [self._store.root / name / folder for name in tables]

        def write_table(name: str) -> None:
            table = self._store.tables[name]
            writer = tables[name].select(table.schema.names).to(table.schema).write
            if table.partition_by:
                writer = writer.partitionBy(*table.partition_by)
            writer.save(str(self._store.root / name / folder), table.file_format)

        run_concurrently(
            self._store.spark, [partial(write_table, name) for name in tables]
        )
        for name in tables:
            previous_folders = [] if name in replace else self._writes.get(name, [])
            self._writes[name] = [*previous_folders, folder]
        self._replaced.update(replace)

    def written(self, name: str) -> DataFrame:
        """Read back the rows that this transaction wrote to a table."""
        return Version(self._store, self.base.number + 1, {}, self._writes).read(name)

    def commit(self) -> None:
        if not self._writes:
            return

        def drop_replaced(by_table: dict) -> dict:
            return {
                name: value
                for name, value in by_table.items()
                if name not in self._replaced
            }

        writes = drop_replaced(self.base.writes)
        for name, folders in self._writes.items():
            writes[name] = [*writes.get(name, []), *folders]
        self._own_folders = []
        self._store.publish(
            Version(
                self._store,
                self.base.number + 1,
                drop_replaced(self.base.adopted),
                writes,
            )
        )

    def abort(self) -> None:
        """Roll back by deleting the folders that this transaction created."""
        for folder in self._own_folders:
            folder.remove()
        self._own_folders, self._writes = [], {}

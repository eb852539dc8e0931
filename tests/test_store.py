from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from seasonlake.catalog import TABLES, CatalogStore, open_catalog
from seasonlake.jobs.maintenance import consolidate
from seasonlake.model import LONG, TEXT, schema
from seasonlake.storage.paths import SharedPath
from seasonlake.storage.scratch import ScratchFolder, get_scratch_root
from seasonlake.storage.store import Table, TableStore

ROW_SCHEMA = schema(id=LONG, kind=TEXT)
TWO_TABLES = {
    "plain": Table(ROW_SCHEMA),
    "split": Table(ROW_SCHEMA, partition_by=("kind",)),
}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store", TWO_TABLES)


@pytest.fixture
def rows(build):
    return lambda *row_ids: build.frame(
        ROW_SCHEMA, [(n, "odd" if n % 2 else "even") for n in row_ids]
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def append(store, **tables):
    with store.transaction() as transaction:
        transaction.append(tables)


def test_writes_are_not_visible_until_commit(store, rows):
    transaction = store.begin()
    transaction.append({"plain": rows(1), "split": rows(2, 3)})
    assert ids(store.read("plain")) == ids(store.read("split")) == []
    transaction.commit()
    assert (ids(store.read("plain")), ids(store.read("split"))) == ([1], [2, 3])


def test_failed_write_rolls_back_entire_transaction(store, rows, tmp_path):
    append(store, plain=rows(1))
    failing_df = (
        rows(2)
        .repartition(1)
        .withColumn("kind", raise_error("disk full").cast("string"))
    )
    with pytest.raises(Exception, match="disk full"):
        append(store, plain=rows(3), split=failing_df)
    assert ids(store.read("plain")) == [1]
    assert len(list(tmp_path.glob("store/*/write=*"))) == 1


def test_snapshot_reads_are_isolated_from_overwrites(store, rows):
    append(store, split=rows(1))
    first_version = store.current()
    append(store, split=rows())
    append(store, split=rows(2))
    assert ids(store.current().added_since(first_version, "split")) == [2]
    with store.transaction() as transaction:
        transaction.replace({"split": rows(9)})
    assert (ids(first_version.read("split")), ids(store.read("split"))) == ([1], [9])


def test_compaction_preserves_rows_and_reports_unused_folders(store, rows):
    append(store, plain=rows(1), split=rows(1, 2))
    append(store, split=rows(2))
    store.begin().append({"plain": rows(99)})
    consolidate(store)
    assert (ids(store.read("plain")), ids(store.read("split"))) == ([1], [1, 2, 2])
    table_names = [folder.split("/")[-2] for folder in store.unused_folders()]
    assert table_names == ["plain", "split", "split"]


def test_current_returns_latest_version(store, rows):
    for version in range(1, 8):
        append(store, plain=rows(version))
        assert store.current().number == version


def test_second_concurrent_commit_fails(store, rows):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.append({"plain": rows(1)})
    second_txn.append({"plain": rows(2)})
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert ids(store.read("plain")) == [1]


def test_external_source_files_are_read_but_never_modified(spark, rows, tmp_path):
    source_path = tmp_path / "source"
    rows(1, 2).write.parquet(str(source_path))
    original_contents = {path: path.read_bytes() for path in source_path.iterdir()}
    store = TableStore(
        spark, tmp_path / "copy", TWO_TABLES, start_from={"split": source_path}
    )
    append(store, split=rows(3))
    assert ids(store.read("split")) == [1, 2, 3]
    with store.transaction() as transaction:
        transaction.replace({"split": rows(4)})
    assert ids(store.read("split")) == [4]
    assert {
        path: path.read_bytes() for path in source_path.iterdir()
    } == original_contents


def test_new_catalog_registers_empty_view_for_each_table(spark, tmp_path):
    CatalogStore(spark, tmp_path).catalog().register_views("fresh_")
    assert [spark.table(f"fresh_{name}").count() for name in TABLES] == [0] * 14
    assert spark.table("fresh_anime_themes").columns == ["anime_id", "theme_id"]
    assert spark.table("fresh_genres").columns == ["mal_id", "name", "url", "count"]


def test_opening_missing_catalog_raises_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_catalog(spark, tmp_path / "typo")
    assert not (tmp_path / "typo").exists()


def test_scratch_folder_uses_shared_root_and_cleanup_preserves_root(spark, rows):
    with ScratchFolder(spark) as scratch:
        assert ids(scratch.materialize(rows(1, 2))) == [1, 2]
        assert scratch.path("x").startswith(get_scratch_root(spark))
    assert not SharedPath(spark, scratch.path("")).exists()
    assert SharedPath(spark, get_scratch_root(spark)).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:/x"})
        )
        == "hdfs:/x"
    )
    assert get_scratch_root(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))

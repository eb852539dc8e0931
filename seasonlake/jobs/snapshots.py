"""Persist each run's collected listings as snapshots to avoid collecting them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from seasonlake.catalog import CatalogStore
from seasonlake.functions.frames import union_all
from seasonlake.functions.json import get_member_json
from seasonlake.functions.skew import SkewAwareLookup, with_offsets
from seasonlake.jobs.load import (
    FULL_LOAD,
    LoadOptions,
    load_batches,
    get_batch_log,
    get_unloaded_rows,
)
from seasonlake.model import (
    DEFAULT_MEDIA_TYPE,
    DEFAULT_YEARS,
    INT,
    LISTING_KEY,
    LONG,
    TEXT,
    schema,
)
from seasonlake.operators.batches import to_occurrences, load_errors
from seasonlake.session import run_concurrently
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.listings import CollectedListings, select_listings
from seasonlake.sources.pages import join_page_bodies, page_records
from seasonlake.sources.snapshots import (
    read_snapshots,
    snapshot_problems,
    snapshot_records,
)
from seasonlake.storage.scratch import materialize
from seasonlake.storage.store import Table, TableStore

# Runs are saved per media type and year, so a later, wider request appends only the missing data.
_SNAPSHOT_RUN_FIELDS = {"run_id": LONG, "media_type": TEXT, "year": INT}
_SNAPSHOT_TABLES = {
    "runs": Table(schema(**_SNAPSHOT_RUN_FIELDS), file_format="json"),
    "listings": Table(
        schema(**_SNAPSHOT_RUN_FIELDS, season=TEXT, pagination_info=TEXT),
        file_format="json",
    ),
    "records": Table(
        schema(**_SNAPSHOT_RUN_FIELDS, season=TEXT, pos=INT, record=TEXT),
        file_format="json",
    ),
}


def open_snapshots(spark: SparkSession, snapshot_dir: str) -> TableStore:
    """Open a snapshot directory with JSON Lines tables of collected runs, listings and records."""
    return TableStore(spark, snapshot_dir, _SNAPSHOT_TABLES)


def unpack_snapshot_files(files: DataFrame, ledgers: LedgerFolder) -> DataFrame:
    """Flatten nested snapshot files into records, logging invalid data to ``snapshot_errors``."""
    snapshots = materialize(read_snapshots(files))
    ledgers.write("snapshot_errors", snapshot_problems(snapshots))
    return snapshot_records(snapshots)


def _filter_files_by_media_type(files: DataFrame, media_type: str) -> DataFrame:
    """Return the snapshot files for a media type. All files implicitly have the default type."""
    return files.filter(
        (col("kind") == "snapshot") & lit(media_type == DEFAULT_MEDIA_TYPE)
    )


def _save_runs(store: TableStore, responses: DataFrame, ledgers: LedgerFolder) -> None:
    collected = CollectedListings.of(responses)
    pages_with_offsets = with_offsets(
        collected.kept_pages(), LISTING_KEY, "page", "records"
    )
    pages, _ = run_concurrently(
        store.spark,
        [
            lambda: materialize(pages_with_offsets),
            lambda: ledgers.write("fetch_errors", collected.failures()),
        ],
    )
    pagination_df = responses.withColumn("body", get_member_json("body", "pagination"))
    first_pages = join_page_bodies(pagination_df, pages.filter(col("page") == 1))
    records = page_records(responses, pages).filter(isnotnull("record"))
    with store.transaction() as transaction:
        transaction.append(
            {
                "runs": collected.outlines.select(*_SNAPSHOT_RUN_FIELDS).distinct(),
                "listings": first_pages.withColumnRenamed("body", "pagination_info"),
                "records": records.withColumn("pos", col("offset") + col("pos")),
            }
        )


def collect_or_reuse(
    files: DataFrame,
    responses: DataFrame,
    snapshot_dir: str,
    ledger_dir: str,
    years: tuple[int, int] = DEFAULT_YEARS,
    media_type: str = DEFAULT_MEDIA_TYPE,
) -> DataFrame:
    """Return the records of every run, collecting and saving only runs without a snapshot.

    A snapshot in ``files`` takes precedence and is used in full, even if it is corrupt or arrived
    after its run was collected. Such files hold the default media type, and their records have
    ``origin`` set to ``cached``. Snapshots in ``snapshot_dir`` have the origin ``collected``, are
    never overwritten and are filtered to the requested media type and years. ``pos`` is a record's
    position across all pages of its listing.
    """
    spark = responses.sparkSession
    store = open_snapshots(spark, snapshot_dir)
    ledgers = LedgerFolder(spark, ledger_dir)
    files = _filter_files_by_media_type(files, media_type)
    cached_runs = SkewAwareLookup(files.select("run_id"), ["run_id"])

    def filter_uncached(df: DataFrame, position_column: str) -> DataFrame:
        requested_df = select_listings(df, [media_type], years)
        return cached_runs.join(
            requested_df, "left_anti", spread_by=["year", "season", position_column]
        )

    def collect_pending_runs() -> None:
        saved_runs = SkewAwareLookup(store.read("runs"), list(_SNAPSHOT_RUN_FIELDS))
        pending_df = saved_runs.join(
            filter_uncached(responses, "page"),
            "left_anti",
            spread_by=["season", "page"],
        )
        if not pending_df.isEmpty():
            _save_runs(store, pending_df, ledgers)

    cached_df, _ = run_concurrently(
        spark, [lambda: unpack_snapshot_files(files, ledgers), collect_pending_runs]
    )
    collected_df = filter_uncached(store.read("records"), "pos").drop("media_type")
    return union_all(
        [
            cached_df.filter(isnotnull("record")).withColumn("origin", lit("cached")),
            collected_df.withColumn("origin", lit("collected")),
        ]
    )


def load_snapshots(
    files: DataFrame,
    catalog_dir: str,
    ledger_dir: str,
    snapshot_dir: str | None = None,
    options: LoadOptions = FULL_LOAD,
    media_type: str = DEFAULT_MEDIA_TYPE,
) -> CatalogStore:
    """Load the snapshots in ``files`` and ``snapshot_dir`` without requiring any responses.

    For a run present in both, the file takes precedence. Previously loaded rows are skipped.
    """
    spark = files.sparkSession
    store = CatalogStore(spark, catalog_dir)
    origin = f"{media_type} snapshots"
    ledgers = LedgerFolder(spark, ledger_dir)
    files = _filter_files_by_media_type(files, media_type)
    records = unpack_snapshot_files(files, ledgers)
    if snapshot_dir is not None:
        current_version = open_snapshots(spark, snapshot_dir).current()
        collected_df = union_all(
            [current_version.read("records"), current_version.read("listings")]
        )
        uncached_df = SkewAwareLookup(files.select("run_id"), ["run_id"]).join(
            collected_df.filter(col("media_type") == media_type),
            "left_anti",
            spread_by=["year", "season", "pos"],
        )
        records = union_all([records, uncached_df])
    load_batches(
        store,
        get_unloaded_rows(store, to_occurrences(records), origin),
        options,
        origin=origin,
    )
    ledgers.write("load_errors", load_errors(get_batch_log(store, origin)))
    return store

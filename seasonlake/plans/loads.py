"""Plans that load into an empty catalog or a copy of the stored one and report the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from seasonlake.catalog import DATASETS, DETAIL_DATASETS, CatalogStore
from seasonlake.functions.frames import create_literal_df, union_all
from seasonlake.jobs import load, maintenance
from seasonlake.jobs.collect import collect_and_load
from seasonlake.jobs.drill import (
    fail_and_recover,
    kill_and_resume,
    open_store_with_failing_year,
)
from seasonlake.jobs.failed_years import FailedYearLedger
from seasonlake.jobs.snapshots import load_snapshots
from seasonlake.jobs.staging import validate_and_stage_batches
from seasonlake.model import DEFAULT_MEDIA_TYPE, OCCURRENCE_KEY, SEASON_KEY
from seasonlake.operators import joins, totals
from seasonlake.operators.scores import classify_score_changes
from seasonlake.sources.attempts import split_runs
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.tables import DataFolder
from seasonlake.storage.scratch import ScratchFolder


def _copy_catalog_to_scratch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFolder, CatalogStore]:
    data = DataFolder(spark, data_dir)
    return data, data.copy_catalog(ScratchFolder(spark).path("catalog"))


def _collect_landed_tags(data: DataFolder) -> DataFrame:
    ledgers = LedgerFolder(data.spark, ScratchFolder(data.spark).path("ledgers"))
    return load.collect_tags(data.taxonomy_responses, ledgers)


def _read_with_is_new(store: CatalogStore, dataset: str) -> DataFrame:
    initial_version = store.version(0)
    return union_all(
        [
            initial_version.read(dataset).withColumn("is_new", lit(False)),
            store.current()
            .added_since(initial_version, dataset)
            .withColumn("is_new", lit(True)),
        ]
    )


def collect_and_load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from the landed responses and return row counts per item."""
    data = DataFolder(spark, data_dir)
    scratch = ScratchFolder(spark)
    store = collect_and_load(
        data.taxonomy_responses,
        data.listing_responses,
        scratch.path("catalog"),
        scratch.path("ledgers"),
    )
    return totals.item_totals(store.catalog())


def load_snapshots_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from the saved snapshots and return row counts per item."""
    files = DataFolder(spark, data_dir).saved_files
    scratch = ScratchFolder(spark)
    store = load_snapshots(files, scratch.path("catalog"), scratch.path("ledgers"))
    return totals.item_totals(store.catalog()).drop("known_links")


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored rows into a new catalog, reopen it and return counts for its 14 tables.

    Also registers each table as a SQL view: ``anime``, ``anime_genres`` and so on.
    """
    catalog_dir = ScratchFolder(spark).path("catalog")
    load.import_catalog(
        CatalogStore(spark, catalog_dir), DataFolder(spark, data_dir).catalog
    )
    reopened = CatalogStore(spark, catalog_dir).catalog()
    reopened.register_views()
    return totals.compute_table_totals(reopened)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed tags and batches in one commit; return table row counts before and after."""
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    before = store.catalog()
    load.load_batches(store, data.listing_records, tags=_collect_landed_tags(data))
    return totals.compare_table_counts(before, store.catalog())


def load_record_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog, rejecting malformed records instead of whole batches; return item totals."""
    store = CatalogStore(spark, ScratchFolder(spark).path("catalog"))
    records = DataFolder(spark, data_dir).listing_records
    load.load_batches(store, records, load.LoadOptions(reject_whole_batches=False))
    return totals.item_totals(store.catalog()).drop("known_links")


def load_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed tag lists and return all tags, flagging inserts with ``is_new``."""
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    load.load_tags(store, _collect_landed_tags(data))
    tags = _read_with_is_new(store, "taxonomy")
    return tags.select("kind", "mal_id", "name", "url", "count", "is_new")


def load_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each batch's season an id and return all seasons, flagging inserts with ``is_new``."""
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    load.load_seasons(store, data.listing_records)
    return _read_with_is_new(store, "seasons").select(*SEASON_KEY, "id", "is_new")


def load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first accepted occurrence of each new item and return the inserted rows."""
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    load.load_batches(store, data.listing_records, load.LoadOptions(["anime"]))
    inserted = store.current().added_since(store.version(0), "anime")
    return joins.with_listing_season(inserted, store.catalog()).select(
        "mal_id",
        "listing_year",
        "listing_season",
        "title",
        "title_english",
        "approved",
        "score",
        "scored_by",
    )


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert tag links missing from the catalog and return the inserted rows."""
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    load.load_batches(store, data.listing_records, load.LoadOptions(["anime_tags"]))
    inserted = store.current().added_since(store.version(0), "anime_tags")
    return inserted.select("kind", "anime_id", "tag_id")


def _load_details(spark: SparkSession, data_dir: str, distinct: bool) -> DataFrame:
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    before = store.catalog()
    load.load_batches(
        store, data.listing_records, load.LoadOptions(DETAIL_DATASETS, distinct)
    )
    return totals.compare_item_row_counts(before, store.catalog(), DETAIL_DATASETS)


def append_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each accepted occurrence's detail rows; return per-item row counts before and after."""
    return _load_details(spark, data_dir, distinct=False)


def load_distinct_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert distinct detail rows not already stored; return counts for items that gained rows."""
    rows_added = col("rows_after") - col("rows_before")
    return (
        _load_details(spark, data_dir, distinct=True)
        .filter(rows_added > 0)
        .select("table_name", "anime_id", rows_added.alias("rows_added"), "rows_after")
    )


def compact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate schedule rows and credits; return per-item row counts before and after."""
    _, store = _copy_catalog_to_scratch(spark, data_dir)
    before = store.catalog()
    datasets = ["anime_aired_schedule", "anime_companies"]
    maintenance.deduplicate_details(store, datasets)
    return totals.compare_item_row_counts(before, store.catalog(), datasets)


def screen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split batches into accepted and quarantined; return each occurrence's validation result."""
    records = DataFolder(spark, data_dir).listing_records
    staged = validate_and_stage_batches(records, ScratchFolder(spark).path("screened"))
    quarantine_status = when(isnull("reason"), "withheld").otherwise("malformed")
    return union_all(
        [
            staged["quarantine"].withColumn("verdict", quarantine_status),
            staged["accepted"].withColumn("verdict", lit("accepted")),
        ]
    ).select(*OCCURRENCE_KEY, "reason", "verdict")


def salvage_rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load items and links, reprocess the quarantine and return the changes per recovered item."""
    data, store = _copy_catalog_to_scratch(spark, data_dir)
    targets = ["anime", "anime_tags", "quarantine"]
    load.load_batches(store, data.listing_records, load.LoadOptions(targets))
    before = store.current()
    recovered = maintenance.reprocess_quarantine(store, targets).well_formed()
    after = store.current()

    counts = totals.count_per_item(
        salvaged_records=recovered.select("mal_id"),
        new_items=after.added_since(before, "anime").select("mal_id"),
        new_links=after.added_since(before, "anime_tags").select("anime_id"),
    )
    is_new = (col("new_items") > 0).alias("is_new")
    return counts.join(after.read("anime"), "mal_id").select(
        "mal_id", "salvaged_records", is_new, "new_links", "title", "score"
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, stop_year: int = 2024
) -> DataFrame:
    """Simulate a year-by-year load that is interrupted during ``stop_year``, then resume it.

    Return each table's reader-visible row count after the interruption and after the restart.
    """
    records = DataFolder(spark, data_dir).listing_records
    catalog_dir = ScratchFolder(spark).path("catalog")
    phases = kill_and_resume(records, catalog_dir, stop_year)
    return totals.count_table_rows(
        phases, ["seasons", "anime", "anime_tags", *DETAIL_DATASETS]
    ).select(col("state").alias("phase"), "table_name", "row_count")


def isolate_failed_year(
    spark: SparkSession, data_dir: str, failing_year: int = 2024
) -> DataFrame:
    """Simulate a write failure for one year during collection, then backfill that year.

    Report what is stored, logged and saved per season after the failure and after the recovery.
    """
    data = DataFolder(spark, data_dir)
    scratch = ScratchFolder(spark)
    output_dirs = scratch.path("catalog"), scratch.path("ledgers")
    return fail_and_recover(
        data.taxonomy_responses, data.listing_responses, *output_dirs, failing_year
    )


def rerun_collection(
    spark: SparkSession,
    data_dir: str,
    failing_year: int = 2024,
    cutoff_date: str = "2025-10-01",
) -> DataFrame:
    """Simulate a write failure for one year during collection, then rerun the job.

    The first execution processes runs that began before ``cutoff_date``, and the second the rest.
    Return row counts for each table, the fetch ledger and the year ledger after each execution.
    """
    data = DataFolder(spark, data_dir)
    scratch = ScratchFolder(spark)
    catalog_dir = scratch.path("catalog")
    ledger_dir = scratch.path("ledgers")
    ledgers = LedgerFolder(spark, ledger_dir)
    initial_responses, rerun_responses = split_runs(
        [data.taxonomy_responses, data.listing_responses], cutoff_date
    )

    def run_collection(
        execution_number: int, responses: list[DataFrame], target: CatalogStore | str
    ) -> DataFrame:
        catalog = collect_and_load(*responses, target, ledger_dir).catalog()
        ledger_counts = {
            "fetch_ledger": ledgers.fetch_errors(DEFAULT_MEDIA_TYPE).count(),
            "year_ledger": len(FailedYearLedger(ledgers, DEFAULT_MEDIA_TYPE).errors()),
        }
        count_rows = [
            {"table_name": name, "row_count": count}
            for name, count in ledger_counts.items()
        ]
        return (
            totals.count_table_rows({"stored": catalog}, DATASETS)
            .drop("state")
            .union(
                create_literal_df(
                    spark, count_rows, "table_name string, row_count long"
                )
            )
            .select(lit(execution_number).alias("start_no"), "*")
        )

    initial_counts = run_collection(
        1,
        initial_responses,
        open_store_with_failing_year(spark, catalog_dir, failing_year),
    )
    return initial_counts.union(run_collection(2, rerun_responses, catalog_dir))


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each item's most recently fetched score and classify changes against the catalog."""
    data = DataFolder(spark, data_dir)
    catalog = data.catalog
    scores = maintenance.upsert_scores(
        data.listing_records, catalog, ScratchFolder(spark).path("scores")
    )
    return classify_score_changes(scores, catalog.anime)

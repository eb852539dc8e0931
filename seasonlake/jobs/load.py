"""Load tag lists and record batches into a catalog.

Seasons, tags, items and links are inserted only if absent (first write wins). Links come from every
accepted occurrence of an item, not only the first. Detail rows are appended for every occurrence,
so jobs filter their input with :func:`get_unloaded_rows` first.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seasonlake.catalog import DATASETS, Catalog, CatalogStore
from seasonlake.operators import merge, positions
from seasonlake.operators.batches import ValidatedBatches
from seasonlake.operators.normalize import CHILD_DATASETS
from seasonlake.session import run_concurrently
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.tag_lists import read_tag_lists, tag_entries, tag_list_problems
from seasonlake.storage.scratch import ScratchFolder, materialize
from seasonlake.storage.store import Transaction

RECORD_TARGETS = ("seasons", "anime", *CHILD_DATASETS, "quarantine")

# Origin for batches passed directly to the loader. Jobs that build their own batches log them
# under a different origin, since run IDs and load IDs can collide.
LANDED_RECORDS = "records"


@dataclass(frozen=True)
class LoadOptions:
    """Options for merging batches.

    ``targets`` selects the datasets to populate, e.g. to backfill just one; ``anime`` implies
    ``seasons``. ``distinct_details`` inserts a detail row only if no identical row exists.
    If ``reject_whole_batches`` is false, only the malformed records are rejected.
    """

    targets: Collection[str] = RECORD_TARGETS
    distinct_details: bool = False
    reject_whole_batches: bool = True

    def __post_init__(self) -> None:
        unknown_targets = set(self.targets) - set(RECORD_TARGETS)
        if unknown_targets:
            raise ValueError(f"records cannot be loaded into {sorted(unknown_targets)}")


FULL_LOAD = LoadOptions()


def validate(
    df: DataFrame,
    scratch: ScratchFolder,
    options: LoadOptions = FULL_LOAD,
    *,
    may_repeat: bool = True,
    by_year: bool = False,
) -> ValidatedBatches:
    """Validate ``df`` and stage only the fields required by ``options.targets``."""
    fields = [
        field for name, (field, _) in CHILD_DATASETS.items() if name in options.targets
    ]
    keep_raw = "anime" in options.targets or "quarantine" in options.targets
    return ValidatedBatches.validate(
        df, scratch, fields, keep_raw=keep_raw, may_repeat=may_repeat, by_year=by_year
    )


def compute_new_rows(
    catalog: Catalog, batches: ValidatedBatches, options: LoadOptions = FULL_LOAD
) -> dict[str, DataFrame]:
    """Compute the rows to insert into each target dataset from ``batches``."""
    reject_whole_batches = options.reject_whole_batches
    get_accepted = (
        ValidatedBatches.accepted
        if reject_whole_batches
        else ValidatedBatches.well_formed
    )
    accepted_df = get_accepted(batches)
    with_duplicates_df = get_accepted(batches.with_repeats())
    new_seasons_df = merge.find_new_seasons(catalog.seasons, batches.log)

    def build_target_df(target: str) -> DataFrame:
        if target == "seasons":
            return new_seasons_df
        if target == "anime":
            new_row_ids = merge.find_new_item_row_ids(
                batches.narrow(catalog.items()), with_duplicates_df
            )
            return merge.new_items(
                batches.with_ids(new_row_ids),
                catalog.seasons.unionByName(new_seasons_df),
            )
        if target == "quarantine":
            return batches.rejected() if reject_whole_batches else batches.malformed()
        _, build_rows = CHILD_DATASETS[target]
        if target == "anime_tags" or options.distinct_details:
            return merge.find_new_rows(
                batches.narrow(catalog.dataset(target)), build_rows(with_duplicates_df)
            )
        return build_rows(accepted_df)

    required_targets = (
        {*options.targets, "seasons"} if "anime" in options.targets else options.targets
    )
    targets = [name for name in RECORD_TARGETS if name in required_targets]
    target_dfs = run_concurrently(
        new_seasons_df.sparkSession,
        [partial(build_target_df, name) for name in targets],
    )
    return dict(zip(targets, target_dfs, strict=True))


def merge_batches(
    transaction: Transaction,
    batches: ValidatedBatches,
    options: LoadOptions = FULL_LOAD,
    *,
    origin: str = LANDED_RECORDS,
    tags: DataFrame | None = None,
) -> None:
    """Append new rows from ``batches`` and the tag list entries ``tags``, and log the batches."""
    catalog = Catalog(transaction.base.read)
    new_rows_by_table = {}
    if not batches.is_empty():
        new_rows_by_table = compute_new_rows(catalog, batches, options)
        new_rows_by_table["batch_log"] = batches.log.withColumn("origin", lit(origin))
        new_rows_by_table["position_log"] = batches.stretches.withColumn(
            "origin", lit(origin)
        )
    if tags is not None:
        new_rows_by_table["taxonomy"] = merge.find_new_tags(catalog.taxonomy, tags)
    transaction.append(new_rows_by_table)


def load_batches(
    store: CatalogStore,
    df: DataFrame,
    options: LoadOptions = FULL_LOAD,
    *,
    origin: str = LANDED_RECORDS,
    tags: DataFrame | None = None,
) -> DataFrame:
    """Load occurrences and optional tag list entries in one commit, and return the batch log.

    All input is validated before writing, and a failure leaves the catalog unchanged. Only landed
    records can contain duplicate rows, so the duplicate check is skipped for any other ``origin``.
    """
    with ScratchFolder(store.spark) as scratch, store.transaction() as transaction:
        batches = validate(df, scratch, options, may_repeat=origin == LANDED_RECORDS)
        merge_batches(transaction, batches, options, origin=origin, tags=tags)
    return transaction.written("batch_log")


def collect_tags(responses_df: DataFrame, ledgers: LedgerFolder) -> DataFrame:
    """Return the entries of the landed tag lists, logging failures to ``tag_list_errors``."""
    tag_lists_df = materialize(read_tag_lists(responses_df))
    ledgers.write("tag_list_errors", tag_list_problems(tag_lists_df))
    return tag_entries(tag_lists_df)


def load_tags(store: CatalogStore, entries_df: DataFrame) -> None:
    """Insert new tags. Existing tags are never updated."""
    with store.transaction() as transaction:
        existing_df = transaction.base.read("taxonomy")
        transaction.append({"taxonomy": merge.find_new_tags(existing_df, entries_df)})


def load_seasons(store: CatalogStore, df: DataFrame) -> None:
    """Assign an ID to each new ``year`` and ``season`` in ``df``, without reading any records."""
    with store.transaction() as transaction:
        transaction.append(
            {"seasons": merge.find_new_seasons(transaction.base.read("seasons"), df)}
        )


def import_catalog(store: CatalogStore, source: Catalog) -> None:
    """Append all rows from another catalog unchanged."""
    with store.transaction() as transaction:
        transaction.append({name: source.dataset(name) for name in DATASETS})


def get_unloaded_rows(
    store: CatalogStore, df: DataFrame, origin: str = LANDED_RECORDS
) -> DataFrame:
    """Return the rows not yet loaded from ``origin``, based on logs committed with the data.

    Late-arriving rows are then accepted or rejected independently of the rest of their batch.
    """
    current_version = store.current()
    if not current_version.writes.get("position_log"):
        return df
    return positions.filter_unlogged_rows(
        df, current_version.read("position_log").filter(col("origin") == origin)
    )


def get_batch_log(store: CatalogStore, origin: str = LANDED_RECORDS) -> DataFrame:
    """Return the catalog's batch log entries for ``origin``."""
    return store.read("batch_log").filter(col("origin") == origin).drop("origin")


def load_by_year(
    store: CatalogStore,
    df: DataFrame,
    options: LoadOptions = FULL_LOAD,
    *,
    years_per_commit: int = 1,
    aligned_to: int = 2000,
) -> None:
    """Load historical data in commits of whole listing years, in ascending order.

    The input is read and validated once. On restart, the job resumes after the last commit. Commit
    boundaries are aligned to the year ``aligned_to``, so years are grouped consistently across
    restarts. Each item keeps its first occurrence from the earliest commit that contains it.
    """
    if years_per_commit < 1:
        raise ValueError("a commit holds at least one year")
    with ScratchFolder(store.spark) as scratch:
        batches = validate(get_unloaded_rows(store, df), scratch, options, by_year=True)
        year_groups = groupby(
            sorted(batches.years), lambda year: (year - aligned_to) // years_per_commit
        )
        for _, years in year_groups:
            with store.transaction() as transaction:
                merge_batches(transaction, batches.of_years(list(years)), options)

"""Fault injection drills to verify on real storage that failed loads lose or duplicate no data."""

from collections.abc import Collection, Mapping
from contextlib import suppress
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from seasonlake.catalog import Catalog, CatalogStore
from seasonlake.functions.frames import create_values_df
from seasonlake.jobs.collect import collect_and_load, recover_failed_years
from seasonlake.jobs.failed_years import FailedYearLedger
from seasonlake.jobs.load import load_by_year
from seasonlake.model import DEFAULT_MEDIA_TYPE, DEFAULT_YEARS, SEASON_KEY
from seasonlake.operators.totals import compute_season_totals
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.listings import explode_seasons
from seasonlake.storage.store import Transaction, Version


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing all error handlers, so no cleanup runs."""


class _FaultInjectingTransaction(Transaction):
    def __init__(self, base: Version, fail_condition: Column, error: BaseException):
        super().__init__(base)
        self._is_doomed = fail_condition
        self._error = error

    def write(
        self, tables: Mapping[str, DataFrame], replace: Collection[str] = ()
    ) -> None:
        if (
            "batch_log" in tables
            and not tables["batch_log"].filter(self._is_doomed).isEmpty()
        ):
            super().write(dict(islice(tables.items(), len(tables) // 2)))
            raise self._error
        super().write(tables, replace)


class _FaultInjectingStore(CatalogStore):
    """Raises ``error`` after writing half a commit's tables if a batch meets ``fail_condition``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fail_condition: Column,
        error: BaseException,
    ):
        super().__init__(spark, root)
        self._doom = fail_condition, error

    def begin(self) -> Transaction:
        return _FaultInjectingTransaction(self.current(), *self._doom)


def open_store_with_failing_year(
    spark: SparkSession, catalog_dir: str, year: int
) -> CatalogStore:
    """Open a catalog store in which every write containing batches for ``year`` fails midway."""
    error = OSError("the drill broke off this write")
    return _FaultInjectingStore(spark, catalog_dir, col("year") == year, error)


def kill_and_resume(
    df: DataFrame, catalog_dir: str, stop_year: int
) -> dict[str, Catalog]:
    """Load year by year, crash during the first commit at or after ``stop_year``, and restart.

    The two runs share only the catalog directory. Returns the catalog snapshots visible to readers
    after the crash (``stopped``) and after the restart (``resumed``).
    """
    spark = df.sparkSession
    with suppress(_SimulatedCrash):
        load_by_year(
            _FaultInjectingStore(
                spark, catalog_dir, col("year") >= stop_year, _SimulatedCrash()
            ),
            df,
        )
    store = CatalogStore(spark, catalog_dir)
    catalog_after_crash = store.catalog()
    load_by_year(store, df)
    return {"stopped": catalog_after_crash, "resumed": store.catalog()}


def fail_and_recover(
    taxonomy_responses: DataFrame,
    listing_responses: DataFrame,
    catalog_dir: str,
    ledger_dir: str,
    failing_year: int,
    years: tuple[int, int] = DEFAULT_YEARS,
) -> DataFrame:
    """Ingest year by year with a write failure injected for ``failing_year``, then recover it.

    Returns each season's catalog totals, error ledger status and saved record count for the
    ``failed`` and ``recovered`` phases.
    """
    spark = listing_responses.sparkSession
    failing_store = open_store_with_failing_year(spark, catalog_dir, failing_year)
    store = CatalogStore(spark, catalog_dir)
    failure_ledger = FailedYearLedger(
        LedgerFolder(spark, ledger_dir), DEFAULT_MEDIA_TYPE
    )

    def summarize_phase(phase: str) -> DataFrame:
        saved_by_season = failure_ledger.saved(*range(years[0], years[1] + 1)).groupBy(
            SEASON_KEY
        )
        count_cols = ["saved_records", "items", "tag_links", "schedule_rows"]
        return (
            explode_seasons(create_values_df(spark, "phase", [phase]), years)
            .join(compute_season_totals(store.catalog()), SEASON_KEY, "left")
            .join(
                saved_by_season.agg(count("record").alias("saved_records")),
                SEASON_KEY,
                "left",
            )
            .select(
                "phase",
                *SEASON_KEY,
                isnotnull("items").alias("has_season"),
                col("year").isin(list(failure_ledger.errors())).alias("year_logged"),
                *(zeroifnull(name).alias(name) for name in count_cols),
            )
        )

    collect_and_load(
        taxonomy_responses,
        listing_responses,
        failing_store,
        ledger_dir,
        years,
        by_year=True,
    )
    after_failure_df = summarize_phase("failed")
    recover_failed_years(store, ledger_dir)
    return after_failure_df.unionByName(summarize_phase("recovered"))

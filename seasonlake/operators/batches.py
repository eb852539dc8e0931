"""Batch validation. A single malformed record causes its whole batch to be rejected."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from seasonlake.functions.dates import season_index
from seasonlake.functions.skew import SkewAwareLookup, can_broadcast
from seasonlake.model import (
    BATCH_KEY,
    LISTING_KEY,
    OCCURRENCE_KEY,
    PAGE_KEY,
    QUARANTINE,
)
from seasonlake.operators.positions import build_position_log
from seasonlake.operators.records import is_well_formed, parse_records
from seasonlake.storage.scratch import ScratchFolder, materialize


def to_occurrences(records: DataFrame) -> DataFrame:
    """Convert records of *one* media type to loader input: one load per run, page 1 by default."""
    paged = records if "page" in records.columns else records.withColumn("page", lit(1))
    return paged.withColumnRenamed("run_id", "load_id").select(
        *OCCURRENCE_KEY, "record"
    )


def batch_partition_columns() -> list[Column]:
    """Return the columns that split a skewed batch: page, and position bucket for oversized pages."""
    return [col("page"), floor(col("pos") / 100)]


def _summarize_position_buckets(staged: DataFrame, may_repeat: bool) -> DataFrame:
    """Aggregate each position bucket of a page for the batch log, position log and deduplication."""
    is_malformed = isnotnull("reason")
    occurrences = staged.withColumn("is_record", is_malformed | is_well_formed())
    duplicates = array()
    if may_repeat:
        occurrences = occurrences.groupBy(OCCURRENCE_KEY).agg(
            *(min_by(name, "row_id").alias(name) for name in ("reason", "is_record")),
            F.min("row_id").alias("first_id"),
            count("*").alias("copies"),
        )
        duplicates = collect_list(when(col("copies") > 1, struct("pos", "first_id")))
    return build_position_log(
        occurrences,
        count_if("is_record").alias("records"),
        count_if(is_malformed).alias("bad_records"),
        F.min(when(is_malformed, struct("page", "pos", "reason"))).alias("first_error"),
        duplicates.cast("array<struct<pos: int, first_id: long>>").alias("repeats"),
    )


def _build_batch_log(position_buckets: DataFrame) -> DataFrame:
    return position_buckets.groupBy(BATCH_KEY).agg(
        F.sum("records").alias("records"),
        F.sum("bad_records").alias("bad_records"),
        F.min("first_error")["reason"].alias("error"),
        F.sum(size("repeats")).alias("repeats"),
    )


@dataclass(frozen=True)
class ValidatedBatches:
    """Validated occurrences and a ``log`` with one row per batch, including empty batches.

    The log holds each batch's ``records`` and ``bad_records`` counts and its first ``error``.
    ``stretches`` holds the position buckets from :func:`build_position_log`. ``years`` holds the
    number of ``records``, duplicated keys (``repeats``) and ``rejected`` batches per listing year.
    ``repeated`` identifies the first ``staged`` row for each duplicated occurrence key.
    """

    staged: DataFrame
    stretches: DataFrame
    log: DataFrame
    years: Mapping[int, Row]
    repeated: SkewAwareLookup | None = None

    @classmethod
    def validate(
        cls,
        occurrences: DataFrame,
        scratch: ScratchFolder,
        fields: Sequence[str] = (),
        *,
        keep_raw: bool = True,
        may_repeat: bool = True,
        by_year: bool = False,
    ) -> ValidatedBatches:
        """Parse ``occurrences`` once into ``scratch``, so later steps read only the columns they need.

        ``fields`` is passed to :func:`parse_records`. Records are not shuffled: each gets a
        ``row_id``, and duplicates are detected by key and filtered on read. With ``by_year``, the
        staged data is partitioned by year so that :meth:`of_years` can prune partitions.
        """
        parsed = parse_records(occurrences.select(*OCCURRENCE_KEY, "record"), *fields)
        with_row_ids = parsed.withColumn("row_id", monotonically_increasing_id())
        staged = scratch.materialize(
            with_row_ids if keep_raw else with_row_ids.drop("record"),
            ["year"] if by_year else [],
        )
        position_buckets = scratch.materialize(
            _summarize_position_buckets(staged, may_repeat)
        )
        log = scratch.materialize(_build_batch_log(position_buckets))
        totals = [F.sum(name).alias(name) for name in ("records", "repeats")]
        yearly_summary = log.groupBy("year").agg(
            *totals, count("error").alias("rejected")
        )
        totals_by_year = {row.year: row for row in yearly_summary.collect()}
        batches = cls(staged, position_buckets, log.drop("repeats"), totals_by_year)
        if not (duplicate_count := batches._total("repeats")):
            return batches
        duplicate_keys = position_buckets.select(*BATCH_KEY, "page", inline("repeats"))
        return replace(
            batches,
            repeated=SkewAwareLookup(duplicate_keys, OCCURRENCE_KEY, duplicate_count),
        )

    def _once(self, df: DataFrame) -> DataFrame:
        if self.repeated is None:
            return df
        if not self.repeated.is_small:
            return df.dropDuplicates(OCCURRENCE_KEY)
        joined = self.repeated.join(df, "left", spread_by=["row_id"])
        return joined.filter(coalesce("first_id", "row_id") == col("row_id")).drop(
            "first_id"
        )

    def with_repeats(self) -> ValidatedBatches:
        """Return a copy that skips the cost of deduplication, for steps unaffected by duplicates."""
        return replace(self, repeated=None)

    def of_years(self, years: Collection[int]) -> ValidatedBatches:
        if set(years) == set(self.years):
            return self
        year_filter = col("year").isin(list(years))
        tables = (
            table.filter(year_filter)
            for table in (self.staged, self.stretches, self.log)
        )
        return ValidatedBatches(
            *tables, {year: self.years[year] for year in years}, self.repeated
        )

    def _total(self, metric: str) -> int:
        return sum(totals[metric] for totals in self.years.values())

    @property
    def _rejected_batches(self) -> SkewAwareLookup:
        rejected = self.log.filter(isnotnull("error")).select(BATCH_KEY)
        return SkewAwareLookup(rejected, BATCH_KEY, self._total("rejected"))

    def is_empty(self) -> bool:
        return not self.years

    def with_ids(self, row_ids: DataFrame) -> DataFrame:
        """Return the occurrences whose ``row_id`` is in ``row_ids``, avoiding a sort-merge join."""
        spark = row_ids.sparkSession
        if not can_broadcast(spark, self._total("records")):
            row_ids = materialize(row_ids)
            if not can_broadcast(spark, row_ids.count()):
                return self.staged.join(
                    row_ids.hint("shuffle_hash"), "row_id", "left_semi"
                )
        return self.staged.join(broadcast(row_ids), "row_id", "left_semi")

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Prefilter ``stored_df``, keeping at least the rows whose ``anime_id`` is in these batches.

        This lets a small load filter a large catalog during the scan, without shuffling it.
        """
        if not can_broadcast(stored_df.sparkSession, self._total("records")):
            return stored_df
        anime_ids = self.staged.select(col("mal_id").alias("anime_id"))
        return stored_df.join(broadcast(anime_ids), "anime_id", "left_semi")

    def well_formed(self) -> DataFrame:
        return self._once(self.staged.filter(is_well_formed()))

    def malformed(self) -> DataFrame:
        return self._once(self.staged.filter(isnotnull("reason"))).select(
            QUARANTINE.names
        )

    def accepted(self) -> DataFrame:
        """Return the occurrences of batches with no malformed records."""
        return self._by_verdict(self.staged.filter(is_well_formed()), "left_anti")

    def rejected(self) -> DataFrame:
        """Return the raw occurrences of rejected batches. Malformed records have a ``reason``."""
        records = self.staged.filter(isnotnull("record"))
        return self._by_verdict(records, "left_semi").select(QUARANTINE.names)

    def _by_verdict(self, df: DataFrame, how: str) -> DataFrame:
        return self._once(
            self._rejected_batches.join(df, how, spread_by=batch_partition_columns())
        )


def get_valid_listing_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return the parsed records of listings, of any media type, with no malformed records."""
    parsed = materialize(
        parse_records(records.select(*PAGE_KEY, "record"), *fields).drop("record")
    )
    invalid_listings = parsed.filter(isnotnull("reason")).select(LISTING_KEY).distinct()
    well_formed = parsed.filter(is_well_formed())
    return SkewAwareLookup(invalid_listings, LISTING_KEY).join(
        well_formed, "left_anti", spread_by=["page"]
    )


def load_errors(batch_log: DataFrame) -> DataFrame:
    """Build the error log: a ``DB_HANDLER`` row per rejected batch, a ``YEAR`` row per affected year.

    The rejected records themselves are stored in the quarantine table.
    """
    rejected = batch_log.filter(isnotnull("error")).drop("origin")
    yearly_errors = rejected.groupBy("load_id", "year").agg(
        lit("all").alias("season"),
        F.sum("records").alias("records"),
        F.sum("bad_records").alias("bad_records"),
        min_by("error", season_index("season")).alias("error"),
    )
    return rejected.select(lit("DB_HANDLER").alias("type"), "*").unionByName(
        yearly_errors.select(lit("YEAR").alias("type"), "*")
    )

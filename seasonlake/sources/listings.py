"""Assemble paginated season listings from landed responses.

Page 1 gives a listing's expected page count. A later page with no successful response, or with a
JSON null body, is *skipped* and the rest is kept. A listing is *unusable* if page 1 has no page
count or if an expected page that was not skipped has no ``data`` array.

Validation runs on a small summary of each page. Response bodies are only grouped or joined by
page, so a very long listing does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from seasonlake.functions.frames import explode_values, union_all
from seasonlake.functions.skew import SkewAwareLookup, explode_range
from seasonlake.functions.urls import build_page_url, build_season_path
from seasonlake.model import LISTING_KEY, PAGE_KEY, SEASON_KEY, SEASONS
from seasonlake.sources.attempts import is_ok_response
from seasonlake.sources.pages import (
    PayloadType,
    is_delivered,
    summarize_pages,
    page_records,
)
from seasonlake.storage.scratch import materialize


def select_listings(
    responses: DataFrame, media_types: Sequence[str], years: tuple[int, int]
) -> DataFrame:
    """Filter responses to ``media_types`` and the inclusive range ``years``."""
    return responses.filter(
        col("media_type").isin(*media_types) & col("year").between(*years)
    )


def explode_seasons(rows: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Explode each row into one per ``year`` and ``season`` in the inclusive range ``years``."""
    first, last = years
    if first > last:
        raise ValueError(f"the first year {first} is after the last year {last}")
    return rows.withColumn("year", explode(sequence(lit(first), lit(last)))).withColumn(
        "season", explode_values(SEASONS)
    )


def season_coverage(
    responses: DataFrame, media_type: str, years: tuple[int, int]
) -> DataFrame:
    """Return the path, landed page count and attempt count for each run and expected season."""
    key_cols = ["run_id", *SEASON_KEY]
    runs = responses.filter(col("media_type") == media_type).select("run_id").distinct()
    landed_counts = (
        select_listings(responses, [media_type], years)
        .select(*key_cols, "page", "attempt")
        .distinct()
        .groupBy(key_cols)
        .agg(count_distinct("page").alias("landed_pages"), count("*").alias("attempts"))
    )
    return (
        explode_seasons(runs, years)
        .join(landed_counts, key_cols, "left")
        .select(
            *key_cols, build_season_path().alias("path"), "landed_pages", "attempts"
        )
        .fillna(0, ["landed_pages", "attempts"])
    )


def validate_listings(summaries: DataFrame) -> DataFrame:
    """Return one row per listing with its ``page_count`` and a ``usable`` flag.

    ``opened`` is true if page 1 has a successful response. ``last_delivered`` is the highest page
    with a non-null payload, and ``first_broken`` is the lowest such page with no ``data`` array.
    """
    page = col("page")
    is_malformed = is_delivered() & (col("payload") != PayloadType.RECORDS)
    listings = summaries.groupBy(LISTING_KEY).agg(
        bool_or((page == 1) & isnotnull("attempt")).alias("opened"),
        F.max(when(page == 1, col("page_count"))).alias("page_count"),
        F.max(when(is_delivered(), page)).alias("last_delivered"),
        F.min(when((page >= 1) & is_malformed, page)).alias("first_broken"),
    )
    has_malformed_page = (col("first_broken") <= col("page_count")).eqNullSafe(True)
    return listings.withColumn("usable", isnotnull("page_count") & ~has_malformed_page)


def _last_useful_page() -> Column:
    """Return the reported page count, capped at the last delivered page."""
    return when(isnotnull("page_count"), least("page_count", "last_delivered"))


def _explode_page_range(listings: DataFrame, first: int, last: Column) -> DataFrame:
    bounds = listings.select(*LISTING_KEY, "page_count", last.alias("last"))
    pages = explode_range(bounds, "page", first, col("last"))
    return pages.select(*LISTING_KEY, col("page").cast("int"), "page_count")


def expected_pages(responses: DataFrame) -> DataFrame:
    """Return each listing's expected pages and their URLs, based on the page count in page 1."""
    first_pages = summarize_pages(
        responses.filter((col("page") == 1) & is_ok_response())
    )
    pages = _explode_page_range(first_pages, 1, col("page_count"))
    return pages.select(*PAGE_KEY, build_page_url().alias("url"))


def listing_progress(summaries: DataFrame) -> DataFrame:
    """Count how many of each listing's expected pages were delivered, malformed ones included."""
    listings = validate_listings(summaries)
    delivered_counts = (
        _explode_page_range(listings, 1, _last_useful_page())
        .join(summaries.filter(is_delivered()), PAGE_KEY, "left_semi")
        .groupBy(LISTING_KEY)
        .count()
    )
    return listings.join(delivered_counts, LISTING_KEY, "left").select(
        *LISTING_KEY,
        col("page_count").try_cast("int").alias("needed_pages"),
        coalesce("count", lit(0)).cast("int").alias("answered_pages"),
        (col("count") == col("page_count")).eqNullSafe(True).alias("complete"),
    )


@dataclass(frozen=True)
class CollectedListings:
    """Landed responses with their page summaries and listing validation results."""

    responses: DataFrame
    outlines: DataFrame
    listings: DataFrame

    @classmethod
    def of(cls, responses: DataFrame) -> CollectedListings:
        summaries = materialize(summarize_pages(responses))
        return cls(responses, summaries, validate_listings(summaries))

    def only(self, listing_keys: DataFrame) -> CollectedListings:
        """Filter the collection to ``listing_keys``, which must not contain duplicates."""
        lookup = SkewAwareLookup(listing_keys.select(LISTING_KEY), LISTING_KEY)
        return CollectedListings(
            lookup.join(self.responses, "left_semi", spread_by=["page"]),
            self.outlines,
            self.listings.join(listing_keys, LISTING_KEY, "left_semi"),
        )

    def usable_listings(self) -> DataFrame:
        return self.listings.filter("usable")

    def kept_pages(self) -> DataFrame:
        """Return the page summaries of usable listings, each with its listing's ``page_count``."""
        expected = _explode_page_range(self.usable_listings(), 1, _last_useful_page())
        return expected.join(
            self.outlines.filter(is_delivered()).drop("page_count"), PAGE_KEY
        )

    def skipped_pages(self) -> DataFrame:
        """Return the pages that are missing from usable listings."""
        return self._undelivered_pages(self.usable_listings())

    def records(self) -> DataFrame:
        """Return the records of usable listings, with a null record for each empty page."""
        return page_records(self.responses, self.kept_pages())

    def failures(self) -> DataFrame:
        """Build the fetch error ledger, with exactly one row per missing page or unusable listing.

        A missing page has type ``paginate`` and its URL. An unusable listing has type ``path``,
        its path and page 0. Later pages are reported as missing only if page 1 was valid.
        """
        first_page_valid = ~col("first_broken").eqNullSafe(1)
        failed_first_pages = self.listings.filter(~col("opened")).withColumn(
            "page", lit(1)
        )
        missing = union_all(
            [
                failed_first_pages,
                self._undelivered_pages(self.listings.filter(first_page_valid)),
            ]
        )
        unusable = self.listings.filter(col("opened") & ~col("usable"))
        error_message = when(
            isnull("page_count"), "page 1 gives no page count"
        ).otherwise(format_string("page %d has no data array", "first_broken"))
        return union_all(
            [
                missing.select(
                    *PAGE_KEY,
                    lit("paginate").alias("type"),
                    lit("").alias("path"),
                    build_page_url().alias("url"),
                    lit("no attempt delivered the page").alias("error"),
                ),
                unusable.select(
                    *LISTING_KEY,
                    lit(0).alias("page"),
                    lit("path").alias("type"),
                    build_season_path().alias("path"),
                    lit("").alias("url"),
                    error_message.alias("error"),
                ),
            ]
        )

    def _undelivered_pages(self, listings: DataFrame) -> DataFrame:
        expected = _explode_page_range(listings, 2, col("page_count")).select(PAGE_KEY)
        return expected.join(
            self.outlines.filter(is_delivered()), PAGE_KEY, "left_anti"
        )

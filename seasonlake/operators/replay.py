"""Replay failed fetches: determine what to retry and what the retries recovered.

A failed page after the first is a *page* target. A failed first page or an unusable listing is a
*season* target, because the listing's other pages were never requested or cannot be trusted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from seasonlake.functions.dates import parse_four_digit_year
from seasonlake.functions.frames import union_all
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.functions.urls import (
    build_page_url,
    build_season_path,
    url_page,
    extract_url_path,
)
from seasonlake.model import ATTEMPT_KEY, LISTING_KEY, PAGE_KEY, SEASON_KEY, SEASONS
from seasonlake.session import run_concurrently
from seasonlake.sources.listings import CollectedListings
from seasonlake.sources.pages import PayloadType, page_records
from seasonlake.storage.scratch import materialize

_RUN_SEASON_KEY = ["run_id", *SEASON_KEY]
_TARGET_KEY = [*_RUN_SEASON_KEY, "target"]


def parse_fetch_errors(fetch_errors: DataFrame) -> DataFrame:
    """Parse ``year``, ``season`` and ``page`` (0 for the whole season) from each fetch error.

    ``problem`` is ``unreadable_file`` or ``unreadable_entry`` when parsing fails.
    """
    is_page_error = col("type").eqNullSafe("paginate")

    def get_path_segment(index: int) -> Column:
        """Return a path segment, skipping the API version that URLs have but ``path`` omits."""
        url_segment = get(split(extract_url_path("url"), "/"), index + 1)
        return when(is_page_error, url_segment).otherwise(
            get(split("path", "/"), index)
        )

    page = when(is_page_error, url_page("url"))
    parsed_errors = fetch_errors.select(
        "run_id",
        "type",
        "path",
        "url",
        "unreadable",
        parse_four_digit_year(get_path_segment(2)).alias("year"),
        get_path_segment(3).alias("season"),
        when(page > 1, page).otherwise(0).alias("page"),
    )
    is_valid = isnotnull("year") & col("season").isin(*SEASONS).eqNullSafe(True)
    problem = when(col("unreadable"), "unreadable_file").when(
        ~is_valid, "unreadable_entry"
    )
    return parsed_errors.withColumn("problem", problem).drop("unreadable")


def get_parse_failures(parsed_errors: DataFrame) -> DataFrame:
    return parsed_errors.filter(isnotnull("problem")).select(
        "run_id", "problem", "type", "path", "url"
    )


def get_replay_targets(parsed_errors: DataFrame) -> DataFrame:
    """Return distinct targets with their ``scope``; a season supersedes its pages within a run."""
    requests = (
        parsed_errors.filter(isnull("problem"))
        .select(*_RUN_SEASON_KEY, "page")
        .distinct()
    )
    seasons = requests.filter(col("page") == 0)
    pages = requests.filter(col("page") > 0).join(seasons, _RUN_SEASON_KEY, "left_anti")
    return seasons.withColumn("scope", lit("season")).unionByName(
        pages.withColumn("scope", lit("page"))
    )


def filter_requested_responses(
    responses: DataFrame, requests: DataFrame, max_requests: int
) -> DataFrame:
    """Return the responses that match a request, twice if requested by both page and season.

    ``max_requests`` is an upper bound on the row count of ``requests``.
    """
    lookup = SkewAwareLookup(
        requests.select(*_RUN_SEASON_KEY, col("page").alias("target")),
        _TARGET_KEY,
        max_requests,
    )
    candidate_targets = array_distinct(array("page", lit(0)))
    exploded = responses.withColumn("target", explode(candidate_targets))
    return lookup.join(exploded, "left_semi", spread_by=["page"]).drop("target")


@dataclass(frozen=True)
class Replay:
    """Parsed fetch errors (``routed``) matched with their retry responses.

    ``outcomes`` has one row per page that the replay needs, and one with page 0 per season that
    remains unusable. ``attempt`` identifies the response that recovered a page, or is null.
    """

    responses: DataFrame
    routed: DataFrame
    outcomes: DataFrame

    @classmethod
    def of(
        cls,
        fetch_errors: DataFrame,
        responses: DataFrame,
        media_type: str,
        scopes: Collection[str] = ("page", "season"),
    ) -> Replay:
        """Replay the targets in the given ``scopes``, parsing only their response bodies."""
        parsed_errors = materialize(parse_fetch_errors(fetch_errors))

        def find_targets() -> DataFrame:
            scoped_targets = get_replay_targets(parsed_errors).filter(
                col("scope").isin(*scopes)
            )
            return materialize(scoped_targets.withColumn("media_type", lit(media_type)))

        def parse_responses() -> CollectedListings:
            scope = when(col("page") == 0, "season").otherwise("page")
            requests = parsed_errors.filter(isnull("problem") & scope.isin(*scopes))
            media_responses = responses.filter(col("media_type") == media_type)
            return CollectedListings.of(
                filter_requested_responses(
                    media_responses, requests, parsed_errors.count()
                )
            )

        targets, collected = run_concurrently(
            parsed_errors.sparkSession, [find_targets, parse_responses]
        )
        season_targets = targets.filter(col("scope") == "season")
        season_listings = collected.listings.join(
            season_targets, LISTING_KEY, "left_semi"
        )
        refetched = replace(collected, listings=season_listings)
        unusable = season_targets.join(
            collected.usable_listings(), LISTING_KEY, "left_anti"
        )
        seasons = union_all(
            [refetched.kept_pages(), refetched.skipped_pages(), unusable]
        )

        # Page targets need no pagination metadata, and a missing data key means an empty page.
        usable_responses = collected.outlines.filter(
            col("payload").isin(PayloadType.RECORDS, PayloadType.NO_DATA_KEY)
        )
        pages = targets.filter(col("scope") == "page").join(
            usable_responses, PAGE_KEY, "left"
        )

        outcomes = union_all([seasons.withColumn("scope", lit("season")), pages])
        outcomes = materialize(outcomes.select(*ATTEMPT_KEY, "all_objects", "scope"))
        return cls(collected.responses, parsed_errors, outcomes)

    def records(self) -> DataFrame:
        """Return the recovered records with their ``scope``, plus a null record per empty page."""
        return page_records(self.responses, self.outcomes.filter(isnotnull("attempt")))

    def residual(self, batch_log: DataFrame) -> DataFrame:
        """Return one row per unresolved ``problem``, given the log of the recovered batches.

        ``url`` or ``path`` identifies what still needs fetching; ``error`` explains why a batch
        was rejected.
        """
        is_season = col("page") == 0
        unrecovered = self.outcomes.filter(isnull("attempt")).withColumns(
            {
                "problem": when(is_season, "season").otherwise("page"),
                "path": when(is_season, build_season_path()),
                "url": when(~is_season, build_page_url()),
            }
        )
        rejected = batch_log.filter(isnotnull("error")).withColumns(
            {"run_id": col("load_id"), "problem": lit("rejected")}
        )
        unreadable = self.routed.filter(col("problem") == "unreadable_entry").select(
            "run_id", lit("unreadable").alias("problem"), "path", "url"
        )
        return (
            union_all([unrecovered, rejected, unreadable])
            .select("run_id", "problem", *SEASON_KEY, "page", "path", "url", "error")
            .fillna(0, "page")
        )

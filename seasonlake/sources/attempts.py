"""Reduce a log of fetch attempts to one response per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from seasonlake.functions.frames import union_all
from seasonlake.functions.json import parse_typed
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.model import schema
from seasonlake.storage.scratch import materialize

# The collector gives up on a request after this many attempts, so later responses are ignored.
MAX_ATTEMPTS = 5


def is_ok_response() -> Column:
    """Check for status 200 within the attempt limit. Success also requires a valid JSON body."""
    return (col("attempt") <= MAX_ATTEMPTS) & (col("status") == 200)


def with_valid_attempt(responses_df: DataFrame, condition: Column) -> DataFrame:
    """Add ``valid_attempt``: the attempt number where ``condition`` holds and the body is JSON."""
    parsed_body = parse_typed(responses_df, when(condition, col("body")), schema())
    valid_attempt = when(
        parsed_body.settled | parsed_body.document.exists(), col("attempt")
    )
    return parsed_body.rows.select(
        *responses_df.columns, valid_attempt.alias("valid_attempt")
    )


def get_first_successful_responses(
    responses_df: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Return each request's ``outcome``, and the ``attempt`` and ``body`` of its first success.

    The outcome is ``answered``, or ``exhausted`` with a null attempt and body.
    """
    outcome = when(count("valid_attempt") > 0, "answered").otherwise("exhausted")
    return (
        with_valid_attempt(responses_df, is_ok_response())
        .groupBy(*request_key)
        .agg(
            outcome.alias("outcome"),
            F.min("valid_attempt").alias("attempt"),
            min_by("body", "valid_attempt").alias("body"),
        )
    )


def split_runs(
    log_dfs: Sequence[DataFrame], cutoff_date: str
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each attempt log into runs with any fetch before ``cutoff_date`` and all other runs."""
    fetches_df = union_all(log_df.select("run_id", "fetched_at") for log_df in log_dfs)
    early_fetches_df = fetches_df.filter(
        col("fetched_at") < lit(cutoff_date).cast("timestamp_ntz")
    )
    early_runs = SkewAwareLookup(
        materialize(early_fetches_df.select("run_id").distinct()), ["run_id"]
    )
    return tuple(
        [early_runs.join(log_df, how, spread_by=["fetched_at"]) for log_df in log_dfs]
        for how in ("left_semi", "left_anti")
    )

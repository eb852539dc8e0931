"""Column expressions for air dates and seasons, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    length,
    lit,
    make_dt_interval,
    struct,
    when,
)

from seasonlake.model import SEASONS

_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(T{_HOUR_MINUTE}:[0-5][0-9](Z|[+-]{_HOUR_MINUTE})?)?\z"
)


def utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm:ss[Z|+hh:mm]]`` to a UTC ``timestamp_ntz``, or null if invalid.

    A missing time defaults to midnight, and a missing offset defaults to UTC.
    """
    sign = when(text.substr(20, 1) == "-", -1).otherwise(1)
    minutes = text.substr(21, 2).cast("int") * 60 + text.substr(24, 2).cast("int")
    offset = when(length(text) == 25, sign * minutes).otherwise(0)
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    return when(
        text.rlike(_ISO_DATE_PATTERN), local_time - make_dt_interval(mins=offset)
    )


def utc_year(text: Column) -> Column:
    return F.year(utc_time(text))


def in_utc_year(text: Column, year: int) -> Column:
    """Check whether a date string falls in ``year`` in UTC.

    An offset shifts a date by less than a day, so a string range filter is applied first. This
    enables Parquet row group pruning and avoids parsing most rows.
    """
    in_range = (text >= f"{year - 1:04d}-12-31") & (text < f"{year + 1:04d}-01-02")
    return in_range & (utc_year(text) == year)


def clock_hour(text: Column) -> Column:
    """Extract the hour from a strict ``HH:mm`` string, or null for any other format."""
    return when(text.rlike(rf"\A{_HOUR_MINUTE}\z"), text.substr(1, 2).cast("int"))


def parse_four_digit_year(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def season_index(season: Column | str) -> Column:
    """Return the season's calendar index, from 0 (winter) to 3 (fall)."""
    season = col(season) if isinstance(season, str) else season
    return (array_position(lit(list(SEASONS)), season) - 1).cast("int")


def arrival_order() -> Column:
    """Build a record's arrival sort key: load, year, season in calendar order, page, position."""
    return struct(
        "load_id", "year", season_index("season").alias("season"), "page", "pos"
    )

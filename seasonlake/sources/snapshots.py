"""Read snapshot files: ``{year: {season: {"data": [records]}}}``, one file per run.

Each file is a single JSON value, so large files are split into chunks and parsed in parallel. New
snapshots are written as JSON Lines instead; see :mod:`seasonlake.jobs.snapshots`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    forall,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    when,
)

from seasonlake.functions.dates import parse_four_digit_year
from seasonlake.functions.json import (
    explode_members,
    explode_records,
    file_members,
    get_member_json,
    parse_members,
    strip_string_markers,
)
from seasonlake.model import SEASONS
from seasonlake.sources.large_files import WILDCARD_KEY, CHUNK_BYTES, split_large_files

# Entry schema without record fields. Non-object elements are parsed as null or populate the
# corrupt record column, ``odd``.
_SKELETON_SCHEMA = "data array<struct<>>, odd string"


def read_snapshots(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse the snapshots in ``files`` into one row per record, empty listing or ``problem``.

    A corrupt file yields only an error row. An entry with an invalid year, an invalid season or no
    ``data`` array yields an error row without affecting the rest of the file. ``piece_bytes`` is
    the approximate chunk size that a task parses at a time and does not affect the result.
    """
    snapshots = files.filter(col("kind") == "snapshot")
    chunks = split_large_files(
        snapshots, [WILDCARD_KEY, WILDCARD_KEY, "data"], piece_bytes
    )
    parsed = file_members(chunks, "content", "years").select(
        "run_id", "first_pos", isnull("years").alias("is_corrupt"), "years"
    )
    years = explode_members(parsed, "years", "year_key", "seasons").withColumns(
        {
            "has_seasons": col("seasons").startswith("{"),
            "seasons": parse_members(col("seasons")),
        }
    )
    entry = when(col("entry").startswith("{"), col("entry"))
    parsed_entry = from_json(
        entry, _SKELETON_SCHEMA, {"columnNameOfCorruptRecord": "odd"}
    )
    entries = explode_members(years, "seasons", "season", "entry").select(
        "*", inline_outer(array(parsed_entry))
    )

    year = parse_four_digit_year(col("year_key"))
    matches_schema = isnull("odd")
    has_data = when(matches_schema, isnotnull("data")).otherwise(
        get_member_json("entry", "data").startswith("[")
    )
    error_code = (
        when(col("is_corrupt"), "corrupt_file")
        .when(isnull("year_key"), None)
        .when(year.isNull() | ~col("has_seasons").eqNullSafe(True), "bad_year")
        .when(isnull("season"), None)
        .when(~col("season").isin(*SEASONS), "bad_season")
        .when(~has_data.eqNullSafe(True), "no_data_array")
    )
    validated = entries.select(
        "run_id",
        "year_key",
        year.alias("year"),
        "season",
        error_code.alias("problem"),
        "first_pos",
        when(error_code.isNull(), col("entry")).alias("entry"),
        (matches_schema & forall("data", isnotnull)).alias("all_objects"),
    )
    # Every chunk of a skipped entry has the same error, so report it only for the first chunk.
    should_report = (col("first_pos") == 0) | (col("problem") == "corrupt_file")
    filtered = validated.filter(
        when(isnull("problem"), isnotnull("season")).otherwise(should_report)
    )
    return (
        explode_records(filtered, "entry", "all_objects")
        .withColumns(
            {
                "pos": col("first_pos") + col("pos"),
                "record": strip_string_markers("record"),
            }
        )
        .drop("first_pos")
    )


def snapshot_records(snapshots: DataFrame) -> DataFrame:
    """Return the records from :func:`read_snapshots`, with a null record for each empty listing."""
    return snapshots.filter(isnull("problem")).select(
        "run_id", "year", "season", "pos", "record"
    )


def snapshot_problems(snapshots: DataFrame) -> DataFrame:
    """Return the corrupt files and skipped entries from :func:`read_snapshots`."""
    return snapshots.filter(isnotnull("problem")).select(
        "run_id", "year_key", "season", "problem"
    )

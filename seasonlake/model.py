"""Constants, keys and table schemas of the catalog.

A *listing* is the paginated result that one collector run fetched for a media type, year and season.
A *record* is the JSON text of one anime (an *item*) as returned in a listing, and an *occurrence*
is a record at a given position in a load. The occurrences of one load, year and season form a *batch*.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEASONS = ("winter", "spring", "summer", "fall")
MEDIA_TYPES = ("tv", "ova", "ona", "movie")
TAG_KINDS = ("genres", "explicit_genres", "themes", "demographics")
COMPANY_KINDS = ("studios", "producers")

# Default parameters for collector runs and reports.
DEFAULT_MEDIA_TYPE = "tv"
DEFAULT_YEARS = (2023, 2025)
HISTORY_YEARS = (2000, 2025)
DEFAULT_REPORT_YEAR = 2024
DEFAULT_THEME = "Isekai"

SEASON_KEY = ["year", "season"]
LISTING_KEY = ["run_id", "media_type", *SEASON_KEY]
PAGE_KEY = [*LISTING_KEY, "page"]
ATTEMPT_KEY = [*PAGE_KEY, "attempt"]
BATCH_KEY = ["load_id", *SEASON_KEY]
OCCURRENCE_KEY = [*BATCH_KEY, "page", "pos"]
TAG_KEY = ["kind", "tag_id"]

BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTING_RESPONSES = schema(
    run_id=LONG,
    url=TEXT,
    year=INT,
    season=TEXT,
    media_type=TEXT,
    page=INT,
    attempt=INT,
    fetched_at=TIMESTAMP_NTZ,
    status=INT,
    body=TEXT,
)
TAXONOMY_RESPONSES = schema(
    run_id=LONG, kind=TEXT, attempt=INT, fetched_at=TIMESTAMP_NTZ, status=INT, body=TEXT
)
LISTING_RECORDS = schema(
    load_id=LONG,
    year=INT,
    season=TEXT,
    page=INT,
    pos=INT,
    fetched_at=TIMESTAMP_NTZ,
    record=TEXT,
)
SAVED_FILES = schema(run_id=LONG, kind=TEXT, content=TEXT)
STOP_WORDS = schema(word=TEXT)

SEASON_ROWS = schema(id=LONG, year=INT, season=TEXT)
TAXONOMY = schema(mal_id=LONG, kind=TEXT, name=TEXT, url=TEXT, count=LONG)
ANIME = schema(
    mal_id=LONG,
    season_id=LONG,
    url=TEXT,
    approved=INT,
    title=TEXT,
    title_english=TEXT,
    title_japanese=TEXT,
    aired_json=TEXT,
    rating=TEXT,
    season=TEXT,
    year=INT,
    broadcast_json=TEXT,
    studios_json=TEXT,
    genres_json=TEXT,
    explicit_genres_json=TEXT,
    themes_json=TEXT,
    demographics_json=TEXT,
    score=DOUBLE,
    scored_by=LONG,
    source=TEXT,
)
ANIME_TAGS = schema(anime_id=LONG, kind=TEXT, tag_id=LONG)
ANIME_COMPANIES = schema(
    anime_id=LONG, kind=TEXT, company_id=LONG, type=TEXT, name=TEXT, url=TEXT
)
ANIME_AIRED_SCHEDULE = schema(
    anime_id=LONG, aired_from=TEXT, aired_to=TEXT, string_text=TEXT
)
ANIME_BROADCAST = schema(
    anime_id=LONG, day=TEXT, time=TEXT, timezone=TEXT, string_text=TEXT
)

QUARANTINE = schema(
    load_id=LONG, year=INT, season=TEXT, page=INT, pos=INT, record=TEXT, reason=TEXT
)
BATCH_LOG = schema(
    origin=TEXT,
    load_id=LONG,
    year=INT,
    season=TEXT,
    records=LONG,
    bad_records=LONG,
    error=TEXT,
)
# Occurrences passed to the loader, as one bitmask per position bucket (``stretch``) of a page.
POSITION_LOG = schema(
    origin=TEXT,
    load_id=LONG,
    year=INT,
    season=TEXT,
    page=INT,
    stretch=INT,
    positions=LONG,
)

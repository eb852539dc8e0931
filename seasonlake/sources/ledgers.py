"""Readers and writers for error ledgers.

Collector runs save their errors as one JSON array per file. Jobs in this library write JSON Lines
instead, with one subfolder per ledger, so that tasks can read and write in parallel. The replay
job reads both formats.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, posexplode_outer
from pyspark.sql.types import StructType

from seasonlake.functions.frames import create_empty_df, union_all
from seasonlake.functions.json import JsonNode, file_elements
from seasonlake.model import LONG, TEXT, schema
from seasonlake.sources.large_files import CHUNK_BYTES, split_large_files
from seasonlake.sources.saved_files import LEDGER_KINDS, read_saved_files
from seasonlake.storage.paths import SharedPath

_ENTRY_SCHEMA = schema(
    type=TEXT, path=TEXT, url=TEXT, year=TEXT, error=TEXT, message=TEXT
)
_FETCH_REQUEST_SCHEMA = schema(
    run_id=LONG, media_type=TEXT, type=TEXT, path=TEXT, url=TEXT
)


def read_error_files(
    files: DataFrame,
    kinds: Sequence[str] = LEDGER_KINDS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Parse the error files in ``files`` into one row per entry, with a common schema.

    ``entry`` holds the full element with all its keys. A file that is not a valid JSON array
    yields a single row with ``unreadable`` set to true. ``piece_bytes`` is the approximate chunk
    size that a task parses at a time and does not affect the result.
    """
    chunks = split_large_files(files.filter(col("kind").isin(*kinds)), [], piece_bytes)
    elements = file_elements(chunks, "content", "entries").select(
        "run_id",
        "kind",
        "first_pos",
        isnull("entries").alias("unreadable"),
        posexplode_outer("entries").alias("pos", "entry"),
    )
    entry = JsonNode(col("entry"))
    data = entry["data"]
    has_data = data.is_object() | (data.exists() & ~data.is_null())
    return (
        elements.filter(col("unreadable") | isnotnull("pos"))
        .withColumn("pos", col("first_pos") + col("pos"))
        .withColumns(
            {"texts": entry.cast(_ENTRY_SCHEMA.simpleString()), "has_data": has_data}
        )
        .select("run_id", "kind", "pos", "texts.*", "has_data", "entry", "unreadable")
    )


def get_error_entries(error_files: DataFrame) -> DataFrame:
    return error_files.filter(~col("unreadable")).drop("unreadable")


def get_unreadable_files(error_files: DataFrame) -> DataFrame:
    return error_files.filter("unreadable").select("run_id", "kind")


class LedgerFolder:
    """A folder of error ledgers, where jobs record everything they failed to load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = SharedPath(spark, path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the ledger ``name``, even if ``df`` is empty, and read it back."""
        df.write.json(str(self._folder / name), mode="overwrite", encoding="UTF-8")
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append to a ledger that persists across runs."""
        df.write.json(str(self._folder / name), mode="append", encoding="UTF-8")

    def read(self, name: str, row_schema: StructType) -> DataFrame:
        """Read the ledger ``name``, or return an empty DataFrame if it does not exist."""
        path = self._folder / name
        if not path.exists():
            return create_empty_df(self.spark, row_schema)
        return self.spark.read.schema(row_schema).json(str(path))

    def parts(self, name: str) -> list[str]:
        """List the names of the ledgers nested under ``name``."""
        return (self._folder / name).names("*")

    def fetch_errors(self, media_type: str) -> DataFrame:
        """Return the collector and job fetch errors that have this ``media_type`` or none.

        As in :func:`read_error_files`, a malformed file or line is flagged as ``unreadable``.
        """
        files = read_saved_files(self.spark, str(self._folder))
        collector_errors = read_error_files(files, ["fetch_errors"])
        job_errors = self.read("fetch_errors", _FETCH_REQUEST_SCHEMA).withColumns(
            {"kind": lit("fetch_errors"), "unreadable": isnull("run_id")}
        )
        return (
            union_all([collector_errors, job_errors])
            .filter(isnull("media_type") | (col("media_type") == media_type))
            .select("run_id", "kind", "type", "path", "url", "unreadable")
        )

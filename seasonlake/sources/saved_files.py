"""Read the JSON snapshot and error files saved by collector runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, isnotnull, split, substring_index

from seasonlake.functions.frames import create_empty_df
from seasonlake.functions.skew import repartition_for_parsing
from seasonlake.model import SAVED_FILES
from seasonlake.storage.paths import SharedPath

LEDGER_KINDS = ("fetch_errors", "year_errors", "replay_errors")
FILE_KINDS = ("snapshot", *LEDGER_KINDS)


def read_saved_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its ``run_id``, ``kind`` and full ``content``.

    ``path`` is a folder of UTF-8 files named ``<run_id>/<kind>.json`` or, if it ends in
    ``.parquet``, a table containing such files. The result is empty if ``path`` does not exist.
    """
    folder = SharedPath(spark, path)
    if str(folder).endswith(".parquet") and folder.exists():
        return repartition_for_parsing(
            spark.read.schema(SAVED_FILES).parquet(str(folder)), ["run_id"]
        )
    pattern = f"[0-9]*/{{{','.join(FILE_KINDS)}}}.json"
    if not folder.matches(pattern):
        return create_empty_df(spark, SAVED_FILES)
    run_folder = element_at(split("_metadata.file_path", "/"), -2)
    return (
        spark.read.text(str(folder / pattern), wholetext=True)
        .select(
            run_folder.try_cast("long").alias("run_id"),
            substring_index("_metadata.file_name", ".", 1).alias("kind"),
            col("value").alias("content"),
        )
        .filter(isnotnull("run_id"))
    )

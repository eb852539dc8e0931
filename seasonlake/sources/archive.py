"""Archives of raw records, stored as UTF-8 JSON Lines and partitioned by season."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull
from pyspark.sql.types import StructType

from seasonlake.functions.frames import create_empty_df
from seasonlake.model import INT, LONG, SEASON_KEY, TEXT, schema
from seasonlake.storage.paths import SharedPath
from seasonlake.storage.scratch import materialize


@dataclass(frozen=True)
class Archive:
    """An archive that keeps only the latest version of each season partition.

    ``folder_key`` lists the partition columns and ``edition`` names the version column.

    A null record marks an empty page. It is archived like any other row, so that an empty version
    still overwrites an older one and its version number is persisted.
    """

    spark: SparkSession
    path: str
    folder_key: list[str]
    edition: str
    row_schema: StructType

    def rows(self) -> DataFrame:
        """Return all archived rows, including empty-page markers."""
        if not self._exists():
            return create_empty_df(self.spark, self.row_schema)
        return (
            self.spark.read.schema(self.row_schema)
            .json(self.path)
            .select(self.row_schema.names)
        )

    def records(self) -> DataFrame:
        return self.rows().filter(isnotnull("record"))

    def editions_to_write(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest incoming version per partition, unless a newer one is archived."""

        def get_latest_versions(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy(self.folder_key).agg(F.max(self.edition).alias(alias))

        latest_df = materialize(get_latest_versions(incoming_df, self.edition))
        if not self._exists():
            return latest_df
        # The partition count is bounded by the number of seasons, so collecting the keys is safe.
        # Filtering on them as literals enables partition pruning.
        partition_key = concat_ws("/", *self.folder_key)
        incoming_keys = [key for (key,) in latest_df.select(partition_key).collect()]
        archived_df = self.rows().filter(partition_key.isin(incoming_keys))
        is_current = isnull("archived") | (col(self.edition) >= col("archived"))
        joined_df = latest_df.join(
            get_latest_versions(archived_df, "archived"), self.folder_key, "left"
        )
        return materialize(joined_df.filter(is_current).drop("archived"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``.

        Rebalancing writes a small season as one file and splits a large one across many tasks.
        """
        (
            df.select(self.row_schema.names)
            .hint("rebalance", *self.folder_key)
            .write.partitionBy(*self.folder_key)
            .option("partitionOverwriteMode", "dynamic")
            .json(self.path, mode="overwrite", encoding="UTF-8")
        )

    def _exists(self) -> bool:
        return SharedPath(self.spark, self.path).exists()


def open_batch_archive(spark: SparkSession, path: str) -> Archive:
    """Open the archive of the latest batch passed to the loader for each year and season."""
    row_schema = schema(
        year=INT, season=TEXT, page=INT, pos=INT, load_id=LONG, record=TEXT
    )
    return Archive(spark, str(path), SEASON_KEY, "load_id", row_schema)


def open_listing_archive(spark: SparkSession, path: str) -> Archive:
    """Open the archive of the latest usable listing for each media type and season.

    Each row includes the listing's expected page count.
    """
    row_schema = schema(
        media_type=TEXT,
        year=INT,
        season=TEXT,
        page=INT,
        pos=INT,
        run_id=LONG,
        page_count=LONG,
        record=TEXT,
    )
    return Archive(spark, str(path), ["media_type", *SEASON_KEY], "run_id", row_schema)

"""Landing zones: producers append Parquet increments, and streaming jobs consume them."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seasonlake.session import changed_settings, use_default_settings, is_local
from seasonlake.storage.paths import SharedPath

# Unbounded state outgrows the heap. RocksDB stores it on disk and checkpoints only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    path: str
    row_schema: StructType

    def add(self, df: DataFrame) -> None:
        """Write ``df`` to the landing zone as one increment, which may span multiple files.

        Files are written to a staging directory that readers ignore, which is then renamed, so a
        micro-batch never sees a partial increment. This requires atomic directory renames.
        """
        landing_dir = SharedPath(self.spark, self.path)
        increment_id = uuid4().hex
        staging_dir = landing_dir / f"_incoming-{increment_id}"
        df.select(self.row_schema.names).write.parquet(str(staging_dir))
        staging_dir.publish_as(landing_dir / f"increment-{increment_id}")

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of all existing and future increments.

        ``max_bytes`` splits a backlog into several micro-batches. It can also split an increment,
        so it is safe for the monitors but not for the loader.
        """
        SharedPath(self.spark, self.path).make_folder()
        reader = self.spark.readStream.schema(self.row_schema).option(
            "recursiveFileLookup", True
        )
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(str(self.path))


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it stops after
    processing all available data, and the next run resumes from the checkpoint.

    The number of ``state_partitions`` cannot change after the first run, so size it for future
    state growth. It defaults to the session's shuffle partitions, or the core count in local mode.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream_df.sparkSession
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    overrides = (
        {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
    )
    with changed_settings(spark, overrides), use_default_settings(spark, defaults):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
            .option("checkpointLocation", str(checkpoint_dir))
            .trigger(**trigger)
            .start()
        )

"""Read a folder of Parquet tables: landed input and a catalog exported as one table per dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake import model
from seasonlake.catalog import DATASETS, Catalog, CatalogStore
from seasonlake.functions.frames import create_empty_df
from seasonlake.functions.skew import repartition_for_parsing
from seasonlake.sources.saved_files import read_saved_files
from seasonlake.storage.paths import SharedPath

# Older catalog exports do not include this dataset.
_OPTIONAL_DATASETS = ("anime_broadcast",)


class DataFolder:
    """Reads ``<path>/<table>.parquet``, a file or a folder, with the table's declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_path(name))

    @property
    def listing_responses(self) -> DataFrame:
        return repartition_for_parsing(
            self.read("listing_responses", model.LISTING_RESPONSES), model.ATTEMPT_KEY
        )

    @property
    def replay_responses(self) -> DataFrame:
        return repartition_for_parsing(
            self.read("replay_responses", model.LISTING_RESPONSES), model.ATTEMPT_KEY
        )

    @property
    def followup_responses(self) -> DataFrame:
        return repartition_for_parsing(
            self.read("followup_responses", model.LISTING_RESPONSES), model.ATTEMPT_KEY
        )

    @property
    def taxonomy_responses(self) -> DataFrame:
        return self.read("taxonomy_responses", model.TAXONOMY_RESPONSES)

    @property
    def listing_records(self) -> DataFrame:
        return repartition_for_parsing(
            self.read("listing_records", model.LISTING_RECORDS), model.OCCURRENCE_KEY
        )

    @property
    def saved_files(self) -> DataFrame:
        return read_saved_files(self.spark, self.table_path("saved_files"))

    @property
    def stop_words(self) -> DataFrame:
        return self.read("stop_words", model.STOP_WORDS)

    @property
    def catalog(self) -> Catalog:
        """The exported catalog, read in place."""

        def read_dataset(name: str) -> DataFrame:
            schema = DATASETS[name].schema
            return (
                self.read(name, schema)
                if self._has(name)
                else create_empty_df(self.spark, schema)
            )

        return Catalog(read_dataset)

    def copy_catalog(self, root: str) -> CatalogStore:
        """Create a writable shallow clone of the exported catalog under ``root``."""
        paths = {name: self.table_path(name) for name in DATASETS if self._has(name)}
        return CatalogStore(self.spark, root, start_from=paths)

    def _has(self, dataset: str) -> bool:
        path = SharedPath(self.spark, self.table_path(dataset))
        return dataset not in _OPTIONAL_DATASETS or path.exists()


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the exported catalog from a data folder."""
    return DataFolder(spark, data_dir).catalog

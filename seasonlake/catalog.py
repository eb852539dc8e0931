"""The catalog's 14 logical tables.

Tables that share a schema are stored as one dataset partitioned by ``kind``, so a load writes the
four link tables in one pass and a report on genres reads only that partition. Operators work on
the seven physical datasets; :meth:`Catalog.table` and the SQL views expose the 14 tables by name.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from seasonlake import model
from seasonlake.functions.dates import utc_time
from seasonlake.storage.store import Table, TableStore

DATASETS = {
    "seasons": Table(model.SEASON_ROWS),
    "anime": Table(model.ANIME),
    "taxonomy": Table(model.TAXONOMY, partition_by=("kind",)),
    "anime_tags": Table(model.ANIME_TAGS, partition_by=("kind",)),
    "anime_companies": Table(model.ANIME_COMPANIES, partition_by=("kind",)),
    "anime_aired_schedule": Table(model.ANIME_AIRED_SCHEDULE),
    "anime_broadcast": Table(model.ANIME_BROADCAST),
}
DETAIL_DATASETS = ("anime_broadcast", "anime_aired_schedule", "anime_companies")

# Committed together with the catalog: rejected records and logs of all processed batches and rows.
METADATA_TABLES = {
    "quarantine": Table(model.QUARANTINE),
    "batch_log": Table(model.BATCH_LOG),
    "position_log": Table(model.POSITION_LOG),
}


@dataclass(frozen=True)
class TableMapping:
    """Maps a logical table to its dataset, ``kind`` partition and column renames."""

    dataset: str
    kind: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)

    def select_from(self, dataset_df: DataFrame) -> DataFrame:
        if self.kind is None:
            return dataset_df
        partition_df = dataset_df.filter(col("kind") == self.kind).drop("kind")
        return partition_df.withColumnsRenamed(dict(self.renamed))


TABLES = {
    "seasons": TableMapping("seasons"),
    "anime": TableMapping("anime"),
    "genres": TableMapping("taxonomy", "genres"),
    "explicit_genres": TableMapping("taxonomy", "explicit_genres"),
    "themes": TableMapping("taxonomy", "themes"),
    "demographics": TableMapping("taxonomy", "demographics"),
    "anime_genres": TableMapping("anime_tags", "genres", {"tag_id": "genre_id"}),
    "anime_explicit_genres": TableMapping(
        "anime_tags", "explicit_genres", {"tag_id": "explicit_genre_id"}
    ),
    "anime_themes": TableMapping("anime_tags", "themes", {"tag_id": "theme_id"}),
    "anime_demographics": TableMapping(
        "anime_tags", "demographics", {"tag_id": "demographic_id"}
    ),
    "anime_studios": TableMapping(
        "anime_companies", "studios", {"company_id": "studio_id"}
    ),
    "anime_producers": TableMapping(
        "anime_companies", "producers", {"company_id": "producer_id"}
    ),
    "anime_aired_schedule": TableMapping("anime_aired_schedule"),
    "anime_broadcast": TableMapping("anime_broadcast"),
}


class Catalog:
    """A catalog snapshot. ``read_dataset`` loads a dataset by name and is memoized."""

    def __init__(self, read_dataset: Callable[[str], DataFrame]):
        self.dataset = cache(read_dataset)

    @property
    def seasons(self) -> DataFrame:
        return self.dataset("seasons")

    @property
    def anime(self) -> DataFrame:
        return self.dataset("anime")

    @property
    def taxonomy(self) -> DataFrame:
        return self.dataset("taxonomy")

    @property
    def links(self) -> DataFrame:
        return self.dataset("anime_tags")

    @property
    def companies(self) -> DataFrame:
        return self.dataset("anime_companies")

    @property
    def schedule(self) -> DataFrame:
        return self.dataset("anime_aired_schedule")

    def items(self, *columns: str) -> DataFrame:
        """Select ``columns`` from ``anime``, plus ``mal_id`` as the join key ``anime_id``."""
        return self.anime.select(col("mal_id").alias("anime_id"), *columns)

    def table(self, name: str) -> DataFrame:
        """Return a logical table by name."""
        mapping = TABLES[name]
        return mapping.select_from(self.dataset(mapping.dataset))

    def register_views(self, prefix: str = "") -> None:
        """Register the 14 logical tables as temporary views for ``spark.sql``.

        An additional view, ``anime_airings``, extends the schedule with UTC ``aired_at`` and
        ``aired_year`` columns so that SQL queries use the same dates as the reports.
        """
        views = {name: self.table(name) for name in TABLES}
        views["anime_airings"] = self.schedule.withColumn(
            "aired_at", utc_time(col("aired_from"))
        ).withColumn("aired_year", year("aired_at"))
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)


class CatalogStore(TableStore):
    """Table store for a catalog directory. Creates the tables on open if they do not exist."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_from: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, root, {**DATASETS, **METADATA_TABLES}, start_from)

    def catalog(self) -> Catalog:
        """Return the latest committed snapshot, isolated from later commits."""
        return Catalog(self.current().read)


def open_catalog(spark: SparkSession, root: str, version: int | None = None) -> Catalog:
    """Open an existing catalog at the given version, defaulting to the latest."""
    if not CatalogStore.exists(spark, root):
        raise FileNotFoundError(f"there is no catalog in {root}")
    store = CatalogStore(spark, root)
    return store.catalog() if version is None else Catalog(store.version(version).read)

"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.functions.skew import repartition_for_parsing
from seasonlake.sources.tables import DataFolder

_TEXT_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}
_TASK_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table.

    Small text tables with too few files to use all cores are repartitioned.
    """
    df = spark.read.parquet(DataFolder(spark, data_dir).table_path(name))
    return (
        repartition_for_parsing(df, [_TEXT_ID_COLUMNS[name]], _TASK_BYTES)
        if name in _TEXT_ID_COLUMNS
        else df
    )

"""Stop word lists for the title word operators."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, trim

from seasonlake.functions.frames import create_values_df


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read one ``word`` per line from ``path``, defaulting to Spark's English stop words."""
    if path is None:
        return create_values_df(
            spark, "word", StopWordsRemover.loadDefaultStopWords("english")
        )
    return spark.read.text(path).select(lower(trim("value")).alias("word"))

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from seasonlake.llm.tasks import BATCH_BYTES_CONF_KEY, TEXT_BATCH_BYTES, map_texts

TEXTS, TEXT_BYTES = 100, 100_000


@pytest.mark.parametrize("chosen", [None, 3 * TEXT_BATCH_BYTES])
def test_map_texts_batches_all_rows_by_configured_or_default_size(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONF_KEY, chosen)
    texts = session.range(TEXTS, numPartitions=1).select(repeat(lit("x"), TEXT_BYTES))

    def count_batch_rows(batches):
        return (pa.record_batch({"texts": [len(batch)]}) for batch in batches)

    batch_sizes = [
        row.texts for row in map_texts(texts, count_batch_rows, "texts long").collect()
    ]
    assert sum(batch_sizes) == TEXTS
    assert max(batch_sizes) == pytest.approx(
        (chosen or TEXT_BATCH_BYTES) / TEXT_BYTES, abs=1
    )

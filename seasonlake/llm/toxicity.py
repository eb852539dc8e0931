"""Score toxicity by comparing how well toxic and non-toxic dictionaries compress a document.

The two dictionaries are fitted on a bounded sample of labelled texts. Every window of every
document is then compressed with both, without a shuffle. See
:mod:`seasonlake.llm.compression_model` for the model.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, struct, xxhash64

from seasonlake.functions.frames import union_all
from seasonlake.llm import compression_model
from seasonlake.llm.arrays import iter_text_chunks
from seasonlake.llm.columns import or_empty
from seasonlake.llm.compression_model import CompressionModel
from seasonlake.llm.tasks import map_texts, workspace

MAX_SAMPLE_TEXTS = 4_000
MAX_SAMPLE_BYTES = 12 << 20
TOXICITY_THRESHOLD = 0.5

_CHUNK_BYTES = 1 << 20


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_texts: int = MAX_SAMPLE_TEXTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> CompressionModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels_df`` (``doc_id``, ``toxic``).

    Each class is sampled by hash, up to ``sample_texts`` complete texts and ``sample_bytes`` bytes.
    Duplicate texts and rows count once, and are toxic if any duplicate is labelled toxic. Rows with
    a null ID, text or label are skipped. If either class is missing, the model scores everything 0.
    """
    text = or_empty("text")
    text_hash = xxhash64(text).alias("text_hash")
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    with workspace(docs_df.sparkSession) as scratch:
        labelled_df = scratch.materialize(
            docs_df.filter(col("text").isNotNull())
            .select("doc_id", text_hash, octet_length(text).alias("bytes"))
            .join(valid_labels_df.distinct(), "doc_id")
            .groupBy("text_hash", "bytes")
            .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
        )
        eligible_df = labelled_df.filter(col("bytes") <= sample_bytes)
        candidates_df = union_all(
            eligible_df.filter(col("toxic") == label)
            .orderBy("text_hash")
            .limit(sample_texts)
            for label in (0, 1)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy("text_hash")
        )
        sampled_df = candidates_df.withColumn("so_far", cumulative_bytes).filter(
            col("so_far") <= sample_bytes
        )
        sample = (
            docs_df.select("doc_id", text, text_hash)
            .join(broadcast(sampled_df), ["doc_id", "text_hash"])
            .select("text_hash", "toxic", "text")
            .distinct()
            .toArrow()
            .sort_by("text_hash")
        )
        toxic_fraction = labelled_df.agg(avg("toxic")).first()[0]
    is_toxic = sample["toxic"].to_numpy() == 1
    return compression_model.fit(
        sample["text"].combine_chunks(), is_toxic, toxic_fraction
    )


def score(docs_df: DataFrame, model: CompressionModel) -> DataFrame:
    """Return ``doc_id``, toxicity probability ``score``, ``n_windows`` and ``n_flagged_windows``.

    The full text is scored without truncation; other columns are ignored. Null or empty text has no
    windows and gets the model's lowest score. Rows are processed independently, so null document
    IDs and duplicate rows are preserved, and empty input produces empty output.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), or_empty("text"))
    schema = "doc_id long, score double, n_windows long, n_flagged_windows long"
    return map_texts(texts_df, partial(_score_batches, model), schema)


def drop_toxic(
    docs_df: DataFrame, model: CompressionModel, cutoff: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``cutoff``, preserving all columns."""
    texts_df = docs_df.select(struct("*").alias("row"), or_empty("text"))
    filtered_df = map_texts(
        texts_df, partial(_filter_batches, model, cutoff), texts_df.select("row").schema
    )
    return filtered_df.select("row.*")


def _score_batches(
    model: CompressionModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, limit=_CHUNK_BYTES):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], **model.judge(chunk["text"])._asdict()}
        )


def _filter_batches(
    model: CompressionModel, cutoff: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, limit=_CHUNK_BYTES):
        yield chunk.select(["row"]).filter(model.judge(chunk["text"]).score < cutoff)

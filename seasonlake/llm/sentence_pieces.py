"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

The model file is read once on the driver and serialized with the tasks, so executors do not need
a local copy. See :mod:`seasonlake.llm.piece_model` for the algorithm.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, transform, when
from sentencepiece import SentencePieceProcessor

from seasonlake.llm.arrays import iter_text_chunks
from seasonlake.llm.columns import or_empty
from seasonlake.llm.piece_model import SentencePieceModel
from seasonlake.llm.tasks import map_texts
from seasonlake.storage.paths import SharedPath

_CHUNK_BYTES = 1 << 20

# Reuse the model and its internal caches across tasks on the same Python worker.
_load_model = lru_cache(maxsize=1)(SentencePieceModel)


def encode(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without BOS/EOS tokens or sampling.

    Null or empty text produces no tokens, and text is never truncated. Rows are processed
    independently, so null document IDs and duplicate rows are preserved, and empty input produces
    empty output. Other columns are ignored.
    """
    batch_func = partial(
        _encode_batches, _read_file_bytes(docs_df.sparkSession, model_path), False
    )
    return map_texts(_select_texts(docs_df), batch_func, "doc_id long, ids array<int>")


def encode_and_decode(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Like :func:`encode`, but also decode the token IDs into ``decoded`` in the same pass."""
    batch_func = partial(
        _encode_batches, _read_file_bytes(docs_df.sparkSession, model_path), True
    )
    return map_texts(
        _select_texts(docs_df),
        batch_func,
        "doc_id long, ids array<int>, decoded string",
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Null or out-of-vocabulary token IDs decode to
    the unknown token. Sequences are never truncated. Rows are processed independently, so null
    document IDs and duplicate rows are preserved, and empty input produces empty output. Other
    columns are ignored.
    """
    serialized = _read_file_bytes(encoded_df.sparkSession, model_path)
    processor = SentencePieceProcessor(model_proto=serialized)
    max_id = processor.get_piece_size() - 1
    unk_id = processor.unk_id()
    ids = transform(
        "ids", lambda id_: when(id_.between(0, max_id), id_).otherwise(unk_id)
    )
    ids_df = encoded_df.select(
        col("doc_id").cast("long"),
        coalesce(ids, array()).cast("array<int>").alias("ids"),
    )
    return map_texts(
        ids_df, partial(_decode_batches, serialized), "doc_id long, text string"
    )


def _read_file_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path or a URI accessible to Spark."""
    return (
        SharedPath(spark, path).read_bytes()
        if "://" in str(path)
        else Path(path).read_bytes()
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), or_empty("text"))


def _encode_batches(
    serialized: bytes, and_decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, limit=_CHUNK_BYTES):
        model = _load_model(serialized)
        # A document's epochs are adjacent in a data mix, so deduplicate to tokenize it only once.
        texts = chunk["text"].dictionary_encode()
        ids = model.encode(texts.dictionary)
        columns = {"doc_id": chunk["doc_id"], "ids": ids.take(texts.indices)}
        if and_decode:
            columns["decoded"] = model.decode(ids).take(texts.indices)
        yield pa.record_batch(columns)


def _decode_batches(
    serialized: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * _CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            text = _load_model(serialized).decode(chunk["ids"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

"""Configuration shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from seasonlake.llm import toxicity
from seasonlake.llm.compression_model import CompressionModel
from seasonlake.llm.mixing import MixConfig, cycled_weights
from seasonlake.llm.tables import read_table

MIX_CONFIG = MixConfig(cycled_weights([5, 2, 1]), volume=1.5, max_epochs=2)
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold in ``num_folds`` excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> CompressionModel:
    """Train on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), labels_df)


def get_tokenizer_model_path(model_dir: str | None = None) -> str:
    """Return the SentencePiece model path under ``model_dir`` (default: ``$TOKENIZER_DIR``)."""
    return f"{model_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"

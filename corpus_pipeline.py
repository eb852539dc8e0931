"""Build a tokenised training mix from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve the columns of ``docs`` and
update ``n_chars`` when the text changes. Every stage reads texts of any length without truncation,
accepts extra columns with any names, and returns an empty result for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from seasonlake.llm import (
    jaccard,
    line_dedup,
    mixing,
    sentence_pieces,
    settings,
    toxicity,
)
from seasonlake.llm.tables import read_table
from seasonlake.session import build_session
from seasonlake.storage.scratch import ScratchFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result and ids may be null. Null
    or empty text gets the lowest score. Rows scoring exactly at the threshold are dropped.
    """
    return toxicity.drop_toxic(docs, settings.train_toxicity_model(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source, without dropping any documents.

    Duplicate documents and rows count as one page, and null sources form their own group. Null text
    stays null, boilerplate-only text becomes empty, and lines exactly at the threshold are kept.
    """
    return _apply_rewritten_text(
        line_dedup.drop_boilerplate(_prepare_rewrite_input(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, and a pair exactly at the similarity threshold is a match. Rows
    with no words or a null id are never clustered and are all kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget, emitting a document once per epoch that includes it.

    Documents with no words are dropped, and the one that exceeds the budget is truncated to fit.
    Null sources form their own group, ids may be null, and duplicate rows get equal allocations.
    """
    return _apply_rewritten_text(
        mixing.mix_documents(_prepare_rewrite_input(docs), settings.MIX_CONFIG)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text.

    Null or empty text yields no tokens. Null document ids and duplicate rows are preserved.
    """
    tokens = sentence_pieces.encode_and_decode(
        docs, settings.get_tokenizer_model_path()
    )
    return tokens.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage, so losing an executor recomputes only
    part of one stage. Intermediate output is deleted as soon as the next stage's is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchFolder(spark)
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def _prepare_rewrite_input(docs: DataFrame) -> DataFrame:
    """Select the rewrite operators' inputs, nesting the full row to avoid column name clashes."""
    return docs.select("doc_id", "text", "source", struct("*").alias("original"))


def _apply_rewritten_text(rewritten_df: DataFrame) -> DataFrame:
    original_schema = rewritten_df.schema["original"].dataType
    row = col("original").withField("text", col("text"))
    if "n_chars" in original_schema.names:
        length = F.length("text").cast(original_schema["n_chars"].dataType)
        is_unchanged = col("text").eqNullSafe(col("original.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("original.n_chars")).otherwise(length)
        )
    return rewritten_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)

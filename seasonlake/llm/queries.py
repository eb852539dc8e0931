"""Predefined queries that each apply one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from seasonlake.llm import (
    divergence,
    embedding_dedup,
    fill_in_middle,
    html_extraction,
    jaccard,
    language_model,
    licenses,
    line_dedup,
    mixing,
    quality,
    sentence_pieces,
    toxicity,
)
from seasonlake.llm.settings import (
    LANGUAGE_MODEL_FOLDS,
    MIX_CONFIG,
    TOXICITY_FOLDS,
    is_held_out,
    get_tokenizer_model_path,
    train_toxicity_model,
)
from seasonlake.llm.tables import read_table


def mix_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a data mix 1.5 times the size of the corpus."""
    return mixing.allocate_words(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the one to keep in each cluster."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag the 20% held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_flagged_windows",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = language_model.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes, with their positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many pages of the same source."""
    cleaned = line_dedup.drop_boilerplate(
        read_table(spark, data_dir, "documents"), site="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokens = sentence_pieces.encode_and_decode(
        read_table(spark, data_dir, "documents"), get_tokenizer_model_path()
    )
    id_list = array_join(col("ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(id_list, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term distribution divergence between sources, and each one's top 50 overused terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill-in-the-middle split points, with checksums of the transformed and restored text."""
    stored_docs = fill_in_middle.store(read_table(spark, data_dir, "documents"))
    return fill_in_middle.compute_digests(fill_in_middle.transform(stored_docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the fixed rules and the outlier test for its language and source."""
    return quality.judge(read_table(spark, data_dir, "documents"))

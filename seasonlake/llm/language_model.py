"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) and score documents with it.

In the Chinese restaurant process representation, each context word is a restaurant whose customers
are the words that follow it. Every table adds a customer to a shared parent restaurant with a
uniform base distribution. Seating arrangements are drawn by Gibbs sampling, and predictive
probabilities are averaged over several samples.

Nothing is pruned, subsampled or broadcast: the model has a row for every bigram and word in the
corpus. Each task emits a bigram once regardless of its frequency, so frequent bigrams do not become
hot keys (see :mod:`seasonlake.llm.bigram_tasks`). Each step is materialized to shared storage and
seeded so that task retries are deterministic.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from seasonlake.functions.frames import union_all
from seasonlake.llm import bigram_tasks as tasks
from seasonlake.llm.batched import sharded_lookup
from seasonlake.llm.bigram_tasks import BlockLayout, SamplerConfig, ModelTotals
from seasonlake.llm.columns import or_empty
from seasonlake.llm.tasks import map_batches, map_cogroups, map_groups, workspace
from seasonlake.session import use_default_settings
from seasonlake.storage.scratch import ScratchFolder, materialize

# Upper bound on the average amount of input text per block of bigrams.
BLOCK_BYTES = 14 << 20
# Grow the grid before the block size, so that even a modest corpus gets good parallelism.
_SMALL_BLOCK_BYTES = 1 << 20
_MAX_GRID_SIDE = 8
# Upper bounds on the average number of model rows plus lookup keys per task.
_PAIRS_PER_SHARD = 3 << 20
_WORDS_PER_SHARD = 1 << 19
# Cogroup chunks with their lookup results in this many sequential parts to limit shuffle disk usage.
_SCORING_PARTS = 3
_REPEATED_PAIR_COLUMNS = ["receiver", "keys", "contexts", "words", "customers"]
# A fast codec that also compresses arrays of small numbers.
_PARQUET_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class BigramModel(NamedTuple):
    """A fitted model, stored as two ordinary DataFrames that can be saved, loaded and queried.

    Words are identified by their ``xxhash64``. ``pairs`` holds the ``context``, ``word``,
    ``customers`` and ``weight`` of every observed bigram. ``words`` holds each ``word`` with its
    ``count``, ``total``, and ``backoffs`` and ``chances`` arrays with one entry per Gibbs sample.
    The null word represents any out-of-vocabulary word.
    A word w follows u with probability weight(u, w) / total(u) + mean(backoffs(u) * chances(w)).
    """

    pairs: DataFrame
    words: DataFrame


class _GibbsSample(NamedTuple):
    seating: DataFrame
    masses: DataFrame
    totals: ModelTotals
    folder: ScratchFolder


def fit(
    docs: DataFrame,
    output_folder: ScratchFolder,
    config: SamplerConfig = SamplerConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> BigramModel:
    """Fit a model on the ``text`` column of ``docs`` and write its tables to ``output_folder``.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. The
    result is deterministic for the same rows, config and block size. A null or empty text yields
    only the end token, duplicate rows each count, and texts are never truncated. Other columns are
    ignored. Empty input yields a model in which every token is unknown and has probability 1.
    """
    with _scratch_workspace(docs.sparkSession) as scratch:
        return _fit(
            _build_chunks(docs, lit(True), scratch), output_folder, config, block_bytes
        )


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Score each row of ``docs`` with a model fitted on the same or a different corpus.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
    probability under an add-0.1 unigram (``base_score``) and under the model (``score``), and the
    model's ``perplexity``. Texts are tokenized as in :func:`fit`. Duplicate rows are each scored,
    IDs may be null, other columns are ignored, and empty input yields an empty result.
    """
    with _scratch_workspace(docs.sparkSession) as scratch:
        return _score(_build_chunks(docs, lit(False), scratch), model, scratch)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    config: SamplerConfig = SamplerConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run :func:`fit` on the rows where ``is_training`` is true, then :func:`score` all rows."""
    with _scratch_workspace(docs.sparkSession) as scratch:
        chunks = _build_chunks(docs, is_training, scratch)
        return _score(chunks, _fit(chunks, scratch, config, block_bytes), scratch)


@contextmanager
def _scratch_workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    with use_default_settings(spark, _PARQUET_CONFIG), workspace(spark) as scratch:
        yield scratch


def _materialize_packed_rows(df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Write only a few packed rows per file, because Spark decodes thousands of rows at once."""
    return scratch.materialize(df, rows_per_file=8)


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _build_chunks(
    docs: DataFrame, is_training: Column, scratch: ScratchFolder
) -> DataFrame:
    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    texts = docs.select(col("doc_id").cast("long"), or_empty("text"), training_flag)
    chunks = map_batches(texts, tasks.cut_chunks, tasks.CHUNK_SCHEMA)
    return _materialize_packed_rows(
        chunks.withColumn("receiver", monotonically_increasing_id()), scratch
    )


def _fit(
    chunks: DataFrame,
    output_folder: ScratchFolder,
    config: SamplerConfig,
    block_bytes: int,
) -> BigramModel:
    layout = _plan_block_layout(
        _sum_columns(chunks, "training_bytes")[0] or 1, block_bytes
    )
    samples = []
    with ScratchFolder(chunks.sparkSession) as scratch, ExitStack() as sample_folders:
        counts = map_batches(
            chunks, partial(tasks.count_pairs, layout), tasks.PAIR_COUNTS_SCHEMA
        )
        blocks = _materialize_packed_rows(
            map_groups(counts, ["receiver"], tasks.build_block, tasks.BLOCK_SCHEMA),
            scratch,
        )
        counts = map_batches(
            blocks, partial(tasks.report_words, layout), tasks.WORD_COUNTS_SCHEMA
        )
        shards = _materialize_packed_rows(
            map_groups(counts, ["receiver"], tasks.build_shard, tasks.SHARD_SCHEMA),
            scratch,
        )
        repeated_pairs = map_batches(
            blocks, partial(tasks.seat_crowds, config), tasks.REPEATED_PAIRS_SCHEMA
        )
        repeated_pairs = _materialize_packed_rows(repeated_pairs, scratch)
        for sample in _run_gibbs_sweeps(repeated_pairs, shards, config, layout):
            samples.append(sample)
            sample_folders.enter_context(sample.folder)
            if len(samples) > config.samples:
                samples.pop(0).folder.close()
        model_tables = _build_pairs_table(
            blocks, repeated_pairs, samples, config
        ), _build_words_table(shards, samples, config)
        return BigramModel(*map(output_folder.materialize, model_tables))


def _plan_block_layout(training_bytes: int, block_bytes: int) -> BlockLayout:
    n_small_blocks = training_bytes / min(block_bytes, _SMALL_BLOCK_BYTES)
    grid_side = min(max(math.ceil(math.sqrt(n_small_blocks)), 2), _MAX_GRID_SIDE)
    return BlockLayout(
        grid_side, math.ceil(training_bytes / block_bytes / grid_side**2)
    )


def _run_gibbs_sweeps(
    repeated_pairs: DataFrame,
    shards: DataFrame,
    config: SamplerConfig,
    layout: BlockLayout,
) -> Iterator[_GibbsSample]:
    """Alternately resample the parent seating given all contexts, and all contexts given the parent."""
    n_words, n_singleton_tables = _sum_columns(shards, "n_words", "n_tables")
    singleton_counts = shards.select("receiver", "keys", "as_context", "as_dish")
    totals = ModelTotals(*[n_words] * 3)
    seating = repeated_pairs
    for sweep in range(config.burn_in + config.samples + 1):
        folder = ScratchFolder(repeated_pairs.sparkSession)
        seating = _materialize_packed_rows(seating, folder) if sweep else seating
        totals = totals._replace(
            tables=n_singleton_tables + _sum_columns(seating, "n_tables")[0]
        )

        emit_table_counts = partial(tasks.report_tables, layout)
        table_counts = map_batches(
            seating.select(singleton_counts.columns),
            emit_table_counts,
            tasks.TABLE_COUNTS_SCHEMA,
        )
        resample = partial(tasks.reseat_parent, config, totals, sweep)
        factors = folder.materialize(
            map_cogroups(
                singleton_counts,
                table_counts,
                "receiver",
                resample,
                tasks.FACTORS_SCHEMA,
            )
        )
        totals = totals._replace(
            parent_tables=_sum_columns(factors, "n_parent_tables")[0]
        )
        yield _GibbsSample(seating, factors.filter(isnull("receiver")), totals, folder)

        cogroup_inputs = repeated_pairs.select(_REPEATED_PAIR_COLUMNS), factors.dropna(
            subset="receiver"
        )
        resample = partial(tasks.reseat_block, config, sweep)
        seating = map_cogroups(
            *cogroup_inputs, "receiver", resample, tasks.SEATING_SCHEMA
        )


def _build_pairs_table(
    blocks: DataFrame,
    repeated_pairs: DataFrame,
    samples: list[_GibbsSample],
    config: SamplerConfig,
) -> DataFrame:
    seatings = union_all(
        sample.seating.select("receiver", "tables") for sample in samples
    )
    average_samples = partial(tasks.crowded_pairs, config)
    repeated_weights = map_cogroups(
        repeated_pairs.select(_REPEATED_PAIR_COLUMNS),
        seatings,
        "receiver",
        average_samples,
        tasks.PAIRS_SCHEMA,
    )
    return map_batches(
        blocks, partial(tasks.lone_pairs, config), tasks.PAIRS_SCHEMA
    ).union(repeated_weights)


def _build_words_table(
    shards: DataFrame, samples: list[_GibbsSample], config: SamplerConfig
) -> DataFrame:
    total = config.contexts.concentration + col("count")
    schema = "word long, count long"
    masses, backoffs, parent_probs = [], [], []
    for sample_index, sample in enumerate(samples):
        schema += f", context_{sample_index} float, dish_{sample_index} float"
        routing_columns = {"receiver": col("sender"), "sample": lit(sample_index)}
        masses.append(sample.masses.withColumns(routing_columns))
        backoffs.append(coalesce(col(f"context_{sample_index}") / total, lit(1)))
        mass = zeroifnull(f"dish_{sample_index}") + sample.totals.unseen_mass(
            config.parent
        )
        parent_probs.append(mass / (config.parent.concentration + sample.totals.tables))
    counts = shards.select("receiver", "keys", "counts")
    known_words = map_cogroups(
        counts, union_all(masses), "receiver", tasks.word_rows, schema
    )
    unknown_word = shards.sparkSession.range(1, numPartitions=1).toDF("count")
    return union_all([known_words, unknown_word]).select(
        "word",
        "count",
        total.cast("double").alias("total"),
        array(backoffs).cast("array<float>").alias("backoffs"),
        array(parent_probs).cast("array<float>").alias("chances"),
    )


def _score(chunks: DataFrame, model: BigramModel, scratch: ScratchFolder) -> DataFrame:
    n_tokens, n_words = model.words.agg(F.sum("count"), count("*") - 1).first()
    [unknown_word] = model.words.filter(isnull("word")).collect()
    summary = Row(n_tokens=n_tokens, n_words=n_words, unknown=unknown_word)
    model_params = _lookup_model_parameters(
        chunks, model, len(unknown_word.chances), scratch
    )

    def score_part(part: int) -> DataFrame:
        in_part = pmod(xxhash64("receiver"), _SCORING_PARTS) == part
        cogroup_inputs = chunks.filter(in_part), model_params.filter(in_part)
        return map_cogroups(
            *cogroup_inputs,
            "receiver",
            partial(tasks.score_chunk, summary),
            tasks.SCORES_SCHEMA,
        )

    scores = union_all(
        [materialize(score_part(part)) for part in range(_SCORING_PARTS)]
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


def _lookup_model_parameters(
    chunks: DataFrame, model: BigramModel, n_samples: int, scratch: ScratchFolder
) -> DataFrame:
    """Look up the model parameters for the words and bigrams in each chunk."""
    n_keys, n_tokens = _sum_columns(chunks, "n_keys", "n_tokens")
    sample_columns = [
        col(name)[sample_index].alias(f"{name}_{sample_index}")
        for name in ("backoffs", "chances")
        for sample_index in range(n_samples)
    ]
    known_words = model.words.dropna(subset="word")
    words = known_words.select("word", struct("count", *sample_columns).alias("values"))
    pairs = model.pairs.select("context", "word", struct("weight").alias("values"))

    def get_word_keys(batch):
        return batch["word"].to_numpy()

    def get_pair_keys(batch):
        return tasks.hash_pairs(batch["context"].to_numpy(), get_word_keys(batch))

    # The bigram lookup is the largest shuffle. Split it by word hash sign to halve peak disk usage.
    requests, lookups = chunks.select("receiver", "keys", "tokens"), []
    shards_per_sign = 1 + (pairs.count() + n_tokens) // (2 * _PAIRS_PER_SHARD)
    is_negative = col("word") < 0
    for sign_filter, shard_ids in [
        (is_negative, range(shards_per_sign)),
        (~is_negative, range(shards_per_sign, 2 * shards_per_sign)),
    ]:
        lookups += [
            sharded_lookup(
                requests,
                tasks.pairs_in,
                pairs.filter(sign_filter),
                get_pair_keys,
                2 * shards_per_sign,
                shard_ids,
            )
        ]
    requests = chunks.select("receiver", "keys")
    n_shards = 1 + (words.count() + n_keys) // _WORDS_PER_SHARD
    lookups += [
        sharded_lookup(
            requests, tasks.words_in, words, get_word_keys, n_shards, range(n_shards)
        )
    ]
    rows_per_file = 8 * chunks.count()
    return union_all(
        [scratch.materialize(lookup, rows_per_file=rows_per_file) for lookup in lookups]
    )

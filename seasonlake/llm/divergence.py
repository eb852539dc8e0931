"""Audit the divergence in term distributions between the sources of each language.

Tasks count terms with Arrow kernels and emit partial counts, so no text is shuffled and a hot
source or term costs one row per task. The merged counts are hash-partitioned by term into shards.
Each task loads one shard for a subset of sources as a matrix and computes their partial distances.

Shares (relative term frequencies) are fixed-point integers in parts per ``scale``, so every result
is exact and independent of summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from seasonlake.functions.skew import SkewAwareLookup, get_num_partitions
from seasonlake.llm import arrays
from seasonlake.llm.columns import or_empty
from seasonlake.llm.tasks import map_batches, map_groups, workspace
from seasonlake.storage.scratch import ScratchFolder, materialize

# Matches runs of non-letter ASCII characters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_GROUP = ["lang", "source"]
_TERM = [*_GROUP, "term"]
_CHUNK_BYTES = 4 << 20
# A task flushes its buffered partial counts once they reach this many rows.
_HELD_ROWS = 500_000


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary contains the terms that occur in at least ``min_documents`` documents,
    and ``smoothing`` is added to each count.

    A task compares two tiles of about ``tile_sources`` sources on about ``shard_terms`` terms.
    These two settings bound task memory and do not affect the result.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    tile_sources: int = 256
    shard_terms: int = 2_048

    def __post_init__(self):
        if min(self.smoothing, self.scale, self.tile_sources, self.shard_terms) < 1:
            raise ValueError(
                "smoothing, scale, tile_sources and shard_terms must be at least 1"
            )

    def share(self, count: Column, total_col: str) -> Column:
        """Return a term's smoothed share, rounded down, plus one. Decimals prevent overflow."""
        numerator = (count + self.smoothing).cast("decimal(19, 0)") * self.scale
        denominator = greatest(col(total_col) + self.smoothing * col("n_terms"), lit(1))
        return 1 + call_function("div", numerator, denominator)


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return rows of ``part``, ``item``, ``value`` and ``rank`` for each ``lang`` and ``source``.

    Where ``part`` is ``pair``, the items are all other sources of the language, and the value is
    the L1 distance between the two sources' shares over the vocabulary. Where it is ``term``, the
    items are the ``top_terms`` most overrepresented terms that occur in the source, and the value
    is the source's share minus the language's. Ranks start at 1 and are ordered by descending
    value, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string. A source without terms has only
    smoothed shares, and all distances are 0 for a language with an empty vocabulary. Duplicate rows
    are each counted, texts are never truncated, and other columns are ignored. Empty input produces
    empty output.
    """
    return _run_audit(term_counts(docs), config)


def audit_counts(counts: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Like :func:`audit_sources`, but takes a union of precomputed :func:`term_counts` results.

    Counts do not depend on ``config``, so each crawl can be counted once and then audited with any
    other crawls and settings. The vocabulary is filtered on document frequency across all inputs.
    Duplicate rows are summed and other columns are ignored. Empty input produces empty output.
    """
    return _run_audit(_merge_term_counts(counts), config)


def term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``count``) and ``documents`` per ``lang``, ``source`` and ``term``.

    Text is split on ``SEPARATORS`` and ASCII letters are lowercased. Every source also gets a row
    with a null term and its total document count, so that sources without terms are still listed.
    """
    df = docs.select(*map(or_empty, [*_GROUP, "text"]))
    schema = "lang string, source string, term string, count long, documents long"
    # Tasks already pre-aggregate, so repartition first to skip Spark's map-side aggregation.
    return _merge_term_counts(
        map_batches(df, _count_batches, schema).repartition(*_TERM)
    )


def _run_audit(counts: DataFrame, config: AuditConfig) -> DataFrame:
    with workspace(counts.sparkSession) as scratch:
        counts = scratch.materialize(counts)
        vocab_counts = scratch.materialize(
            _filter_to_vocabulary(counts, config, scratch)
        )
        sources = scratch.materialize(
            _compute_source_totals(counts, vocab_counts, config, scratch)
        )
        shares = (
            SkewAwareLookup(sources, _GROUP)
            .join(vocab_counts, spread_by=["term"])
            .withColumn("share", config.share(col("count"), "total"))
        )
        distances = _rank_items(
            "pair", _compute_source_distances(shares, sources, config)
        )
        terms = _rank_items("term", _find_overrepresented_terms(shares, config)).filter(
            col("rank") <= config.top_terms
        )
        return materialize(distances.union(terms))


def _merge_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_TERM).agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for chunk in arrays.iter_text_chunks(batches, limit=_CHUNK_BYTES):
        buffer.append(_count_chunk(chunk))
        if sum(map(len, buffer)) >= _HELD_ROWS:
            yield _sum_counts_by_key(pa.concat_tables(buffer), _TERM)
            buffer = []
    if buffer:
        yield _sum_counts_by_key(pa.concat_tables(buffer), _TERM)


def _sum_counts_by_key(counts: pa.Table, key: list[str]) -> pa.Table:
    groups = counts.group_by(key, use_threads=False)
    sums = groups.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns({"count_sum": "count", "documents_sum": "documents"})


def _count_chunk(chunk: pa.RecordBatch) -> pa.Table:
    """Count the terms in a chunk, grouping on dictionary indices and decoding only the result."""
    tokens = pc.split_pattern_regex(pc.ascii_lower(chunk["text"]), SEPARATORS)
    terms = pc.dictionary_encode(tokens.flatten())
    counts_by_text = (
        pa.table({"text": tokens.value_parent_indices(), "term": terms.indices})
        .filter(pc.not_equal(terms.indices, terms.dictionary.index("")))
        .group_by(["text", "term"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    lang_ids, source_ids = (
        pc.dictionary_encode(chunk[name]).indices.to_numpy() for name in _GROUP
    )
    groups = np.unique_all(lang_ids.astype(np.int64) << 32 | source_ids)
    occurrences = pa.table(
        {
            "group": np.append(
                groups.inverse_indices[counts_by_text["text"]], groups.inverse_indices
            ),
            "term": pa.chunked_array(
                [*counts_by_text["term"].chunks, pa.nulls(len(chunk), pa.int32())]
            ),
            "count": np.append(
                counts_by_text["count_all"], np.zeros(len(chunk), np.int64)
            ),
            "documents": np.ones(len(counts_by_text) + len(chunk), np.int64),
        }
    )
    counts = _sum_counts_by_key(occurrences, ["group", "term"])
    first_rows = groups.indices[counts["group"]]
    return pa.table(
        {
            **{name: chunk[name].take(first_rows) for name in _GROUP},
            "term": terms.dictionary.take(counts["term"]),
            **{name: counts[name] for name in ("count", "documents")},
        }
    )


def _filter_to_vocabulary(
    counts: DataFrame, config: AuditConfig, scratch: ScratchFolder
) -> DataFrame:
    """Filter to terms that meet ``min_documents`` in their language, and add ``lang_count``."""
    terms = counts.dropna(subset="term")
    vocabulary = scratch.materialize(
        terms.groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .filter(col("documents") >= config.min_documents)
        .drop("documents")
    )
    return SkewAwareLookup(vocabulary, ["lang", "term"]).join(
        terms.drop("documents"), spread_by=["source"]
    )


def _compute_source_totals(
    counts: DataFrame,
    vocab_counts: DataFrame,
    config: AuditConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each source's in-vocabulary ``total``, with language totals and tile/shard counts."""
    source_rows = counts.filter(isnull("term")).select(*_TERM, "count")
    combined = vocab_counts.select(source_rows.columns).union(source_rows)
    n_sources = count_if(isnull("term"))
    n_terms = count_distinct("term")
    languages = combined.groupBy("lang").agg(
        F.sum("count").alias("lang_total"),
        n_terms.alias("n_terms"),
        ceil(n_sources / config.tile_sources).alias("tiles"),
        greatest(ceil(n_terms / config.shard_terms), lit(1)).alias("shards"),
    )
    totals = combined.groupBy(_GROUP).agg(F.sum("count").alias("total"))
    return SkewAwareLookup(scratch.materialize(languages), ["lang"]).join(
        totals, spread_by=["source"]
    )


def _rank_items(part: str, items: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy(_GROUP).orderBy(desc("value"), "item"))
    return items.select(
        *_GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _find_overrepresented_terms(shares: DataFrame, config: AuditConfig) -> DataFrame:
    excess = col("share") - config.share(col("lang_count"), "lang_total")
    terms = shares.select(*_GROUP, col("term").alias("item"), excess.alias("value"))
    return terms.filter(col("value") > 0)


def _compute_source_distances(
    shares: DataFrame, sources: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute pairwise L1 distances between the sources of each language.

    Only terms that occur in a source are shuffled. One extra row per source and shard carries the
    default share for absent terms.
    """

    def explode_range(count: str) -> Column:
        return explode(sequence(lit(0), col(count) - 1))

    cell_columns = [*_TERM, "share", "n_terms", "tiles", "shard"]
    observed = shares.withColumn("shard", pmod(xxhash64("term"), "shards"))
    defaults = sources.withColumn("shard", explode_range("shards")).withColumns(
        {"term": lit(None).cast("string"), "share": config.share(lit(0), "total")}
    )
    key = ["lang", "shard", "low", "high"]
    partitioned = (
        observed.select(cell_columns)
        .union(defaults.select(cell_columns))
        .withColumn("tile", pmod(xxhash64("source"), "tiles"))
        .withColumn("partner", explode_range("tiles"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("tiles", "partner")
        .repartition(get_num_partitions(shares.sparkSession), *key)
    )
    partial_distances = map_groups(
        partitioned,
        key,
        _compute_partial_distances,
        "lang string, source string, item string, value long",
    )
    return partial_distances.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_partial_distances(cells: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the source distances between two tiles, or within one.

    Shard 0 contributes the baseline distance, which assumes every term is absent from both sources.
    Each shard then corrects that baseline for its observed terms.
    """
    has_term = cells["term"].is_valid()
    observed = cells.filter(has_term)
    source_rows = cells.filter(pc.invert(has_term)).sort_by("tile")
    source_names = source_rows["source"].combine_chunks()
    default_shares = source_rows["share"].to_numpy()
    terms = pc.dictionary_encode(observed["term"].combine_chunks())
    matrix = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    matrix[pc.index_in(observed["source"], source_names), terms.indices] = observed[
        "share"
    ]

    shard_info = source_rows.slice(0, 1).to_pylist()[0]
    baseline_weight = shard_info["n_terms"] * (shard_info["shard"] == 0) - len(
        terms.dictionary
    )
    n_low = int((source_rows["tile"].to_numpy() == shard_info["low"]).sum())
    distances = np.zeros((len(source_names), len(source_names)), np.int64)
    is_pair = np.zeros(distances.shape, bool)
    for row in range(n_low):
        other_rows = slice(
            row + 1 if shard_info["low"] == shard_info["high"] else n_low, None
        )
        distances[row, other_rows] = np.abs(matrix[other_rows] - matrix[row]).sum(
            axis=1
        )
        distances[row, other_rows] += baseline_weight * np.abs(
            default_shares[other_rows] - default_shares[row]
        )
        is_pair[row, other_rows] = True
    left_idx, right_idx = np.nonzero(is_pair | is_pair.T)
    return pa.table(
        {
            "lang": source_rows["lang"].take(left_idx),
            "source": source_names.take(left_idx),
            "item": source_names.take(right_idx),
            "value": (distances + distances.T)[left_idx, right_idx],
        }
    )

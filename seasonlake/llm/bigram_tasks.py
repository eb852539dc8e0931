"""Executor-side task functions for :mod:`seasonlake.llm.language_model`.

Work is split into three kinds of partitions, all of bounded size. Each is one row of arrays, where
``keys`` holds the partition's word hashes in ascending order and other arrays index into it:

* a *chunk* holds the tokens of a batch of documents;
* a *block* owns word pairs and their customer counts. A pair with one customer always has one
  table, so only the *seating* (table counts) of the block's repeated pairs is resampled;
* a *shard* owns words, with their totals over all blocks as a context and as a dish.

Customers, tables and dishes are the terms of the Chinese restaurant process.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row
from xxhash import xxh64_intdigest

from seasonlake.llm import arrays
from seasonlake.llm.batched import (
    ROUTING_SCHEMA,
    Inbox,
    unpack_arrays,
    deal,
    pack_row,
    iter_rows,
    build_packed_schema,
    assign_shards,
)
from seasonlake.llm.pitman_yor import MAX_EXACT_CUSTOMERS, PitmanYorParams

# Additive smoothing for the unigram baseline, applied to every word and to the unknown word.
BASE_SMOOTHING = 0.1
# Marks the start and end of a text. A space cannot collide with a real word.
BOUNDARY_TOKEN = " "

_PER_KEY_COLUMNS = ("keys", "as_context", "as_dish")
CHUNK_SCHEMA = build_packed_schema(
    "doc_ids array<long>, n_keys long, n_tokens long, training_bytes long",
    *("is_training", "lengths", "keys", "tokens"),
)
PAIR_COUNTS_SCHEMA = build_packed_schema(ROUTING_SCHEMA, "contexts", "words", "counts")
BLOCK_SCHEMA = build_packed_schema(
    "receiver long", "keys", "contexts", "words", "customers"
)
SEATING_SCHEMA = build_packed_schema(
    "receiver long, n_tables long", "tables", *_PER_KEY_COLUMNS
)
REPEATED_PAIRS_SCHEMA = build_packed_schema(
    SEATING_SCHEMA, "contexts", "words", "customers"
)
TABLE_COUNTS_SCHEMA = build_packed_schema(ROUTING_SCHEMA, *_PER_KEY_COLUMNS)
WORD_COUNTS_SCHEMA = build_packed_schema(TABLE_COUNTS_SCHEMA, "counts")
SHARD_SCHEMA = f"{WORD_COUNTS_SCHEMA}, n_words long, n_tables long"
FACTORS_SCHEMA = build_packed_schema(
    f"{ROUTING_SCHEMA}, n_parent_tables long",
    "openness",
    "chances",
    "context_masses",
    "dish_masses",
)
PAIRS_SCHEMA = "context long, word long, customers long, weight float"
SCORES_SCHEMA = """doc_id long, n_tokens long, n_known long, train_tokens long, base_score double,
    score double"""

# Odd multiplier for pair hashing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Matches Spark's xxhash64 for strings.
_spark_hash = partial(xxh64_intdigest, seed=42)


@dataclass(frozen=True)
class SamplerConfig:
    """Model priors, the number of burn-in sweeps and the number of samples to average.

    For a dish with more than ``exact_customers`` customers, the table count is drawn from the
    asymptotic form of its conditional distribution. With None, all draws are exact and take time
    quadratic in the largest count.
    """

    contexts: PitmanYorParams = PitmanYorParams(discount=0.8, concentration=10.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.6, concentration=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    exact_customers: int | None = MAX_EXACT_CUSTOMERS

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and samples must be at least 1"
            )


class BlockLayout(NamedTuple):
    """Partitioning of pairs into ``layers`` grids of ``side`` x ``side`` blocks (context by word).

    The grid limits a word's pairs to a few blocks. The layer is chosen by hashing the whole pair,
    so a skewed word is still spread over more blocks as the corpus grows.
    """

    side: int
    layers: int

    @property
    def size(self) -> int:
        """The number of blocks, which is also the number of shards."""
        return self.layers * self.side**2

    def blocks_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        layer = assign_shards(hash_pairs(contexts, words), self.layers)
        return (
            layer * self.side + contexts % self.side
        ) * self.side + words % self.side


class ModelTotals(NamedTuple):
    """Model-wide totals for one seating."""

    words: int
    tables: int
    parent_tables: int

    def unseen_mass(self, parent: PitmanYorParams) -> float:
        """Return the mass the uniform base adds to each word's parent weight, including unknown."""
        return parent.parent_mass(self.parent_tables) / (self.words + 1)


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair, preserving the sign bit of the word's hash."""
    mixed = (contexts.view(np.uint64) * _HASH_MULTIPLIER + words.view(np.uint64)) >> 1
    return mixed.view(np.int64) | (words >> 63 << 63)


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, all tokens with a boundary after each text, and the token count per text."""
    vocabulary, codes, lengths = arrays.split_words(texts)
    full_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([BOUNDARY_TOKEN], vocabulary.type)]
    )
    keys, key_idx = arrays.distinct(
        arrays.hash_strings(full_vocabulary, _spark_hash).view(np.int64)
    )
    return (
        keys,
        np.insert(key_idx[codes], arrays.lengths_to_offsets(lengths)[1:], key_idx[-1]),
        lengths + 1,
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.int32 if counts.max(initial=0) < 2**30 else np.int64)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return _downcast_counts(np.bincount(indices, values, size))


def cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in arrays.iter_text_chunks(batches):
        keys, tokens, lengths = _tokenize_texts(chunk["text"])
        is_training = chunk["is_training"].to_numpy(zero_copy_only=False)
        yield pack_row(
            n_keys=len(keys),
            n_tokens=len(tokens),
            training_bytes=(
                pc.binary_length(chunk["text"]).to_numpy()[is_training] + 1
            ).sum(),
            is_training=is_training,
            lengths=lengths,
            keys=keys,
            tokens=tokens,
        ).append_column(
            "doc_ids", pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
        )


def count_pairs(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Send each chunk's distinct training pairs, with their counts, to the blocks that own them."""
    for chunk in iter_rows(batches):
        keys, tokens = unpack_arrays(chunk, "keys", "tokens")
        tokens = tokens[np.repeat(*unpack_arrays(chunk, "is_training", "lengths"))]
        pairs, counts = np.unique_counts(
            tokens.astype(np.int64) << 32 | np.roll(tokens, 1)
        )
        pair_columns = {
            "contexts": keys[pairs.astype(np.int32)],
            "words": keys[pairs >> 32],
        }
        yield deal(
            0,
            layout.blocks_of(**pair_columns),
            **pair_columns,
            counts=_downcast_counts(counts),
        )


def build_block(rows: pa.Table) -> pa.Table:
    inbox = Inbox(rows)
    keys, key_idx = np.unique_inverse(np.append(inbox["contexts"], inbox["words"]))
    contexts, words = key_idx.reshape(2, -1)
    pairs, pair_idx = np.unique_inverse(words << 32 | contexts)
    pair_columns = {
        "contexts": pairs.astype(np.int32),
        "words": (pairs >> 32).astype(np.int32),
    }
    customers = _sum_by_index(pair_idx, inbox["counts"])
    return pack_row(
        receiver=inbox.receiver, keys=keys, **pair_columns, customers=customers
    )


def _build_seating_state(
    keys: np.ndarray, contexts: np.ndarray, words: np.ndarray, tables: np.ndarray
) -> dict:
    return dict(
        keys=keys,
        as_context=_sum_by_index(contexts, tables, len(keys)),
        as_dish=_sum_by_index(words, tables, len(keys)),
        tables=_downcast_counts(tables),
        n_tables=tables.sum(),
    )


def seat_crowds(
    sampler: SamplerConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each block's repeated pairs, if it has any, with their initial table counts."""
    for block in iter_rows(batches):
        keys, *pair_columns, customers = unpack_arrays(
            block, "keys", "contexts", "words", "customers"
        )
        if (is_repeated := customers > 1).any():
            used_key_idx, (contexts, words) = np.unique_inverse(
                np.stack(pair_columns)[:, is_repeated]
            )
            repeated_pairs = dict(
                contexts=_downcast_counts(contexts), words=_downcast_counts(words)
            )
            tables = (customers[is_repeated] ** sampler.contexts.discount).astype(
                np.int64
            )
            repeated_pairs |= _build_seating_state(
                keys[used_key_idx], **repeated_pairs, tables=tables
            )
            block_id = block["receiver"][0].as_py()
            yield pack_row(
                receiver=block_id, customers=customers[is_repeated], **repeated_pairs
            )


def _scatter_to_shards(
    layout: BlockLayout, block: pa.RecordBatch, columns: dict
) -> pa.Table:
    return deal(
        block["receiver"][0].as_py(),
        assign_shards(columns["keys"], layout.size),
        **columns,
    )


def report_words(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Send each block's word counts, and the table counts of its singleton pairs, to the shards."""
    for block in iter_rows(batches):
        keys, *pair_columns, customers = unpack_arrays(
            block, "keys", "contexts", "words", "customers"
        )
        singletons, counts = _build_seating_state(
            keys, *pair_columns, customers == 1
        ), _sum_by_index(pair_columns[1], customers, len(keys))
        yield _scatter_to_shards(
            layout,
            block,
            {name: singletons[name] for name in _PER_KEY_COLUMNS} | {"counts": counts},
        )


def report_tables(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for row in iter_rows(batches):
        yield _scatter_to_shards(
            layout,
            row,
            dict(
                zip(
                    _PER_KEY_COLUMNS, unpack_arrays(row, *_PER_KEY_COLUMNS), strict=True
                )
            ),
        )


def build_shard(rows: pa.Table) -> pa.Table:
    inbox = Inbox(rows)
    keys, key_idx = arrays.distinct(inbox["keys"])
    sums = {
        name: _sum_by_index(key_idx, inbox[name])
        for name in ("as_context", "as_dish", "counts")
    }
    totals = dict(n_words=len(keys), n_tables=sums["as_dish"].sum())
    return pack_row(receiver=inbox.receiver, keys=keys, **sums, **totals)


def reseat_parent(
    sampler: SamplerConfig,
    totals: ModelTotals,
    sweep: int,
    shard: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    """Resample the parent's table counts for one shard, and draw each word's two factors.

    The contexts' tables are the parent's customers. The factors are sent to the blocks. A row with
    a null receiver holds the shard's masses for this sample, which are used for prediction.
    """
    shard_id = shard["receiver"][0].as_py()
    parent = sampler.parent
    keys, as_context, as_dish = unpack_arrays(shard, *_PER_KEY_COLUMNS)
    if inbox := len(rows) and Inbox(rows):
        key_idx = np.searchsorted(keys, inbox["keys"])
        as_context = as_context + _sum_by_index(key_idx, inbox["as_context"], len(keys))
        as_dish = as_dish + _sum_by_index(key_idx, inbox["as_dish"], len(keys))
    # All shards form one restaurant, so they draw its single gamma variable from the same seed.
    shared_rng, shard_rng = (
        np.random.default_rng([sampler.seed, sweep, *suffix])
        for suffix in ([], [1, shard_id])
    )
    new_table_weight = parent.draw_openness(totals.parent_tables, shared_rng) / (
        totals.words + 1
    )
    tables = parent.draw_tables(
        as_dish,
        np.full(len(keys), new_table_weight),
        shard_rng,
        sampler.exact_customers,
    )
    dish_masses = parent.own_mass(as_dish, tables)
    masses = pack_row(
        sender=shard_id,
        n_parent_tables=tables.sum(),
        context_masses=sampler.contexts.parent_mass(as_context).astype(np.float32),
        dish_masses=dish_masses.astype(np.float32),
    )
    if not inbox:
        return masses
    weights = shard_rng.standard_gamma(dish_masses + totals.unseen_mass(parent))
    factors = inbox.answer(
        "keys",
        openness=sampler.contexts.draw_openness(as_context, shard_rng).astype(
            np.float32
        )[key_idx],
        chances=(weights / (parent.concentration + totals.tables)).astype(np.float32)[
            key_idx
        ],
    )
    return pa.concat_tables([masses, factors], promote_options="default")


def reseat_block(
    sampler: SamplerConfig, sweep: int, crowd: pa.Table, rows: pa.Table
) -> pa.Table:
    inbox = Inbox(rows)
    keys, contexts, words, customers = unpack_arrays(
        crowd, "keys", "contexts", "words", "customers"
    )
    new_table_weights = (
        inbox["openness"].astype(np.float64)[contexts] * inbox["chances"][words]
    )
    rng = np.random.default_rng([sampler.seed, sweep, 2, inbox.receiver])
    tables = sampler.contexts.draw_tables(
        customers, new_table_weights, rng, sampler.exact_customers
    )
    return pack_row(
        receiver=inbox.receiver, **_build_seating_state(keys, contexts, words, tables)
    )


def _build_pair_rows(
    sampler: SamplerConfig, block: pa.RecordBatch | pa.Table, tables: np.ndarray
) -> pa.Table:
    keys, contexts, words, customers = unpack_arrays(
        block, "keys", "contexts", "words", "customers"
    )
    weights = sampler.contexts.own_mass(customers, tables).astype(np.float32)
    pairs = {"context": keys[contexts], "word": keys[words]}
    return pa.table(pairs | {"customers": customers, "weight": weights})


def lone_pairs(
    sampler: SamplerConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for block in iter_rows(batches):
        pairs = _build_pair_rows(sampler, block, np.ones(1))
        yield pairs.filter(pairs["customers"].to_numpy() == 1)


def crowded_pairs(
    sampler: SamplerConfig, crowd: pa.Table, seatings: pa.Table
) -> pa.Table:
    tables = [unpack_arrays(seating, "tables")[0] for seating in iter_rows([seatings])]
    return _build_pair_rows(sampler, crowd, np.mean(tables, axis=0))


def word_rows(shard: pa.Table, samples: pa.Table) -> pa.Table:
    """Return one row per word, with its context and dish masses for each ``sample``."""
    columns = dict(
        zip(["word", "count"], unpack_arrays(shard, "keys", "counts"), strict=True)
    )
    for row in iter_rows([samples]):
        for kind in ("context", "dish"):
            [columns[f"{kind}_{row['sample'][0]}"]] = unpack_arrays(
                row, f"{kind}_masses"
            )
    return pa.table(columns)


def words_in(chunk: pa.RecordBatch) -> np.ndarray:
    return unpack_arrays(chunk, "keys")[0]


def pairs_in(chunk: pa.RecordBatch) -> np.ndarray:
    pairs = np.sort(_get_token_pair_keys(chunk))
    return pairs[np.append(True, pairs[1:] != pairs[:-1])]


def _get_token_pair_keys(chunk: pa.RecordBatch | pa.Table) -> np.ndarray:
    words = np.take(*unpack_arrays(chunk, "keys", "tokens"))
    return hash_pairs(np.roll(words, 1), words)


def score_chunk(summary: Row, chunk: pa.Table, rows: pa.Table) -> pa.Table:
    """Score each document in a chunk under the bigram model and the unigram baseline.

    ``summary`` holds the model's ``n_tokens``, ``n_words`` and ``unknown`` word entry.
    """
    inbox, unknown = Inbox(rows), summary.unknown
    lengths, tokens = unpack_arrays(chunk, "lengths", "tokens")
    contexts = np.roll(tokens, 1)
    counts = inbox["count"]
    weights = inbox["weight"][
        np.unique_inverse(_get_token_pair_keys(chunk)).inverse_indices
    ]
    probs = weights / (unknown.total + counts[contexts])
    for sample, unknown_prob in enumerate(unknown.chances):
        backoffs = np.where(counts, inbox[f"backoffs_{sample}"].astype(np.float64), 1)
        parent_probs = np.where(counts, inbox[f"chances_{sample}"], unknown_prob)
        probs += backoffs[contexts] * parent_probs[tokens] / len(unknown.chances)
    smoothed_total = summary.n_tokens + BASE_SMOOTHING * (summary.n_words + 1)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, arrays.lengths_to_offsets(lengths)[:-1])

    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": sum_per_document((counts > 0)[tokens]),
            "train_tokens": np.full(len(lengths), summary.n_tokens),
            "base_score": sum_per_document(
                np.log10((counts + BASE_SMOOTHING) / smoothed_total)[tokens]
            ),
            "score": sum_per_document(np.log10(probs)),
        }
    )

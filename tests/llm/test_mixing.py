import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, xxhash64

from seasonlake.llm import mixing
from seasonlake.llm.mixing import MixConfig, cycled_weights, named_weights
from tests.compare import collect_multiset
from tests.llm.corpus import (
    assert_built_in_only,
    documents,
    tokenize_lowercase,
    prose,
    with_clashing_columns,
)

RECIPE = MixConfig(cycled_weights([5, 2, 1]), volume=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "a", "b", "é", "\U0001f600", "￿", None]
    rows = [(n, prose(rng, rng.randrange(60)), rng.choice(sources)) for n in range(400)]
    return [
        *rows,
        (400, None, "a"),
        (401, " \n", "mute"),
        (402, prose(rng, 30_000), "b"),
    ]


def reference_mixing_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(tokenize_lowercase(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if weight * words_per_weight > 2 * word_counts[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight
                for name, weight in uncapped_weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * word_counts[name]
            del uncapped_weights[name]


def test_source_allocations_match_redistributed_targets_to_nearest_word(spark, rows):
    allocation_df = mixing.allocate_words(
        with_clashing_columns(documents(spark, rows)), RECIPE
    )
    result = allocation_df.collect()
    words_by_source = Counter()
    assert {row.doc_id: row.size for row in result} == {
        n: len(tokenize_lowercase(t)) for n, t, _ in rows
    }
    assert {row.source: row.target for row in result} == pytest.approx(
        reference_mixing_targets(rows)
    )
    for row in result:
        assert 0 <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert all(abs(words_by_source[row.source] - row.target) <= 0.5 for row in result)
    truncated_counts = Counter(
        row.source for row in result if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1
    assert_built_in_only(allocation_df)


def test_allocation_matches_sequential_scan_of_shuffled_sources(spark, rows):
    docs, expected = documents(spark, rows), Counter()
    shuffled = docs.orderBy(xxhash64(lit(RECIPE.seed), "doc_id", "text")).collect()
    for source, target in reference_mixing_targets(rows).items():
        source_rows = cycle([row for row in shuffled if row.source == source])
        budget = int(target + 0.5)
        while budget:
            row = next(source_rows)
            n_words = min(budget, len(tokenize_lowercase(row.text)))
            expected[row.doc_id] += n_words
            budget -= n_words
    allocation_df = mixing.allocate_words(docs, RECIPE).select("doc_id", "taken")
    assert Counter(dict(allocation_df.collect())) == expected


def test_mixed_output_matches_allocation_without_broadcast_joins(
    spark, rows, no_broadcast
):
    docs = with_clashing_columns(documents(spark, rows))
    allocated = {
        row.doc_id: row.taken for row in mixing.allocate_words(docs, RECIPE).collect()
    }
    mixed_df = mixing.mix_documents(docs.repartition(7), RECIPE)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    word_counts = Counter()
    epochs_by_doc = defaultdict(list)
    for row in mixed_df.collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.key == "extra"
        word_counts[row.doc_id] += len(tokenize_lowercase(row.text))
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert word_counts == Counter(allocated)
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )
    assert_built_in_only(mixed_df)


def test_truncation_preserves_whitespace_and_unweighted_sources_are_excluded(spark):
    docs = documents(
        spark, [(1, " one\ttwo\n\nthree four", "a"), (2, "1 2 3 4 5 6 7", "b")]
    )
    mixed_df = mixing.mix_documents(docs, MixConfig(named_weights({"a": 1})))
    full_text = " one\ttwo\n\nthree four"
    assert set(collect_multiset(mixed_df, "text", "epoch")) == {
        (full_text, 0),
        (full_text, 1),
        (" one\ttwo\n\nthree", 2),
    }


def test_different_seeds_sample_different_documents(spark):
    docs = documents(spark, [(n, "word", "a") for n in range(200)])
    samples = [
        set(
            collect_multiset(
                mixing.mix_documents(
                    docs, MixConfig(named_weights({}, 1), volume=0.5, seed=seed)
                ),
                "doc_id",
            )
        )
        for seed in (0, 1)
    ]
    assert (
        len(samples[0]) == len(samples[1]) == 100
        and 25 < len(samples[0] & samples[1]) < 75
    )


def test_duplicate_rows_with_null_ids_split_allocation_evenly(spark):
    docs = documents(spark, [(None, "a b c d", None)] * 3)
    assert collect_multiset(mixing.allocate_words(docs, RECIPE), "doc_id", "taken") == {
        (None, 6): 3
    }


def test_excess_volume_is_capped_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b c", "a"), (2, "d", "b")])
    config = MixConfig(named_weights({}, 1), volume=9, max_epochs=2.5)
    assert set(
        collect_multiset(mixing.allocate_words(docs, config), "target", "taken")
    ) == {(7.5, 7), (2.5, 2)}


def test_empty_input(spark):
    assert mixing.allocate_words(documents(spark, []), RECIPE).count() == 0
    assert mixing.mix_documents(documents(spark, []), RECIPE).count() == 0

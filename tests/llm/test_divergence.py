import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from seasonlake.llm import divergence
from seasonlake.llm.divergence import AuditConfig
from tests.compare import collect_multiset
from tests.llm.corpus import (
    DOCUMENTS_WITH_LANGUAGE_SCHEMA,
    tokenize_lowercase,
    table,
    with_clashing_columns,
)

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# The last two words sort differently in UTF-8 and UTF-16.
WORDS = "the The of a b c d e été Été x y it's 4u ～ \U0001f600".split(" ")


def brute_force_divergence(rows: list[tuple], config: AuditConfig) -> Counter:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for _, text, source, lang in rows:
        terms = tokenize_lowercase(text, TERM)
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def compute_shares(counts: Counter, vocabulary: list[str]) -> dict:
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + config.scale * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    def rank_by_value(values: dict) -> list[tuple]:
        items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(items, 1)]

    result = Counter()
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, count in doc_frequencies[lang].items()
            if count >= config.min_documents
        ]
        overall_shares = compute_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, source_shares in shares_by_source.items():
            distances = {
                other_source: sum(
                    abs(source_shares[term] - other_shares[term]) for term in vocabulary
                )
                for other_source, other_shares in shares_by_source.items()
                if other_source != source
            }
            excess_shares = {
                t: source_shares[t] - overall_shares[t]
                for t in vocabulary
                if counts_by_source[source][t]
            }
            terms = rank_by_value(
                {term: value for term, value in excess_shares.items() if value > 0}
            )
            result.update(
                (lang, source, "pair", *row) for row in rank_by_value(distances)
            )
            result.update(
                (lang, source, "term", *row) for row in terms[: config.top_terms]
            )
    return result


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(31)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(WORDS) + rng.choice([" ", ",\n", "\0"]) for _ in range(n_words)
        )

    sources = ["hot"] * 6 + [None, "", "é", *"pqrst"]
    rows = [
        (
            n,
            generate_text(rng.randrange(6)),
            rng.choice(sources),
            rng.choice(["en", "en", None, ""]),
        )
        for n in range(300)
    ]
    rows += [
        (None, None, "mute", "en"),
        (1, "", "still", "en"),
        (2, "123 ...", "quiet", "en"),
    ]
    rows += [
        (3, "rare", "p", "eo"),
        (4, "words", "q", "eo"),
        (5, generate_text(200_000), "long", "en"),
    ]
    return rows + rows[:20] + [(6, "alone here", "only", "la")] * 9


@pytest.mark.parametrize("layout", [{}, {"tile_sources": 3, "shard_terms": 3}])
def test_matches_brute_force_for_any_layout(spark, request, layout):
    if layout:
        request.getfixturevalue("no_broadcast")
    rows = make_edge_case_corpus()
    config = AuditConfig(min_documents=9, top_terms=4, **layout)
    docs_df = with_clashing_columns(
        table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA)
    ).repartition(3)
    result = collect_multiset(divergence.audit_sources(docs_df, config))
    assert result == brute_force_divergence(rows, config)
    zero_distance_pairs = {
        (source, item) for _, source, _, item, value, _ in result if value == 0
    }
    assert {("p", "q"), ("mute", "quiet")} <= zero_distance_pairs


def test_audit_of_stored_crawl_counts_matches_combined_corpus(spark, tmp_path):
    rows = make_edge_case_corpus()
    config = AuditConfig(min_documents=9, top_terms=4)
    for crawl in range(2):
        counts_df = divergence.term_counts(
            table(spark, rows[crawl::2], DOCUMENTS_WITH_LANGUAGE_SCHEMA)
        )
        counts_df.write.parquet(str(tmp_path / f"crawl={crawl}"))
    stored_df = spark.read.parquet(str(tmp_path))
    assert collect_multiset(
        divergence.audit_counts(stored_df, config)
    ) == brute_force_divergence(rows, config)


def test_partial_counts_flushed_early_sum_to_totals(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(divergence, "_HELD_ROWS", 20)
    rows = [(n, text or "", "s", "en") for n, text, *_ in make_edge_case_corpus()]
    batches = table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA).toArrow().to_batches()
    partial_counts = list(divergence._count_batches(batches))
    totals = Counter()
    for row in (row for batch in partial_counts for row in batch.to_pylist()):
        totals[row["term"]] += row["count"]
    assert len(partial_counts) > 10
    assert totals == Counter(
        term for row in rows for term in tokenize_lowercase(row[1], TERM)
    )


def test_shares_are_exact_when_products_exceed_64_bits(spark):
    count, total = 7 * 10**13 + 1, 3 * 10**14
    totals_df = spark.range(1).select(
        lit(total).alias("total"), lit(10).alias("n_terms")
    )
    share = totals_df.select(AuditConfig().share(lit(count), "total")).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 50)


def test_empty_input(spark):
    assert (
        divergence.audit_sources(
            table(spark, [], DOCUMENTS_WITH_LANGUAGE_SCHEMA)
        ).count()
        == 0
    )

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from seasonlake.llm import language_model
from seasonlake.llm.bigram_tasks import SamplerConfig
from seasonlake.llm.language_model import BigramModel, score_documents
from seasonlake.llm.pitman_yor import PitmanYorParams
from seasonlake.storage.scratch import ScratchFolder
from tests.compare import collect_multiset
from tests.llm.corpus import (
    collect_by_id,
    documents,
    tokenize_lowercase,
    with_clashing_columns,
)

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=1)


class ReferenceRestaurant:
    """Reference Chinese restaurant process sampler that adds or removes one customer at a time."""

    def __init__(self, prior: PitmanYorParams, parent, rng: random.Random):
        self.prior = prior
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, word) -> list[float]:
        """Return the weight of each existing table for ``word``, followed by that of a new table."""
        parent_prob = (
            self.parent if isinstance(self.parent, float) else self.parent.chance(word)
        )
        table_weights = [size - self.prior.discount for size in self.tables[word]]
        return [
            *table_weights,
            (self.prior.concentration + self.prior.discount * self.n_tables)
            * parent_prob,
        ]

    def chance(self, word) -> float:
        return sum(self.weights(word)) / (self.prior.concentration + self.n_customers)

    def change(self, word, delta: int) -> None:
        sizes = self.tables[word]
        weights = self.weights(word) if delta > 0 else sizes
        [index] = self.rng.choices(range(len(weights)), weights)
        sizes += [0] * (index == len(sizes))
        sizes[index] += delta
        self.n_customers += delta
        if sizes[index] == max(delta, 0):
            sizes[:] = filter(None, sizes)
            self.n_tables += delta
            if not isinstance(self.parent, float):
                self.parent.change(word, delta)


def extract_bigrams(text: str | None) -> list[tuple[str, str]]:
    return list(pairwise([" ", *tokenize_lowercase(text), " "]))


def reference_gibbs(
    train_bigrams: list, query_bigrams: set, sampler: SamplerConfig
) -> dict:
    rng = random.Random(17)
    parent = ReferenceRestaurant(
        sampler.parent, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    contexts = defaultdict(lambda: ReferenceRestaurant(sampler.contexts, parent, rng))
    probs = dict.fromkeys(query_bigrams, 0.0)
    for sweep in range(20):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].change(word, delta)
        for context, word in query_bigrams if sweep >= 10 else ():
            probs[context, word] += contexts[context].chance(word) / 10
    return probs


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate text in which each word is usually determined by the previous word."""
    words = [rng.randrange(60)]
    for _ in range(length):
        is_random = rng.random() < 0.3
        words.append(
            int(rng.paretovariate(0.5)) if is_random else (words[-1] * 7 + 1) % 60
        )
    return " ".join(f"W{word}" for word in words)


def test_scores_match_unigram_counts_and_reference_sampler(spark):
    rng = random.Random(18)
    rows = [(n, generate_markov_text(rng, rng.randrange(80))) for n in range(200)]
    rows += [(201, None), (202, " "), (203, "É\té"), (203, "É\té"), (None, "new words")]
    rows.append((210, generate_markov_text(rng, 100_000)))
    train_bigrams = [
        bigram for n, text in rows if n and n % 10 for bigram in extract_bigrams(text)
    ]
    unigram_counts = Counter(word for _, word in train_bigrams)
    texts = dict(rows)
    query_bigrams = {bigram for _, text in rows for bigram in extract_bigrams(text)}
    probs = reference_gibbs(train_bigrams, query_bigrams, SamplerConfig())

    docs = with_clashing_columns(documents(spark, rows)).repartition(3)
    result = score_documents(
        docs, col("doc_id") % 10 != 0, block_bytes=50_000
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(n for n, _ in rows)
    smoothed_total = len(train_bigrams) + 0.1 * (len(unigram_counts) + 1)
    for row in result:
        bigrams = extract_bigrams(texts[row.doc_id])
        train_counts = [unigram_counts[word] for _, word in bigrams]
        assert row[1:4] == (
            len(bigrams),
            np.count_nonzero(train_counts),
            len(train_bigrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in train_counts)
        )
        expected = sum(math.log10(probs[bigram]) for bigram in bigrams)
        assert row.score == pytest.approx(expected, rel=0.02, abs=0.3)
    [held_out] = (row for row in result if row.doc_id == 210)
    assert held_out.score > 0.7 * held_out.base_score
    assert held_out.perplexity == pytest.approx(10 ** (-held_out.score / 100_002))


def test_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), lit(False), FAST_SAMPLER
    )
    assert collect_multiset(untrained_df) == {(1, 3, 0, 0, 0.0, 0.0, 1.0): 1}
    assert score_documents(documents(spark, []), lit(True), FAST_SAMPLER).count() == 0


@pytest.mark.parametrize("exact", [256, None])
@pytest.mark.parametrize("customers", [2, 9, 256, 257, 2_000])
@pytest.mark.parametrize("pull", [0.01, 3.0, 80.0, 5_000.0])
def test_sampled_table_counts_match_conditional_distribution(customers, pull, exact):
    log_weights = np.zeros(1)
    for n_seated in range(1, customers):
        log_existing = log_weights + np.log(n_seated - 0.8 * np.arange(1, n_seated + 1))
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf),
            np.append(-np.inf, log_weights + math.log(pull)),
        )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    table_counts = np.arange(1, customers + 1)
    mean = probs @ table_counts
    samples = PitmanYorParams(0.8, 1.0).draw_tables(
        np.full(20_000, customers),
        np.full(20_000, pull),
        np.random.default_rng(19),
        exact,
    )
    assert 1 <= samples.min() and samples.max() <= customers
    tolerance = 0.2 * (customers > (exact or math.inf))
    assert samples.mean() == pytest.approx(mean, rel=0.02, abs=tolerance)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), 0.1, 0.02
    )


def test_reloaded_model_scores_new_documents_from_saved_parameters(spark, tmp_path):
    rng = random.Random(20)
    train_texts = [generate_markov_text(rng, 400) for _ in range(30)]
    with ScratchFolder(spark) as scratch:
        sampler = SamplerConfig(burn_in=0, samples=2, exact_customers=None)
        fitted_model = language_model.fit(
            documents(spark, enumerate(train_texts)), scratch, sampler
        )
        for name, df in fitted_model._asdict().items():
            df.write.parquet(str(tmp_path / name))
    model = BigramModel(
        *(spark.read.parquet(str(tmp_path / name)) for name in BigramModel._fields)
    )

    bigram_counts = Counter(
        bigram for text in train_texts for bigram in extract_bigrams(text)
    )
    vocab_df = documents(spark, enumerate({word for _, word in bigram_counts}))
    word_by_hash = dict(vocab_df.select(xxhash64("text"), "text").collect()) | {
        None: None
    }
    bigram_rows = {
        (word_by_hash[row.context], word_by_hash[row.word]): row
        for row in model.pairs.collect()
    }
    word_rows = {word_by_hash[row.word]: row for row in model.words.collect()}
    assert {
        bigram: row.customers for bigram, row in bigram_rows.items()
    } == bigram_counts

    def compute_prob(*bigram: str | None) -> float:
        context, word = (word_rows.get(token, word_rows[None]) for token in bigram)
        bigram_term = (
            bigram_rows[bigram].weight / context.total if bigram in bigram_rows else 0
        )
        return bigram_term + np.mean(np.multiply(context.backoffs, word.chances))

    for context in ("w1", " ", "unseen"):
        assert sum(compute_prob(context, word) for word in word_rows) == pytest.approx(
            1
        )
    eval_texts = [generate_markov_text(rng, 50), "unseen W1 words", ""]
    scores = collect_by_id(
        language_model.score(documents(spark, enumerate(eval_texts)), model)
    )
    for n, text in enumerate(eval_texts):
        expected = sum(
            math.log10(compute_prob(*bigram)) for bigram in extract_bigrams(text)
        )
        assert scores[n].score == pytest.approx(expected)

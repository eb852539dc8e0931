import math
import random
import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from xxhash import xxh3_64_intdigest

from seasonlake.llm import compression_model, toxicity
from tests.compare import collect_multiset
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
# Made-up insults.
TOXIC_WORDS = ["grobnak", "snurl", "Zörk", "plimsy", "vextch"]


def generate_text(rng: random.Random, is_toxic: bool, length: int) -> str:
    words = prose(rng, length).split()
    for _ in range(is_toxic * max(2, length // 50)):
        words.insert(
            rng.randrange(length), rng.choice(TOXIC_WORDS) + rng.choice(["", ",", "!"])
        )
    return " ".join(words)


def make_labeled_examples(seed: int, count: int) -> list[tuple[int, str, bool]]:
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, n % 6 == 0, rng.randrange(5, 400)), n % 6 == 0)
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labeled_examples(10, 400)
    docs = documents(
        spark, [(n, text) for n, text, _ in rows * 2] + [(900, None), (None, "x")]
    )
    labels = [(n, int(is_toxic)) for n, _, is_toxic in rows]
    labels += [(0, 1), (1, None), (None, 1), (900, 1)]
    return toxicity.train(
        with_clashing_columns(docs),
        with_clashing_columns(table(spark, labels, LABEL_SCHEMA)),
    )


def test_classifies_unseen_documents(spark, model):
    rows = make_labeled_examples(11, 300)
    docs = with_clashing_columns(documents(spark, [(n, text) for n, text, _ in rows]))
    scores = collect_by_id(toxicity.score(docs, model))
    assert all((scores[n].score >= 0.5) == is_toxic for n, _, is_toxic in rows)
    assert collect_multiset(toxicity.drop_toxic(docs, model)) == collect_multiset(
        docs.filter("doc_id % 6 != 0")
    )


def test_edge_case_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(12)
    text_with_toxic_suffix = f"{prose(rng, 64_000)} {' '.join(TOXIC_WORDS * 64)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "“ZÖRK”,snurl"),
        (5, text_with_toxic_suffix),
        *[(None, "w1")] * 2,
    ]
    result = toxicity.score(documents(spark, rows), model).collect()
    assert [(row.n_windows, row.n_flagged_windows) for row in result] == [
        *[(0, 0)] * 3,
        (1, 1),
        (2_010, 10),
        *[(1, 0)] * 2,
    ]
    assert [row.score >= 0.5 for row in result] == [False] * 3 + [True] * 2 + [
        False
    ] * 2


def reference_compression_gains(
    text: str, model: compression_model.CompressionModel
) -> list[int]:
    """Return the bytes saved per 32-word window by the toxic dictionary versus the non-toxic one."""

    def encode_word(word: str) -> bytes:
        stem_hash, word_hash = (
            xxh3_64_intdigest(part.encode()) for part in (word[:5], word)
        )
        return (2**64 - 1 - stem_hash).to_bytes(8, "little") + word_hash.to_bytes(
            8, "little"
        )

    def get_compressed_size(window: tuple[str, ...], dictionary_bytes: bytes) -> int:
        parameters = zstandard.ZstdCompressionParameters(
            **compression_model._PARAMETERS
        )
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return len(
            compressor.compress(
                b"".join(map(encode_word, window)).ljust(35 * 16, b"\0")
            )
        )

    toxic, non_toxic = model.dictionaries
    windows = batched(re.findall(r"\w+", text.lower()), 32)
    return [
        get_compressed_size(window, non_toxic) - get_compressed_size(window, toxic)
        for window in windows
    ]


def test_scores_match_reference_window_compression(spark, model):
    assert zstandard.ZstdCompressionDict(
        model.dictionaries.positive
    ).dict_id(), "not trained"
    rows = [(n, text) for n, text, _ in make_labeled_examples(46, 40)]
    scores = collect_by_id(toxicity.score(documents(spark, rows), model))
    for n, text in rows:
        gains = reference_compression_gains(text, model)
        flagged = [gain for gain in gains if gain >= model.threshold]
        features = (
            1,
            bool(flagged),
            *(math.log1p(sum(flagged) / divisor) for divisor in (16, len(gains))),
        )
        probability = 1 / (1 + math.exp(-math.sumprod(features, model.coefficients)))
        assert scores[n][1:] == (pytest.approx(probability), len(gains), len(flagged))


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(compression_model, "fit", lambda *args: args)
    docs = documents(spark, [(n, f"{n:010}" * (1 + 9 * (n < 50))) for n in range(200)])
    labels = table(spark, [(n, int(n < 50)) for n in range(200)], LABEL_SCHEMA)
    _, is_toxic, toxic_fraction = toxicity.train(
        docs, labels, sample_texts=20, sample_bytes=550
    )
    assert (is_toxic.sum(), (~is_toxic).sum(), toxic_fraction) == (5, 20, 0.25)


def test_empty_training_set_flags_nothing_as_toxic(spark):
    empty_docs = documents(spark, [])
    empty_model = toxicity.train(empty_docs, table(spark, [], LABEL_SCHEMA))
    assert collect_multiset(
        toxicity.score(documents(spark, [(1, "snurl")]), empty_model), "score"
    ) == {(0.0,): 1}
    assert toxicity.drop_toxic(empty_docs, empty_model).count() == 0
    assert (
        compression_model.fit(pa.array(["snurl"]), np.array([True]), 1.0) == empty_model
    )


def test_model_stays_accurate_when_training_text_exceeds_dictionary_size(monkeypatch):
    monkeypatch.setattr(compression_model, "DICTIONARY_BYTES", 1_024)
    (_, train_texts, train_labels), (_, test_texts, test_labels) = (
        zip(*make_labeled_examples(seed, 600), strict=True) for seed in (13, 14)
    )
    model = compression_model.fit(pa.array(train_texts), np.array(train_labels), 1 / 6)
    assert 0 < len(model.dictionaries.positive) <= 1_024
    assert (
        (model.judge(pa.array(test_texts)).score >= 0.5) == test_labels
    ).mean() > 0.99


def test_fit_handles_examples_without_words():
    model = compression_model.fit(
        pa.array(["", "?", " "]), np.array([True, False, False]), 1 / 3
    )
    assert model.judge(pa.array([""])).score[0] < 0.5

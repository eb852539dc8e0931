"""A binary text classifier based on two zstandard dictionaries.

A window of text is evidence for the positive class if it compresses better with that class's
dictionary than with the other. Compressed size is measured in whole bytes, so two preprocessing
steps make it sensitive to just a few words:

* Each word is encoded as two 8-byte hashes, one of its stem (a fixed-length prefix) and one of the
  full word. A match then covers a whole stem or word, and saves the same number of bytes regardless
  of word length.
* Each dictionary is trained only on its class's discriminative words. Words that are about equally
  common in both classes would land in either dictionary by chance and mask the signal.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from seasonlake.llm import arrays

WINDOW_WORDS = 32
STEM_LETTERS = 5
DICTIONARY_BYTES = 1 << 17
# Minimum frequency ratio between classes for a discriminative code, which must also pass a G-test.
MIN_LIFT = 10.0
FOLDS = 4

_WORD_BYTES = 16
_MIN_SAMPLES = 8
# Zero-pad each window so that even one word is long enough for zstandard to look for matches.
_PADDING_WORDS = 3
# Candidate per-window compression gain thresholds, in bytes, tried during calibration.
_THRESHOLDS = (2, 4, 7, 10, 16, 24)
# Candidate G-test critical values, for significance levels of 1e-3, 1e-4 and 1e-5.
_CLARITIES = (10.8, 15.1, 19.5)
# Fits whose log likelihoods are within this tolerance are treated as tied.
_TIED_LOSS = 1.0
_RIDGE = 0.3
_WIDE_PUNCTUATION = "¡¿«»‘’‚“”„…–—、。"
_SEPARATORS = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_PARAMETERS = dict(
    strategy=zstandard.STRATEGY_GREEDY,
    window_log=19,
    hash_log=18,
    chain_log=18,
    search_log=3,
    min_match=6,
    write_content_size=False,
)


class EncodedTexts(NamedTuple):
    """Tokenized texts: ``places`` indexes a vocabulary that has two hash ``codes`` per word."""

    codes: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        data, offsets = arrays.get_string_buffers(texts)
        cleaned = arrays.binary_array_from_buffers(
            data.tobytes().translate(_SEPARATORS), offsets
        )
        vocabulary, word_ids, lengths = arrays.split_words(
            cleaned.view(pa.large_string())
        )
        words = pc.utf8_trim(pc.utf8_lower(vocabulary), _WIDE_PUNCTUATION)
        stems = pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)
        codes = np.column_stack(
            [~arrays.hash_strings(stems), arrays.hash_strings(words)]
        )
        return cls(codes, word_ids, lengths)

    def select(self, mask: np.ndarray) -> EncodedTexts:
        word_ids = self.places[np.repeat(mask, self.lengths)]
        return EncodedTexts(self.codes, word_ids, self.lengths[mask])

    def window_counts(self) -> np.ndarray:
        return -(-self.lengths // WINDOW_WORDS)

    def windows(self) -> np.ndarray:
        """Split the word codes into zero-padded windows that never cross a text boundary."""
        window_offsets = arrays.lengths_to_offsets(self.window_counts())
        positions = arrays.concat_ranges(
            window_offsets[:-1] * WINDOW_WORDS, self.lengths
        )
        windows = np.zeros(
            (window_offsets[-1], WINDOW_WORDS + _PADDING_WORDS, 2), "<u8"
        )
        windows[np.divmod(positions, WINDOW_WORDS)] = self.codes[self.places]
        return windows


class CompressionDictionaries(NamedTuple):
    positive: bytes = b""
    negative: bytes = b""

    def gains(self, texts: EncodedTexts) -> np.ndarray:
        """Return the bytes saved per window by the positive dictionary over the negative one."""
        windows = texts.windows()
        return _lengths(windows, self.negative) - _lengths(windows, self.positive)


class Predictions(NamedTuple):
    score: np.ndarray
    n_windows: np.ndarray
    n_flagged_windows: np.ndarray


@dataclass(frozen=True)
class CompressionModel:
    """Scores texts by logistic regression on the compression gains of their flagged windows.

    A window is flagged if its gain is at least ``threshold`` bytes. The default model is untrained
    and scores every text 0.
    """

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    threshold: int = _THRESHOLDS[0]
    coefficients: tuple[float, ...] = (-np.inf, 0.0, 0.0, 0.0)

    def judge(self, texts: pa.Array) -> Predictions:
        encoded = EncodedTexts.of(texts)
        gains = self.dictionaries.gains(encoded)
        counts = encoded.window_counts()
        flagged_counts = np.bincount(
            arrays.lengths_to_parent_indices(counts)[gains >= self.threshold],
            None,
            len(texts),
        )
        logits = (
            _build_features(encoded, gains, self.threshold) * self.coefficients
        ).sum(axis=1)
        return Predictions(_sigmoid(logits), counts.astype(np.int64), flagged_counts)


def fit(
    texts: pa.Array, is_positive: np.ndarray, positive_prior: float
) -> CompressionModel:
    """Train on distinct texts, weighting classes to match the population rate ``positive_prior``.

    The G-test critical value, gain threshold and regression coefficients are calibrated on
    out-of-fold gains. Returns an untrained model unless both classes have examples.
    """
    if is_positive.all() or not is_positive.any():
        return CompressionModel()
    encoded = EncodedTexts.of(texts)
    pa.default_memory_pool().release_unused()
    trainer = _DictionaryTrainer(encoded, is_positive)
    sample_prior = is_positive.mean()
    weights = np.where(
        is_positive,
        positive_prior / sample_prior,
        (1 - positive_prior) / (1 - sample_prior),
    )
    fits = sorted(
        (
            *_fit_logistic_regression(
                _build_features(encoded, gains, min_gain), is_positive, weights
            ),
            min_gain,
            critical_value,
        )
        for critical_value in _CLARITIES
        for gains in [trainer.unseen_gains(critical_value)]
        for min_gain in _THRESHOLDS
    )
    # Break ties with the strictest critical value, since one spurious word flags every long text.
    tied_fits = (result for result in fits if result[0] <= fits[0][0] + _TIED_LOSS)
    _, coefficients, threshold, critical_value = max(
        tied_fits, key=lambda result: result[-1]
    )
    dictionaries = trainer.dictionaries(critical_value)
    return CompressionModel(dictionaries, threshold, coefficients)


class _DictionaryTrainer:
    """Trains both dictionaries on the labelled texts, optionally holding out one fold."""

    def __init__(self, texts: EncodedTexts, is_positive: np.ndarray):
        self.texts = texts
        self._classes = (is_positive, ~is_positive)
        self._folds = np.arange(len(is_positive)) % FOLDS
        self._numbers = np.unique_inverse(texts.codes).inverse_indices.astype(np.int32)
        self._counts = np.zeros((2, FOLDS, self._numbers.max(initial=0) + 1), np.int32)
        for class_index, fold in product(range(2), range(FOLDS)):
            self._count(
                self._classes[class_index] & (self._folds == fold),
                self._counts[class_index, fold],
            )

    def _count(self, mask: np.ndarray, counts: np.ndarray) -> None:
        """Add each code's document frequency in the selected texts to ``counts``, in place."""
        subset = self.texts.select(mask)
        text_keys = (
            arrays.lengths_to_parent_indices(subset.lengths).astype(np.int64) << 32
        )
        for code_ids in self._numbers.T:
            occurrences = np.sort(text_keys | code_ids[subset.places])
            np.add.at(
                counts,
                occurrences[np.diff(occurrences, prepend=-1) != 0].astype(np.int32),
                1,
            )

    def unseen_gains(self, critical_value: float) -> np.ndarray:
        """Return each window's out-of-fold gain, using dictionaries trained on the other folds."""
        counts = self.texts.window_counts()
        gains = np.zeros(counts.sum(), np.int64)
        for fold in range(FOLDS):
            is_held_out = self._folds == fold
            dictionaries = self.dictionaries(critical_value, without=fold)
            gains[np.repeat(is_held_out, counts)] = dictionaries.gains(
                self.texts.select(is_held_out)
            )
        return gains

    def dictionaries(
        self, critical_value: float, without: int = -1
    ) -> CompressionDictionaries:
        counts = self._counts[:, np.arange(FOLDS) != without].sum(axis=1)
        code_masks = _is_discriminative(*counts, critical_value), _is_discriminative(
            *counts[::-1], critical_value
        )
        text_masks = (
            class_mask & (self._folds != without) for class_mask in self._classes
        )
        return CompressionDictionaries(*map(self._train, text_masks, code_masks))

    def _train(self, text_mask: np.ndarray, code_mask: np.ndarray) -> bytes:
        vocabulary_mask = code_mask[self._numbers]
        word_ids = self.texts.select(text_mask).places
        word_ids = word_ids[vocabulary_mask.any(axis=1)[word_ids]]
        codes = self.texts.codes[word_ids][vocabulary_mask[word_ids]].astype("<u8")
        if not len(codes):
            return b""
        # The trainer needs several samples, so repeat the codes to fill the remaining windows.
        n_windows = max(-(-len(codes) // WINDOW_WORDS), _MIN_SAMPLES)
        samples = list(map(bytes, np.resize(codes, (n_windows, WINDOW_WORDS))))
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
        )
        return dictionary.as_bytes()


def _is_discriminative(
    class_counts: np.ndarray, other_counts: np.ndarray, critical_value: float
) -> np.ndarray:
    """Return a mask of codes significantly overrepresented in a class, by document frequency."""
    share = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)

    def g_test_term(count: np.ndarray, expected_share: float) -> np.ndarray:
        return count * np.log(
            np.maximum(count, 1)
            / (np.maximum(class_counts + other_counts, 1) * expected_share)
        )

    is_significant = (
        2 * (g_test_term(class_counts, share) + g_test_term(other_counts, 1 - share))
        >= critical_value
    )
    return (
        is_significant
        & (class_counts > 1)
        & (class_counts / share >= MIN_LIFT * other_counts / (1 - share))
    )


def _lengths(windows: np.ndarray, content: bytes) -> np.ndarray:
    """Return the compressed size of each window, using ``content`` as the dictionary."""
    parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _build_features(
    texts: EncodedTexts, gains: np.ndarray, threshold: int
) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are an intercept, whether any window is flagged, and the log-scaled gain of the
    flagged windows, both in total and averaged over all windows.
    """
    counts = texts.window_counts()
    flagged_gain = np.bincount(
        arrays.lengths_to_parent_indices(counts),
        gains * (gains >= threshold),
        len(counts),
    )
    total_gain = flagged_gain / _WORD_BYTES
    mean_gain = flagged_gain / np.maximum(counts, 1)
    return np.column_stack(
        [np.ones(len(counts)), flagged_gain > 0, *np.log1p([total_gain, mean_gain])]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression by Newton's method and return its loss and coefficients.

    Features with negative coefficients are dropped so that more evidence never lowers the score.
    """
    ridge = _RIDGE * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + ridge @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
            + ridge
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    feature_mask = np.append(True, coefficients[1:] >= 0)
    if not feature_mask.all():
        return _fit_logistic_regression(features * feature_mask, labels, weights)
    logits = features @ coefficients
    return weights @ (np.logaddexp(0, logits) - labels * logits), tuple(
        coefficients.tolist()
    )

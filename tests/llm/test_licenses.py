"""Tests for license detection. The reworded and reordered notices are synthetic."""

import random
from itertools import product

import pytest

from seasonlake.llm import licenses
from seasonlake.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tests.compare import collect_multiset
from tests.llm.corpus import (
    assert_built_in_only,
    collect_by_id,
    documents,
    tokenize_lowercase,
    prose,
    with_clashing_columns,
)

NOTICE_BY_LABEL = {
    label: text.replace("{", "").replace("}", "") for label, text, _ in NOTICES
}


def base_summary(text: str | None) -> tuple:
    words = tokenize_lowercase(text, licenses.LICENSE_WORD_PATTERN)
    matches = [
        (start, label)
        for label, phrase, _ in BASE_PHRASES
        for phrase_words in [tokenize_lowercase(phrase, licenses.LICENSE_WORD_PATTERN)]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_counts_match_naive_search(spark):
    rng = random.Random(4)
    fragments = "under the|MIT|license|Apache License,|version 2.0|CC-BY|nc|é|_".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [None, "", "cc by", "cc by nc" * 2, "cc by nc " * 3, "ccé by nc"]
    texts += ["under the MİT license", f"{prose(rng, 100_000)} under the MIT license"]
    result_df = licenses.scan_licenses(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    result = collect_by_id(result_df)
    assert [tuple(result[n][1:6]) for n in range(len(texts))] == list(
        map(base_summary, texts)
    )
    for row in result.values():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert row.score == bool(row.labels)
    assert_built_in_only(result_df)


def best_match_score(words: list[str], template: list[str]) -> float:
    """Return the best score over all spans, counting words matched in order by shared trigrams."""
    matches = {
        (text_pos + offset, template_pos + offset)
        for text_pos, template_pos in product(
            range(len(words) - 2), range(len(template) - 2)
        )
        if words[text_pos : text_pos + 3] == template[template_pos : template_pos + 3]
        for offset in range(3)
    }
    best_score = 0.0
    for start in range(len(words)):
        row = [0] * (len(template) + 1)
        for text_pos in range(start, len(words)):
            prev_row, row = row, [0]
            for template_pos in range(len(template)):
                row.append(
                    max(
                        row[-1],
                        prev_row[template_pos + 1],
                        prev_row[template_pos] + ((text_pos, template_pos) in matches),
                    )
                )
            best_score = max(
                best_score, row[-1] / max(len(template), text_pos - start + 1)
            )
    return best_score


def test_edited_notice_scores_match_brute_force_alignment(spark):
    rng = random.Random(45)
    template, texts = [f"t{n}" for n in range(24)], []
    for _ in range(200):
        words = [*prose(rng, 4).split(), *template, *prose(rng, 4).split()]
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(words))
            excerpt = template[rng.randrange(24) :][:4]
            replacement = rng.choice([prose(rng, rng.randrange(6)).split(), excerpt])
            words[pos : pos + rng.randrange(4)] = replacement
        texts.append(" ".join(words))
    notice = LicenseTemplate("made-up", " ".join(template), 0.6)
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts)), [notice])
    scores = [best_match_score(text.split(), template) for text in texts]
    assert 0 < sum(score < 0.6 for score in scores) < 100
    assert dict(result_df.select("doc_id", "score").collect()) == {
        n: score * (score >= 0.6) for n, score in enumerate(scores)
    }


def test_reworded_notice_matches_as_single_span(spark, no_broadcast):
    edited_notice = (
        NOTICE_BY_LABEL["mit"]
        .replace("free of charge", "entirely and for ever free of charge")
        .replace("merge, publish, ", "")
        .replace("persons", "people")
    )
    docs = documents(spark, [(1, f"one two three {edited_notice} four")])
    [span] = licenses.find_license_spans(docs).collect()
    length = len(tokenize_lowercase(edited_notice, licenses.LICENSE_WORD_PATTERN))
    assert (span.label, span.first_word, span.last_word) == ("mit", 3, length + 2)
    assert span.score == (length - 5) / length


def test_insertions_and_deletions_are_limited_only_by_score_threshold(spark):
    words = tokenize_lowercase(NOTICE_BY_LABEL["mit"], licenses.LICENSE_WORD_PATTERN)
    length, length_deltas = len(words), range(-25, 35)
    texts = [
        (n, " ".join(words[:30] + ["extra"] * n + words[30 - min(n, 0) :]))
        for n in length_deltas
    ]
    scores = {
        n: min(length, length + n) / max(length, length + n) for n in length_deltas
    }
    spans_df = licenses.find_license_spans(documents(spark, texts))
    assert collect_multiset(spans_df, "doc_id", "label", "first_word", "last_word") == {
        (n, "mit", 0, length + n - 1): 1 for n in length_deltas if scores[n] >= 0.7
    }
    assert all(span.score == scores[span.doc_id] for span in spans_df.collect())


def test_spurious_matches_and_adjacent_notices_do_not_split_spans(spark):
    words = tokenize_lowercase(NOTICE_BY_LABEL["mit"], licenses.LICENSE_WORD_PATTERN)
    texts = [
        f"deal in the Software. {NOTICE_BY_LABEL['mit']} Sell copies of the Software.",
        " ".join(
            [
                *words[:30],
                "but only subject to the following rules of ours",
                *words[30:],
            ]
        ),
        f"{NOTICE_BY_LABEL['unlicense']} " * 3,
        f"Not either version 3 of the License. {NOTICE_BY_LABEL['gpl-2']}",
        f"{NOTICE_BY_LABEL['gpl-2']} Or take either version 3 of the License.",
    ]
    result = collect_by_id(licenses.scan_licenses(documents(spark, enumerate(texts))))
    actual = [
        (result[n].labels, result[n].n_spans, result[n].score)
        for n in range(len(texts))
    ]
    assert actual[:3] == [("mit", 1, 1), ("mit", 1, 67 / 76), ("unlicense", 3, 1)]
    # Required words must appear in order. In the last text, 35 of 50 words match gpl-3 in order.
    assert actual[3:] == [("gpl-2", 1, 1), ("gpl-2,gpl-3", 2, 1)]
    repeated_df = documents(
        spark, [(n, f"{text} " * 3) for n, text in enumerate(NOTICE_BY_LABEL.values())]
    )
    self_matches_df = licenses.find_license_spans(repeated_df, NOTICES).filter(
        "doc_id = template"
    )
    assert collect_multiset(self_matches_df, "label", "score") == {
        (label, 1): 3 for label in NOTICE_BY_LABEL
    }


def test_spans_need_enough_ordered_matches_and_required_words(spark):
    words = NOTICE_BY_LABEL["mit"].split()
    swapped = [
        word
        for n in range(0, 60, 6)
        for word in words[n + 3 : n + 6] + words[n : n + 3]
    ]
    texts = [
        " ".join(words[:25]),
        " ".join(swapped),
        NOTICE_BY_LABEL["gpl-2"],
        NOTICE_BY_LABEL["gpl-3"],
        f"{NOTICE_BY_LABEL['isc']} and {NOTICE_BY_LABEL['bsd']} {NOTICE_BY_LABEL['bsd']}",
    ]
    result = collect_by_id(licenses.scan_licenses(documents(spark, enumerate(texts))))
    actual = [(result[n].labels, result[n].n_spans) for n in range(len(texts))]
    assert actual == [("", 0), ("", 0), ("gpl-2", 1), ("gpl-3", 1), ("bsd,isc", 3)]


def test_duplicate_rows_count_as_one_document(spark):
    docs = documents(spark, [(None, "cc by nc"), (None, "cc by nc"), (None, "other")])
    assert collect_multiset(licenses.scan_licenses(docs), "doc_id", "n_base") == {
        (None, 1): 1,
        (None, 0): 1,
    }


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.find_license_spans(
            documents(spark, []), [LicenseTemplate("mit", "MIT license")]
        )

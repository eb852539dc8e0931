import random
from collections import Counter
from hashlib import sha256

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seasonlake.llm import fill_in_middle, text_frames
from seasonlake.llm.fill_in_middle import InfillingConfig
from seasonlake.llm.text_frames import FramedText
from tests.compare import collect_multiset, get_physical_plan
from tests.llm.corpus import documents, prose, with_clashing_columns


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, infilling: InfillingConfig
) -> tuple:
    text, digest = text or "", sha256(f"{infilling.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    is_ineligible = (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in infilling.sentinels)
    )
    if is_ineligible or draws[2] % 100 >= infilling.percent:
        return doc_id, len(text), "plain", None, None, text, text
    middle_start, middle_end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    parts = text[:middle_start], text[middle_start:middle_end], text[middle_end:]
    prefix, middle, suffix = map(str.__add__, infilling.sentinels, parts)
    if draws[3] % 100 < infilling.spm_percent:
        return (
            doc_id,
            len(text),
            "spm",
            middle_start,
            middle_end - middle_start,
            suffix + prefix + middle,
            text,
        )
    return (
        doc_id,
        len(text),
        "psm",
        middle_start,
        middle_end - middle_start,
        prefix + suffix + middle,
        text,
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(32)
    alphabet = "<>PSM|é\U0001f600́\0\n a"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(40))))
        for n in range(-50, 250)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, "a <S> b"),
        (2**62, prose(rng, 40_000)),
    ]
    return rows + rows[:10]


@pytest.mark.parametrize(
    ("frame_chars", "infilling"),
    [
        (3, InfillingConfig()),
        (1 << 14, InfillingConfig(7, 50, 50, ("[pre]", "[mid]", "[suf]"))),
    ],
)
def test_matches_reference_for_any_frame_size(spark, frame_chars, infilling):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    framed_df = fill_in_middle.store(docs_df, infilling, frame_chars)
    examples_df = fill_in_middle.transform(framed_df, infilling)
    expected = [
        reference_fill_in_middle(*row, infilling) for row in make_edge_case_rows()
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert collect_multiset(fill_in_middle.texts(examples_df, infilling)) == Counter(
        expected
    )
    digests_df = fill_in_middle.compute_digests(examples_df, infilling)
    assert collect_multiset(digests_df) == Counter(
        (*row[:5], *(sha256(text.encode()).hexdigest() for text in row[5:]))
        for row in expected
    )
    assert "Exchange" not in get_physical_plan(digests_df)


def test_restores_original_text_regardless_of_frame_boundaries(spark):
    # The last three outputs are intentionally malformed.
    outputs = ["<P>a<<S>c<M>b", "<P><S><M>", "<P>a<S>c", "x<P><S><M>", "<S>c<P>a<M>b"]
    framed_df = fill_in_middle.store(
        documents(spark, enumerate(outputs)), frame_chars=2
    )
    restored_df = fill_in_middle.texts(
        framed_df.withColumn("form", lit("psm"))
    ).orderBy("doc_id")
    assert [row.restored for row in restored_df.collect()] == [
        "a<bc",
        "",
        None,
        None,
        None,
    ]


@given(st.text(), st.integers(1, 6), st.data())
def test_splits_and_joins_frames(text, frame_chars, data):
    offset = data.draw(st.integers(0, len(text)))
    before, after = FramedText.of(text, frame_chars).split(offset)
    assert (before.text(), len(before), after.text()) == (
        text[:offset],
        offset,
        text[offset:],
    )
    swapped = FramedText.join([after, before])
    assert swapped.split(len(after))[1].text() == text[:offset]
    decompressor = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True)
    assert (
        decompressor.decompress(b"".join(swapped.frames)).decode()
        == text[offset:] + text[:offset]
    )


def test_split_decompresses_only_the_affected_frame(monkeypatch):
    framed_text = FramedText.of(prose(random.Random(33), 2_000), 100)
    decompressed_frames = []
    decompress = text_frames._decompress
    monkeypatch.setattr(
        text_frames,
        "_decompress",
        lambda frame: decompressed_frames.append(frame) or decompress(frame),
    )
    framed_text.split(500)
    framed_text.split(1_234)
    assert decompressed_frames == [framed_text.frames[12]]


@pytest.mark.parametrize(
    "sentinels", [("a", "ab", "c"), ("|p|", "|m|", "|s|"), ("", "m", "s")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError):
        InfillingConfig(sentinels=sentinels)


def test_empty_input(spark):
    examples_df = fill_in_middle.transform(fill_in_middle.store(documents(spark, [])))
    assert fill_in_middle.compute_digests(examples_df).count() == 0

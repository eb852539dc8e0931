import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seasonlake.llm import piece_model, piece_search, sentence_pieces
from seasonlake.llm.piece_model import SentencePieceModel
from seasonlake.llm.settings import get_tokenizer_model_path
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_clashing_columns,
)

REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=get_tokenizer_model_path())
MODEL = SentencePieceModel(Path(get_tokenizer_model_path()).read_bytes())

any_id = st.integers(0, REFERENCE_PROCESSOR.get_piece_size() - 1)
fragments = st.one_of(
    any_id.map(
        lambda piece_id: REFERENCE_PROCESSOR.id_to_piece(piece_id).replace("▁", "")
    ),
    st.sampled_from([" ", "   ", "▁", "\n", "\r", "=", "<s>", "<0x41>", "\x00"]),
    st.text(max_size=3),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5))
def test_backtracking_encoder_matches_reference_bpe(texts):
    assert MODEL.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(any_id, st.integers(0, 300)), max_size=8))
def test_decode_matches_reference_for_arbitrary_ids(ids):
    assert MODEL.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == REFERENCE_PROCESSOR.decode(ids)


def test_repeated_characters_with_tied_merges_match_reference():
    texts = [symbol * length for symbol in " =a" for length in [*range(70), 3_001]]
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


@pytest.mark.parametrize("longest_in_step", [0, 20, 1_000])
def test_ids_are_unaffected_by_search_strategy_or_full_cache(
    longest_in_step, monkeypatch
):
    monkeypatch.setattr(piece_search, "_LONGEST_IN_STEP", longest_in_step)
    monkeypatch.setattr(piece_model, "_CACHED_SEGMENTS", 50)
    rng = random.Random(longest_in_step)
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(60))) for _ in range(80)]
    for _ in range(20):
        texts = [
            " ".join(rng.choices([*words, "\x01", "\n", "🦆"], k=n)) for n in (0, 1, 30)
        ]
        assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
            texts
        )


def test_round_trip_with_edge_case_rows(spark):
    rng = random.Random(5)
    long_word = "".join(rng.choices("etaoinshr", k=100_000))
    rows = [(1, None), (2, ""), (3, " a▁b\n"), (4, prose(rng, 400_000)), (5, long_word)]
    rows += [(None, "twice")] * 2
    docs = with_clashing_columns(documents(spark, rows))
    result = sentence_pieces.encode_and_decode(
        docs, get_tokenizer_model_path()
    ).collect()
    expected = [
        (doc_id, REFERENCE_PROCESSOR.encode(text or "")) for doc_id, text in rows
    ]
    assert [tuple(row) for row in result] == [
        (doc_id, ids, REFERENCE_PROCESSOR.decode(ids)) for doc_id, ids in expected
    ]
    uri = Path(get_tokenizer_model_path()).as_uri()
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, uri), uri)
    assert [row.text for row in decoded.collect()] == [row.decoded for row in result]


def test_invalid_ids_decode_as_unknown_pieces(spark):
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int64())})
    encoded = table(spark, [(1, None), (2, []), (3, [None, -1, 2**40])], schema)
    result = collect_by_id(sentence_pieces.decode(encoded, get_tokenizer_model_path()))
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        "",
        "",
        REFERENCE_PROCESSOR.decode([0, 0, 0]),
    ]


def test_empty_input(spark):
    assert (
        sentence_pieces.encode_and_decode(
            documents(spark, []), get_tokenizer_model_path()
        ).count()
        == 0
    )

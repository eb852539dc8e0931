"""A BPE SentencePiece tokenizer that encodes and decodes Arrow arrays.

See :mod:`seasonlake.llm.piece_search` for how pieces are found without merging whole texts.
"""

import re
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from seasonlake.llm.arrays import (
    get_string_buffers,
    binary_array_from_buffers,
    build_list_array,
    lengths_to_offsets,
)
from seasonlake.llm.piece_search import NO_PIECE, BpeEncoder

SPACE_MARK = "▁"
_CACHED_SEGMENTS = 1 << 18
_LONGEST_CACHED = 48
# Matches the surrogates that Python's "surrogateescape" handler emits for invalid UTF-8 bytes.
_STRAY_BYTE = re.compile("[\udc80-\udcff]")
_PROBE = " Two  spaces, 3 tabs\t\t\t<s> and internationalisation: é中\U0010ffff \n"


class SentencePieceModel:
    """A sentencepiece-compatible tokenizer that uses the library only to load and normalise.

    The model must be BPE with byte fallback, preserve whitespace, and have no user-defined
    pieces. It is rejected if the library and this class encode a probe text differently.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._normalize = processor.normalize
        self._adds_space = processor.normalize("a") == f"{SPACE_MARK}a"
        pieces = [processor.id_to_piece(piece_id) for piece_id in all_ids]
        ids = {
            pieces[i]: i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        self._search = BpeEncoder(
            pieces, {p: processor.get_score(i) for p, i in ids.items()}
        )
        self._byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._index_boundaries()
        self._index_surfaces(processor, ids)
        # LRU cache of segment encodings. Arrow needs a tenth of the memory of Python objects.
        self._segments = pa.array([], pa.large_binary())
        self._encodings = pa.array([], pa.list_(pa.int32()))
        if self.encode(pa.array([_PROBE]))[0].as_py() != processor.encode(_PROBE) or (
            SPACE_MARK * 2 not in processor.normalize(_PROBE)
        ):
            raise ValueError(
                "not a merge-type model with byte fallback that keeps white space"
            )

    def _index_boundaries(self) -> None:
        """Index the byte pairs that occur in no piece and so always mark a token boundary."""
        self._is_boundary = np.ones((256, 256), bool)
        self._is_boundary[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._search.ids for pair in pairwise(piece.encode())
        }:
            self._is_boundary[pair] = False
        alphabet = set().union(*self._search.ids)
        self._separator = next(
            char for char in map(chr, count(1)) if char not in alphabet
        )

    def _index_surfaces(
        self, processor: SentencePieceProcessor, ids: dict[str, int]
    ) -> None:
        """Build the lookup from token id to decoded bytes. Control ids map to empty bytes."""
        surfaces = [b""] * processor.get_piece_size()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._opens_word = np.zeros(len(surfaces), bool)
        for piece, piece_id in ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
            self._opens_word[piece_id] = self._adds_space and piece.startswith(
                SPACE_MARK
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in surfaces])

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode all segments as one text, ending each with an out-of-vocabulary separator."""
        text = self._separator.join([*segments.cast(pa.large_string()).to_pylist(), ""])
        longest = self._search.longest_matches(text)
        data = np.frombuffer(text.encode(), np.uint8)
        is_char_start = data & 0xC0 != 0x80
        # One slot per byte: a piece fills only its first slot, an unmatched character all of its slots.
        slots = np.full(len(data), NO_PIECE, np.int32)
        slots[is_char_start] = self._search.choose(longest)
        is_unmatched = (longest == NO_PIECE)[
            np.cumsum(is_char_start, dtype=np.int32) - 1
        ]
        slots[is_unmatched] = self._byte_ids[data[is_unmatched]]
        separator_len = len(self._separator.encode())
        offsets = lengths_to_offsets(
            pc.binary_length(segments).to_numpy() + separator_len
        )
        slots[offsets[1:, None] - np.arange(1, separator_len + 1)] = NO_PIECE
        filled = np.flatnonzero(slots != NO_PIECE)
        return build_list_array(
            slots[filled], np.diff(np.searchsorted(filled, offsets))
        )

    def _recall_segments(self, segments: pa.Array) -> pa.ListArray:
        """Return token ids for distinct segments, encoding only cache misses, and update the cache."""
        indices = pc.index_in(segments, self._segments).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        is_unused = np.ones(len(self._segments), bool)
        is_unused[indices[~is_miss]] = False
        indices[is_miss] = len(self._segments) + np.arange(is_miss.sum())
        new_encodings = self._encode_segments(segments.filter(is_miss))
        encodings = pa.concat_arrays([self._encodings, new_encodings]).take(indices)
        is_cacheable = pc.less_equal(pc.binary_length(segments), _LONGEST_CACHED)
        self._segments, self._encodings = (
            pa.concat_arrays([recent.filter(is_cacheable), cached.filter(is_unused)])[
                :_CACHED_SEGMENTS
            ]
            for recent, cached in [
                (segments, self._segments),
                (encodings, self._encodings),
            ]
        )
        return encodings

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, splitting at safe boundaries and deduplicating segments."""
        normalized = [
            self._normalize(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, text_offsets = get_string_buffers(pa.array(normalized, pa.large_binary()))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._is_boundary[data[:-1], data[1:]]
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        segments = binary_array_from_buffers(data, split_offsets).dictionary_encode()
        encodings = self._recall_segments(segments.dictionary).take(segments.indices)
        id_offsets = encodings.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(pa.array(id_offsets), encodings.values)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each token id sequence to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = sequences.flatten().to_numpy()
        data, byte_offsets = get_string_buffers(self._surfaces.take(ids))
        texts = []
        for start, stop in pairwise(
            lengths_to_offsets(sequences.value_lengths().to_numpy()).tolist()
        ):
            # Control ids produce no output, but a multi-byte character cannot span one.
            control_positions = start + np.flatnonzero(
                self._is_control[ids[start:stop]]
            )
            split_offsets = byte_offsets[[start, *control_positions, stop]]
            text = "".join(
                _decode_utf8(data[a:b].tobytes()) for a, b in pairwise(split_offsets)
            )
            first = next(
                (pos for pos in range(start, stop) if not self._is_control[ids[pos]]),
                None,
            )
            texts.append(
                text[1:] if first is not None and self._opens_word[ids[first]] else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _STRAY_BYTE.sub("�", data.decode(errors="surrogateescape"))

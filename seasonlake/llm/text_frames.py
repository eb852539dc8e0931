"""Seekable compressed text, stored as independent zstandard frames with cumulative lengths.

Each text is stored in two columns: ``frames`` and ``ends``, the end offset of each frame in code
points. Offsets are located by binary search on ``ends``, so splitting decompresses at most one
frame and concatenation needs no decompression. The concatenated frames form a valid zstandard file.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
import zstandard

FRAME_CHARS = 1 << 14
SCHEMA = "frames array<binary>, ends array<long>"


@cache
def _get_codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return (
        zstandard.ZstdCompressor(level=1, write_checksum=True),
        zstandard.ZstdDecompressor(),
    )


def _compress(text: str) -> bytes:
    return _get_codec()[0].compress(text.encode())


def _decompress(frame: bytes) -> bytes:
    return _get_codec()[1].decompress(frame)


@dataclass(frozen=True, slots=True)
class FramedText:
    """Text compressed into non-empty frames on code point boundaries. Empty text has no frames."""

    frames: Sequence[bytes]
    ends: Sequence[int]

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        starts = range(0, len(text), frame_chars)
        frames = [_compress(text[start : start + frame_chars]) for start in starts]
        return cls(frames, [min(start + frame_chars, len(text)) for start in starts])

    @classmethod
    def join(cls, parts: Sequence[FramedText]) -> FramedText:
        starts = accumulate(map(len, parts), initial=0)
        ends = [
            start + end
            for part, start in zip(parts, starts, strict=False)
            for end in part.ends
        ]
        return cls([frame for part in parts for frame in part.frames], ends)

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def split(self, offset: int) -> tuple[FramedText, FramedText]:
        """Split after ``offset`` code points, decompressing only a frame that spans the split."""
        frames, ends, head_frame_count = self.frames, self.ends, 0
        if offset:
            index = bisect_left(ends, offset)
            head_frame_count = index + 1
            if trailing_chars := ends[index] - offset:
                text = _decompress(frames[index]).decode()
                split_frames = _compress(text[:-trailing_chars]), _compress(
                    text[-trailing_chars:]
                )
                frames = [*frames[:index], *split_frames, *frames[head_frame_count:]]
                ends = [*ends[:index], offset, *ends[index:]]
        tail = FramedText(
            frames[head_frame_count:], [end - offset for end in ends[head_frame_count:]]
        )
        return FramedText(frames[:head_frame_count], ends[:head_frame_count]), tail

    def partition(self, separator: str) -> tuple[FramedText, FramedText] | None:
        """Split around the first ``separator``, which may span frames. Return None if not found."""
        overlap = ""
        for data, end in zip(self.stream(), self.ends, strict=True):
            window = overlap + data.decode()
            if (match_index := window.find(separator)) >= 0:
                head, tail = self.split(end - len(window) + match_index)
                return head, tail.split(len(separator))[1]
            overlap = window[-len(separator) :]
        return None

    def stream(self) -> Iterator[bytes]:
        """Iterate over the text as UTF-8 bytes, decompressing one frame at a time."""
        return map(_decompress, self.frames)

    def text(self) -> str:
        return b"".join(self.stream()).decode()

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for data in self.stream():
            digest.update(data)
        return digest.hexdigest()


def iter_texts(batch: pa.RecordBatch) -> Iterator[FramedText]:
    """Yield a :class:`FramedText` for each row, treating nulls as empty text."""
    for frames, ends in zip(batch["frames"], batch["ends"], strict=True):
        yield FramedText(frames.as_py() or [], ends.as_py() or [])


def with_texts(batch: pa.RecordBatch, texts: Iterable[FramedText]) -> pa.RecordBatch:
    """Return ``batch`` with the ``SCHEMA`` columns added or replaced from ``texts``."""
    texts = list(texts)
    text_columns = {
        "frames": pa.array([text.frames for text in texts], pa.list_(pa.binary())),
        "ends": pa.array([text.ends for text in texts], pa.list_(pa.int64())),
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | text_columns
    )

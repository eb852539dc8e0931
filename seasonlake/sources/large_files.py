"""Split large JSON files into chunks with the same structure, for parallel parsing.

Spark's JSON functions operate on whole values, so parsing a nested file with them keeps several
copies of it in one task's memory. Instead, each large file is scanned once, in place, to validate
it and find its element boundaries. The task emits small chunks, which are then shuffled::

    {"2024": {"fall": {"data": [a, b, c]}}}  ->  {"2024":{"fall":{"data":[a, b]}}}  first_pos 0
                                                 {"2024":{"fall":{"data":[c]}}}     first_pos 2

Small files are neither split nor shuffled, and never leave the JVM.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from seasonlake.functions.skew import get_num_partitions
from seasonlake.workers import ship_library

CHUNK_BYTES = 4 << 20
# Matches every key of an object when used in the path to a file's arrays.
WILDCARD_KEY = None

_CHUNK_SCHEMA = "run_id long, kind string, content binary, first_pos int, number int"
_WHITE_SPACE = re.compile(rb"[ \t\r\n]*")
# Longest unparsed suffix of a number truncated at the window boundary, such as "e+" in "1e+".
_MAX_TRUNCATED_NUMBER_TAIL = 2
# Longest token, other than a string, that a window can truncate: an escaped surrogate pair.
_MAX_TRUNCATED_TOKEN_LENGTH = 12


def split_large_files(
    files_df: DataFrame, path: Sequence[str | None], piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split each ``content`` larger than ``piece_bytes`` into chunks of about that size.

    ``path`` lists the keys that lead to the arrays. Each chunk holds consecutive, complete elements
    of one array, starting at index ``first_pos``. For duplicate keys, the last value is used. A
    value of the wrong type along the path becomes null in the chunk, and a file with any invalid
    JSON produces a single row with null content.
    """
    df = files_df.select("run_id", "kind", "content", lit(0).alias("first_pos"))
    is_large = (octet_length("content") > piece_bytes).eqNullSafe(True)
    if df.filter(is_large).isEmpty():
        return df
    ship_library(files_df.sparkSession)
    chunks_df = (
        df.filter(is_large)
        .withColumn("run_id", col("run_id").cast("long"))
        .mapInArrow(partial(_split_arrow_batches, path, piece_bytes), _CHUNK_SCHEMA)
        .repartition(
            get_num_partitions(files_df.sparkSession), "run_id", "kind", "number"
        )
        .select("run_id", "kind", col("content").cast("string"), "first_pos")
    )
    return df.filter(~is_large).union(chunks_df)


def _split_arrow_batches(
    path: Sequence[str | None], piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        data = memoryview(file_row["content"][0].as_buffer())
        for chunk_index, (content, first_pos) in enumerate(
            iter_json_chunks(data, path, piece_bytes)
        ):
            yield pa.record_batch(
                {
                    "run_id": file_row["run_id"],
                    "kind": file_row["kind"],
                    "content": pa.array([content], pa.binary()),
                    "first_pos": pa.array([first_pos], pa.int32()),
                    "number": pa.array([chunk_index], pa.int32()),
                }
            )


def iter_json_chunks(
    data: memoryview, path: Sequence[str | None], piece_bytes: int
) -> Iterator[tuple[bytes | None, int]]:
    """Lazily yield ``(content, first_pos)`` for each chunk of a file."""
    scanner = _JsonScanner(data, piece_bytes)
    try:
        chunks = scanner.pieces(path)
        scanner.expect(b"")
    except (ValueError, RecursionError):
        yield None, 0
        return
    for opening, elements, closing, first_pos in chunks:
        yield b"".join([opening, data[elements], closing]), first_pos


class _Piece(NamedTuple):
    opening: bytes
    elements: slice = slice(0)
    closing: bytes = b""
    first_pos: int = 0

    def under(self, key: bytes) -> "_Piece":
        return self._replace(
            opening=b"{%b:%b" % (key, self.opening), closing=self.closing + b"}"
        )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _may_be_truncated(error: json.JSONDecodeError) -> bool:
    """Return whether the error could be caused by truncation at the window boundary.

    If not, there is no need to decode the rest of the file.
    """
    return error.msg.startswith(
        "Unterminated string"
    ) or error.pos + _MAX_TRUNCATED_TOKEN_LENGTH >= len(error.doc)


class _JsonScanner:
    """Scans a file's outer JSON structure, using the standard decoder to skip nested values."""

    _decoder = json.JSONDecoder(object_hook=len, parse_constant=_reject_json_constant)

    def __init__(self, data: memoryview, piece_bytes: int):
        self._data = data
        self._piece_bytes = piece_bytes
        self._at = 0
        # Only this window is decoded at a time. Latin-1 keeps character and byte offsets equal.
        self._window, self._window_start = "", 0

    def pieces(self, path: Sequence[str | None]) -> list[_Piece]:
        """Scan the next JSON value and return its chunks."""
        if self._accept(b"{" if path else b"["):
            return self._members(path) if path else self._elements()
        self._skip_value()
        return [_Piece(b"null")]

    def _members(self, path: Sequence[str | None]) -> list[_Piece]:
        chunks_by_key = {}
        for _ in self._until(b"}"):
            raw_key = bytes(self._data[self._skip_value()])
            if not isinstance(key := json.loads(raw_key.decode(errors="replace")), str):
                raise ValueError("a key must be a string")
            self.expect(b":")
            if path[0] in (WILDCARD_KEY, key):
                chunks_by_key[key] = [
                    chunk.under(raw_key) for chunk in self.pieces(path[1:])
                ]
            else:
                self._skip_value()
        return [chunk for chunks in chunks_by_key.values() for chunk in chunks] or [
            _Piece(b"{}")
        ]

    def _elements(self) -> list[_Piece]:
        starts, stops = [], []
        for position, _ in enumerate(self._until(b"]")):
            span = self._skip_value()
            if starts and span.stop - starts[-1][0] <= self._piece_bytes:
                stops.pop()
            else:
                starts.append((span.start, position))
            stops.append(span.stop)
        return [
            _Piece(b"[", slice(start, stop), b"]", position)
            for (start, position), stop in zip(starts, stops, strict=True)
        ] or [_Piece(b"[]")]

    def _until(self, closing: bytes) -> Iterator[None]:
        """Yield before each comma-separated item, up to the ``closing`` token."""
        if not self._accept(closing):
            yield
            while self._accept(b","):
                yield
            self.expect(closing)

    def expect(self, token: bytes) -> None:
        """Consume ``token`` or raise ``ValueError``. An empty token matches the end of the file."""
        if not self._accept(token):
            raise ValueError(f"expected {token!r} at byte {self._at}")

    def _accept(self, token: bytes) -> bool:
        self._at = _WHITE_SPACE.match(self._data, self._at).end()
        is_match = bytes(self._data[self._at : self._at + 1]) == token
        self._at += is_match
        return is_match

    def _skip_value(self) -> slice:
        start = _WHITE_SPACE.match(self._data, self._at).end()
        while True:
            window_end = self._window_start + len(self._window)
            is_last_window = window_end == len(self._data)
            try:
                _, end_offset = self._decoder.raw_decode(
                    self._window, start - self._window_start
                )
            except json.JSONDecodeError as error:
                if is_last_window or not _may_be_truncated(error):
                    raise
            else:
                self._at = self._window_start + end_offset
                if is_last_window or self._at + _MAX_TRUNCATED_NUMBER_TAIL < window_end:
                    return slice(start, self._at)
            window_size = max(self._piece_bytes, 2 * (window_end - start))
            self._window = str(self._data[start : start + window_size], "latin-1")
            self._window_start = start

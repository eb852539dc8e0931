"""Numpy and Arrow helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# How much text a task works on at once. Its arrays take about twenty times as much memory.
CHUNK_BYTES = 8 << 20
_ROW_BYTES = 64


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end with the row that reaches ``limit`` bytes of text.

    The cuts depend only on the rows and their order, not on how they arrive.
    """
    held, room = [], limit
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start = 0
        while start < len(batch):
            used = ends[start - 1] if start else 0
            stop = min(int(np.searchsorted(ends, used + room)) + 1, len(batch))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - used
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], limit
    if held:
        yield pa.concat_batches(held)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """The batches of each run of rows that agree in the integer columns ``key``."""

    def pieces() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in key])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
                yield keys[start].tolist(), batch.slice(start, stop - start)

    return (map(itemgetter(1), run) for _, run in groupby(pieces(), itemgetter(0)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``[start, start + length)``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and its offsets into them."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array_from_buffers(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between byte offsets, without a copy."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them. Repeats are not sorted."""
    encoded = pa.array(values).dictionary_encode()
    found = encoded.dictionary.to_numpy()
    order = np.argsort(found)
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    return found[order], places[encoded.indices.to_numpy()]


def hash_strings(
    strings: pa.Array, digest: Callable[[bytes], int] = xxh3_64_intdigest
) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(digest, values), np.uint64, len(values))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space, with A to Z in lower case.

    Returns the distinct words, each word's place among them, and the number of words per text.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pieces.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    offsets = pieces.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return encoded.dictionary, codes[is_word], np.diff(offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of :func:`split_words` in order, and their number per text."""
    vocabulary, codes, lengths = split_words(texts)
    return hash_strings(vocabulary)[codes], lengths

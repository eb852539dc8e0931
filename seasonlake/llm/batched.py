"""Batched shuffles that pack all data for a sender-receiver pair into one row of arrays.

Spark then hashes, sorts and serializes one row per pair instead of one per element. Responses
preserve request order, so they need no keys. Each array is stored as a binary value holding its
bytes and NumPy type code, because Spark writes list columns to Parquet element by element.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seasonlake.llm.tasks import map_batches, map_cogroups

ROUTING_SCHEMA = "receiver long, sender long"
_SCATTER_BATCH_ROWS = 1 << 20

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    )


def build_packed_schema(scalar_schema: str, *array_names: str) -> str:
    return ", ".join([scalar_schema, *(f"{name} binary" for name in array_names)])


def _serialize_array(values: np.ndarray) -> bytes:
    return values.tobytes() + values.dtype.char.encode()


def _deserialize_array(payload: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(payload)[:-1], chr(payload[-1]))


def unpack_arrays(row: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [_deserialize_array(row[name][0].as_py()) for name in names]


def pack_row(**values) -> pa.Table:
    return pa.table(
        {
            name: [_serialize_array(value) if np.ndim(value) else value]
            for name, value in values.items()
        }
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal shards, so sorted keys are grouped by shard."""
    return ((keys >> 32) + 2**31) * num_shards >> 32


def deal(sender: int, receivers: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Partition ``columns`` into one packed row per receiver, preserving element order."""
    downcast_receivers = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(downcast_receivers, kind="stable")
    starts = np.flatnonzero(np.diff(receivers[order].astype(np.int64), prepend=-1))
    unique_receivers = receivers[order[starts]]
    sizes = np.diff(starts, append=len(order))
    return _rows(
        sender,
        unique_receivers,
        sizes,
        {name: array[order] for name, array in columns.items()},
    )


def _rows(
    sender: int, receivers: np.ndarray, sizes: np.ndarray, columns: dict
) -> pa.Table:
    routing_columns = {
        "receiver": receivers.astype(np.int64),
        "sender": np.full(len(sizes), sender),
    }
    ends = np.cumsum(sizes)
    payloads = {
        name: list(map(_serialize_array, np.split(array, ends)[:-1]))
        for name, array in columns.items()
    }
    return pa.table(routing_columns | payloads)


class Inbox:
    """One receiver's packed rows, exposed as arrays concatenated in sender order."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self._order = np.argsort(rows["sender"].to_numpy())
        self.receiver = rows["receiver"][0].as_py()

    def __getitem__(self, name: str) -> np.ndarray:
        payloads = self._rows[name].to_numpy()[self._order]
        return np.concatenate(
            [_deserialize_array(payload) for payload in payloads if payload]
        )

    def answer(self, key_column: str, **columns: np.ndarray) -> pa.Table:
        """Build responses with one element of each column per 64-bit key in ``key_column``."""
        senders = self._rows["sender"].to_numpy()[self._order]
        sizes = pc.binary_length(self._rows[key_column]).to_numpy()[self._order] // 8
        return _rows(self.receiver, senders, sizes, columns)


def sharded_lookup(
    probe_df: DataFrame,
    get_probe_keys: KeyExtractor,
    lookup_df: DataFrame,
    get_lookup_keys: KeyExtractor,
    num_shards: int,
    shard_range: range,
) -> DataFrame:
    """Left-join batches of hashed keys to a lookup table, for the shards in ``shard_range``.

    Each row of ``probe_df`` is a ``receiver`` for which ``get_probe_keys`` returns ascending keys.
    Each row of ``lookup_df`` has one key, from ``get_lookup_keys``, and a struct of numeric
    ``values``. The result has one array per struct field, with 0 for unmatched keys. Each probe row
    requests a key only once, which avoids hot keys.
    """
    names = lookup_df.schema["values"].dataType.names

    def partition_by_shard(sender: int, **columns: np.ndarray) -> pa.Table:
        shard_ids = assign_shards(columns["key"], num_shards)
        in_range = (shard_range.start <= shard_ids) & (shard_ids < shard_range.stop)
        return deal(
            sender,
            shard_ids[in_range],
            **{name: array[in_range] for name, array in columns.items()},
        )

    def scatter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return (
            partition_by_shard(row["receiver"][0].as_py(), key=get_probe_keys(row))
            for row in iter_rows(batches)
        )

    def scatter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in _coalesce_batches(batches):
            values = {name: batch["values"].field(name).to_numpy() for name in names}
            yield partition_by_shard(0, key=get_lookup_keys(batch), **values)

    requests = map_batches(
        probe_df, scatter_requests, build_packed_schema(ROUTING_SCHEMA, "key")
    )
    entries = map_batches(
        lookup_df, scatter_entries, build_packed_schema(ROUTING_SCHEMA, "key", *names)
    )
    resolve_requests = partial(_resolve_lookup_requests, names)
    return map_cogroups(
        requests,
        entries,
        "receiver",
        resolve_requests,
        build_packed_schema(ROUTING_SCHEMA, *names),
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _SCATTER_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _resolve_lookup_requests(
    names: list[str], questions: pa.Table, entries: pa.Table
) -> pa.Table:
    if not len(questions):
        return questions
    requests = Inbox(questions)
    requested_keys = requests["key"]
    if not len(entries):
        return requests.answer(
            "key", **dict.fromkeys(names, np.zeros(len(requested_keys)))
        )
    lookup_table = Inbox(entries)
    order = np.argsort(keys := lookup_table["key"])
    indices = order.take(np.searchsorted(keys[order], requested_keys), mode="clip")
    is_found = keys[indices] == requested_keys
    return requests.answer(
        "key", **{name: lookup_table[name][indices] * is_found for name in names}
    )

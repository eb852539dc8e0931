"""Tests that chunked reads match whole-file reads. The corrupt files are synthetic."""

import json
import random
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, struct, to_json

from seasonlake.sources.large_files import iter_json_chunks
from seasonlake.sources.ledgers import read_error_files
from seasonlake.sources.saved_files import read_saved_files
from seasonlake.sources.snapshots import read_snapshots
from tests.builders import record, saved
from tests.compare import collect_multiset, get_physical_plan

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)
EDGE_CASE_SNAPSHOTS = [
    '{"2024":{"fall":{"data":[1,2,3]},"fall":{"data":[4],"data":[5,"6",null,1.50]}}}',
    '{"2024":{"fall":{"data":[1]}},"\\u0032024":{"winter":{"data":[],"pagination_info":{"a":[]}}}}',
    '{"soon":{"fall":{"data":[1,2,3]}},"2024":{"Fall":{"data":[1,2,3]},"fall":{"data":"[1]"}}}',
    '{"2021":"{}","2022":{},"2023":null,"2024":{"fall":[],"winter":{},"spring":"{\\"data\\":[]}"}}',
    '{"2024":{"fall":{"data":[{"title":"星 \\" ],"},{"title":"[~]"}]}}} \n',
    '{"2024":{"fall":{"data":[1,2,3]}}} and more',
    '{"2024":{"fall":{"data":[1,2,NaN]}}}',
    '{"2024":{"fall":{"data":[1,2,3,]}}}',
    '{"2024":{"fall":{"data":[1,2,3]}},7:{}}',
    '{"2024":{"fall":{"data":[1,2,3',
    *("[{}, {}]", "{   }", '"text"', "     ", "", None),
]


@given(st.lists(VALUES), st.integers(1, 40), st.sampled_from([None, 1]), st.booleans())
def test_chunks_contain_each_element_once_in_order(
    elements, chunk_bytes, indent, ensure_ascii
):
    payload = json.dumps(elements, indent=indent, ensure_ascii=ensure_ascii).encode()
    actual = []
    for content, first_pos in iter_json_chunks(memoryview(payload), [], chunk_bytes):
        assert first_pos == len(actual)
        actual += json.loads(content)
    assert actual == elements
    assert list(iter_json_chunks(memoryview(payload[:-1]), [], chunk_bytes)) == [
        (None, 0)
    ]


def measure_chunks_and_peak_memory(snapshot: bytes) -> tuple[int, int]:
    tracemalloc.start()
    try:
        chunks = iter_json_chunks(
            memoryview(snapshot), [None, None, "data"], len(snapshot) // 100
        )
        return (
            sum(content is not None for content, _ in chunks),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_chunking_keeps_peak_memory_well_below_file_size():
    payload = json.dumps({"2024": {"fall": {"data": [record(1)] * 30_000}}}).encode()
    chunk_count, peak_bytes = measure_chunks_and_peak_memory(payload)
    assert chunk_count >= 100 and peak_bytes < len(payload) / 10


@pytest.mark.parametrize(
    "damaged", [b'"mal_id"', b'"mal_id:', b'"mal\\x":', b'"mal_id": NaN']
)
def test_rejects_corrupt_file_without_decoding_remainder(damaged):
    payload = json.dumps({"2024": {"fall": {"data": [record(1)] * 30_000}}}).encode()
    chunk_count, peak_bytes = measure_chunks_and_peak_memory(
        payload.replace(b'"mal_id":', damaged, 1)
    )
    assert chunk_count == 0 and peak_bytes < len(payload) / 10


def test_handles_read_window_ending_inside_any_token():
    payload = (
        rb'[[-1.5e+10, false, null, true, "\ud83d\ude00\\\"", {"key" : -0.25E-3}]]'
    )
    for chunk_bytes in range(1, len(payload)):
        assert list(iter_json_chunks(memoryview(payload), [], chunk_bytes)) == [
            (payload, 0)
        ]


@pytest.mark.parametrize("read", [read_snapshots, read_error_files])
def test_chunked_read_matches_whole_file_read(spark, build, test_data, read):
    edge_case_files = [
        saved(kind, content, run_id=-index)
        for index, content in enumerate(EDGE_CASE_SNAPSHOTS, 1)
        for kind in ("snapshot", "year_errors")
    ]
    sample = read_saved_files(spark, str(test_data / "sf0.001/saved_files.parquet"))
    files = sample.unionByName(build.files(*edge_case_files))

    def collect_rows(**read_options):
        return collect_multiset(
            read(files, **read_options).select(to_json(struct("*")))
        )

    assert collect_rows(piece_bytes=2) == collect_rows()


def test_large_file_is_parsed_in_parallel_and_small_files_are_not_shuffled(build):
    rng = random.Random(3)
    records = [record(rng.randrange(10**6)) for _ in range(400)]
    files = build.files(
        saved("snapshot", {"2024": {"fall": {"data": records}}}),
        saved("fetch_errors", records),
    )
    for read in (read_snapshots, read_error_files):
        rows_per_partition = collect_multiset(
            read(files, piece_bytes=2_000).select(spark_partition_id())
        )
        assert (
            rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 100
        )
        assert not {"Exchange", "MapInArrow"} & set(
            get_physical_plan(read(files)).split()
        )

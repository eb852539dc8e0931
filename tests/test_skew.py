from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from seasonlake.functions.frames import top_rows, upsert
from seasonlake.functions.skew import (
    SkewAwareLookup,
    broadcast_if_small,
    explode_range,
    repeat_rows,
    deduplicate_within_batches,
    with_offsets,
)
from seasonlake.model import LONG, TEXT, schema
from tests.compare import collect_multiset

KEY_VALUE_SCHEMA = schema(key=LONG, value=LONG)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", [None, 10**9])
def test_skew_aware_lookup_matches_regular_join(build, how, size):
    df = build.frame(
        KEY_VALUE_SCHEMA,
        [(1, n) for n in range(50)] + [(2, None), (3, 0), (3, 0), (None, 0)],
    )
    lookup_df = build.frame(
        schema(key=LONG, name=TEXT), [(1, "hot"), (2, "rare"), (4, "unused")]
    )
    joined_df = SkewAwareLookup(lookup_df, ["key"], size).join(
        df, how, spread_by=["value"]
    )
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, build, no_broadcast
):
    skewed_df = spark.range(2_000_000).select(
        lit(1).cast("long").alias("key"), col("id")
    )
    joined_df = SkewAwareLookup(build.frame(KEY_VALUE_SCHEMA, [(1, 0)]), ["key"]).join(
        skewed_df, spread_by=["id"]
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), F.max("id")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 700_000


def test_broadcast_hint_applies_only_to_small_dimensions(spark, capsys, no_broadcast):
    for row_count, expected_join in [
        (100, "BroadcastHashJoin"),
        (10**9, "SortMergeJoin"),
    ]:
        spark.range(10**12).join(
            broadcast_if_small(spark.range(row_count)), "id"
        ).explain()
        assert expected_join in capsys.readouterr().out


def test_batch_deduplication_reduces_skew_and_preserves_distinct_rows(spark):
    skewed_key = when(col("id") % 3 > 0, col("id"))
    skewed_df = spark.range(30_000, numPartitions=2).select(
        skewed_key.alias("key"), lit("text")
    )
    deduplicated_counts = collect_multiset(deduplicate_within_batches(skewed_df))
    assert deduplicated_counts.keys() == collect_multiset(skewed_df).keys()
    assert deduplicated_counts[None, "text"] <= 4


def test_explode_range_spans_chunks_and_skips_descending_ranges(build):
    df = build.frame(KEY_VALUE_SCHEMA, [(1, 11), (2, 2), (3, 1), (4, None)])
    exploded_df = explode_range(df, "number", 2, col("value"), chunk_rows=3)
    assert collect_multiset(exploded_df, "key", "number") == Counter(
        [*((1, n) for n in range(2, 12)), (2, 2)]
    )


def test_repeat_rows_replicates_by_count_column(build):
    df = build.frame(KEY_VALUE_SCHEMA, [(1, 1), (2, 4), (3, 5), (4, 23)])
    assert collect_multiset(repeat_rows(df, "value", chunk_rows=4)) == {
        (1,): 1,
        (2,): 4,
        (3,): 5,
        (4,): 23,
    }


def test_offsets_accumulate_across_chunks_and_gaps(build):
    pages = [1, 2, 3, 4, 9, 10, 20]
    sizes = [25, 0, 7, 25, 3, 1, 2]
    df = build.frame(
        schema(key=LONG, page=LONG, size=LONG),
        [(0, 5, 9), *((1, *p) for p in zip(pages, sizes))],
    )
    offsets_df = with_offsets(df, ["key"], "page", "size", chunk_rows=3)
    expected = [(0, 5, 0), *((1, *p) for p in zip(pages, accumulate(sizes, initial=0)))]
    assert collect_multiset(offsets_df, "key", "page", "offset") == Counter(expected)


def test_top_rows_ranks_nulls_first_and_keeps_duplicates(build):
    df = build.frame(
        KEY_VALUE_SCHEMA, [(1, 5), (2, None), (3, 4), (3, 4), (4, 9)]
    ).repartition(3)
    assert top_rows(df, ["value"], 3).collect() == [(1, 2, None), (2, 3, 4), (3, 3, 4)]


def test_upsert_overwrites_values_even_with_null(build):
    target_df = build.frame(KEY_VALUE_SCHEMA, [(1, 1), (2, 2)])
    updates_df = build.frame(KEY_VALUE_SCHEMA, [(2, None), (3, 3)])
    assert dict(upsert(target_df, updates_df, ["key"]).collect()) == {
        1: 1,
        2: None,
        3: 3,
    }

import random
from itertools import pairwise

import pyarrow as pa

from seasonlake.llm.components import connected_components
from tests.compare import collect_multiset
from tests.llm.corpus import table


def test_finds_components_of_long_paths_and_hubs_across_partitions(spark):
    rng = random.Random(8)
    path = rng.sample(range(300), 300)
    spokes = range(1_000, 3_000)
    edges = [
        *pairwise(path),
        *((9_999, spoke) for spoke in spokes),
        (5_000, 5_000),
        (0, 1),
        (1, 0),
    ]
    schema = pa.schema({"node": pa.int64(), "parent": pa.int64()})
    result_df = connected_components(table(spark, edges, schema).repartition(4))
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 1_000) for n in [*spokes[1:], 9_999]
    ]
    assert collect_multiset(result_df) == dict.fromkeys(expected, 1)

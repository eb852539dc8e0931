"""Cluster duplicates from their links (matching pairs) without materializing the full edge list.

Each task that finds links keeps only a link count per item and a spanning forest of the linked
items. Both are linear in the number of items, even if every pair is linked. The forests of all tasks
are then merged by a distributed connected components algorithm.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm.arrays import distinct
from seasonlake.llm.tasks import map_batches, map_groups
from seasonlake.storage.scratch import ScratchFolder, materialize

EDGES_PER_TASK = 1_000_000
LINK_COUNTS_SCHEMA = "item long, node long, parent long, links long"
_EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Union-find over ``range(size)``, where each tree's root is its smallest element."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


class LinkAccumulator:
    """Accumulates the links one task finds among ``rows`` (``item``, ``node``, ``copies``).

    An item represents ``copies`` identical rows, and its node is the smallest of their ids.
    """

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self._items = rows["item"].to_numpy()
        self._nodes = rows["node"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(rows), np.int64)
        self._forest = UnionFind(len(rows))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between row indices. Each pair may be added only once across all tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._forest.connect(left, right)

    def result(self) -> pa.RecordBatch:
        """Return one ``LINK_COUNTS_SCHEMA`` row for each item with at least one link."""
        linked = np.flatnonzero(self._links)
        return pa.record_batch(
            {
                "item": self._items[linked],
                "node": self._nodes[linked],
                "parent": self._nodes[self._forest.roots[linked]],
                "links": self._links[linked],
            }
        )


def assign_components(
    members: DataFrame, items: DataFrame, link_counts: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``, and drop ``digest``.

    ``items`` holds the ``digest``, ``item``, ``node`` and ``copies`` of each group of exact
    duplicates, and ``link_counts`` the materialized link counts from all tasks. A member with a
    null digest has no links.
    """
    link_totals = link_counts.groupBy("item").agg(F.sum("links").alias("links"))
    linked_items = materialize(
        items.join(link_totals, "item", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(
            connected_components(link_counts.select("node", "parent")), "node", "left"
        )
        .select("digest", "n_links", coalesce("parent", "node").alias("component_id"))
    )
    joined = SkewAwareLookup(linked_items, ["digest"]).join(
        members, "left", spread_by=[id_column]
    )
    defaults = {"n_links": lit(0), "component_id": col(id_column)}
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return joined.withColumns(filled_columns).drop("digest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected (``node``, ``parent``) edges to its component's smallest node.

    The smallest nodes themselves have no row. Each iteration partitions edges by their larger
    endpoint, so the edges of a high-degree node are spread evenly. A task also receives the edge to
    the smallest parent of each lower endpoint it references, which halves long paths. It then
    points every node at the smallest node of its local component.
    """
    spark = edges.sparkSession
    with ScratchFolder(spark) as scratch:
        edges = map_batches(
            edges.select("node", "parent"), _contract_batches_to_stars, _EDGE_SCHEMA
        )
        while True:
            edges = scratch.materialize(edges.distinct())
            n_edges, n_unconverged = _get_convergence_stats(edges)
            if not n_unconverged:
                return materialize(edges)
            n_partitions = max(
                spark.sparkContext.defaultParallelism, -(-n_edges // EDGES_PER_TASK)
            )
            partitioned_edges = edges.withColumn(
                "part", pmod(xxhash64("node"), n_partitions)
            )
            min_parents = edges.groupBy("node").agg(F.min("parent").alias("parent"))
            referenced_parents = partitioned_edges.select(
                "part", col("parent").alias("node")
            ).distinct()
            parent_edges = referenced_parents.join(min_parents, "node")
            edges = map_groups(
                partitioned_edges.unionByName(parent_edges),
                ["part"],
                _contract_to_stars,
                _EDGE_SCHEMA,
            )


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes that have multiple parents or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        count_if(col("is_parent") == 0).alias("parents"),
        F.max("is_parent").alias("has_child"),
    )
    is_unconverged = col("parents") + col("has_child") > 1
    return nodes.agg(F.sum("parents"), count_if(is_unconverged)).first()


def _contract_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    nodes, node_idx = distinct(
        np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    )
    forest = UnionFind(len(nodes))
    forest.connect(node_idx[: len(edges)], node_idx[len(edges) :])
    parents = nodes[forest.roots]
    return pa.table(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_to_stars(batch).to_batches()

"""Connected components of an edge list, using union-find within tasks and pointer jumping across them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.joins import join_stored_lookup
from patronlens.sources.scratch import materialize_with_metrics
from patronlens.tuning import ConfigLimit

# Limit on the number of nodes that a task holds in its union-find at a time.
UNION_FIND_NODES = ConfigLimit("spark.patronlens.unionFindNodes", 500_000)


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def union(self, left: int, right: int) -> bool:
        """Merge the sets containing two nodes. Return False if they were already in the same set."""
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self.parents[max_root] = min_root
        return min_root != max_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it. That smallest node is omitted.

    ``edges`` has two integer columns. Each task contracts its edges into star graphs. Stars that share a node are
    then shuffled to the same task, and every star is repointed to its root's root, which halves long chains. Each
    iteration starts from materialized tables.
    """
    max_nodes = UNION_FIND_NODES.of(edges.sparkSession)

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        union_find = UnionFind()
        for batch in batches:
            for src, dst in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                union_find.union(src, dst)
            if len(union_find.parents) > 2 * max_nodes:
                yield _to_star_edges(union_find)
                union_find = UnionFind()
        yield _to_star_edges(union_find)

    while True:
        stars, star_metrics = materialize_with_metrics(
            edges.mapInArrow(contract_to_stars, "node long, root long"), n=F.count("*")
        )
        roots = stars.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("rival")
        )
        roots, conflict_metrics = materialize_with_metrics(
            roots, n=F.count_if(F.col("component") != F.col("rival"))
        )
        joined = join_stored_lookup(
            stars,
            roots.select(F.col("node").alias("root"), "component"),
            ["root"],
            "left",
        )
        if (
            not conflict_metrics["n"]
            and joined.filter(F.isnotnull("component")).isEmpty()
        ):
            return roots.drop("rival")
        edges = joined.select("node", F.coalesce("component", "root").alias("root"))
        edges = edges.repartition(
            1 + star_metrics["n"] // max_nodes, "node"
        ).sortWithinPartitions("node")


def _to_star_edges(union_find: UnionFind) -> pa.RecordBatch:
    nodes = list(union_find.parents)
    return pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(union_find.find, nodes), pa.int64()),
        }
    )

"""Connected components of a document graph.

Edges are hashed into partitions of bounded size, and each partition finds its components locally. When
partitions assign different roots to a document, edges between those roots feed the next pass. Roots are
chosen by a hash of the id, so a path of ascending ids contracts as fast as any other.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.corpus import materialize_with_size, stored
from nearstay.llm.words import mix64
from nearstay.operators.joins import SizedDataFrame, skew_join

PART_LINKS = 2**18


def find_connected_components(links: DataFrame) -> SizedDataFrame:
    """Map each `doc_id` in the (`node`, `other`) edge list to `class_id`, the smallest id in its component."""
    roots = _find_roots(stored(links))
    component_ids = materialize_with_size(
        roots.groupBy("root").agg(F.min("node").alias("class_id"))
    )
    return materialize_with_size(
        skew_join(roots, component_ids, ["root"]).selectExpr(
            "node AS doc_id", "class_id"
        )
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """Map each node in a materialized edge list to the `root` of its connected component."""
    num_partitions = ceil(links.count() / PART_LINKS) or 1
    partitioned = links.withColumn(
        "part", F.expr(f"pmod(xxhash64(node), {num_partitions})")
    )
    local_roots = stored(
        partitioned.groupBy("part").applyInArrow(
            _merge_partition, "node long, root long, rank long"
        )
    )
    if num_partitions == 1:
        return local_roots.drop("rank")
    roots = materialize_with_size(
        local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("first_root"))
    )
    conflicts = skew_join(local_roots, roots, ["node"]).filter("root != first_root")
    merged_roots = _find_roots(
        stored(conflicts.selectExpr("root AS node", "first_root AS other").distinct())
    )
    root_mapping = materialize_with_size(
        merged_roots.withColumnRenamed("node", "first_root")
    )
    joined = skew_join(roots.rows, root_mapping, ["first_root"], "left")
    return stored(joined.selectExpr("node", "coalesce(root, first_root) AS root"))


def _merge_partition(links: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node in its component, using only this partition's edges."""
    node_ids = np.column_stack([links["node"], links["other"]]).ravel()
    ranks, first_indices, edges = np.unique(
        mix64(node_ids.view(np.uint64)).view(np.int64), True, True
    )
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(ranks))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return pa.table(
        {
            "node": node_ids[first_indices],
            "root": node_ids[first_indices][parent],
            "rank": ranks[parent],
        }
    )

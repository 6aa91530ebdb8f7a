"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortlab.operators.joins import lookup_join
from cohortlab.operators.ordering import get_max_task_rows
from cohortlab.sources.scratch import materialize

_STARS_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, root)`` for non-root nodes; a root is its component's minimum id.

    ``edges`` has two id columns. Two steps alternate until only disjoint stars remain: each task
    contracts a bounded number of edges into stars, then every edge is relinked to the smallest
    neighbours of its endpoints (Liu and Tarjan, 2019). No task needs all edges of a node or component.
    """
    max_rows = get_max_task_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            n_rows += len(batch)
            if n_rows >= max_rows:
                yield from map(
                    _compute_local_stars,
                    np.array_split(np.concatenate(buffer), n_rows // max_rows),
                )
                buffer, n_rows = [], 0
        if buffer:
            yield _compute_local_stars(np.concatenate(buffer))

    while True:
        materialized_edges = materialize(edges.toDF("node", "root"))
        stars = materialize(
            materialized_edges.mapInArrow(contract_partition, _STARS_SCHEMA)
        )
        if _are_disjoint(stars):
            return stars
        edges = _move_to_smallest(stars)


def _compute_local_stars(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    is_child = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent][is_child]})


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node that has a root appears exactly once across both columns."""
    endpoints = stars.selectExpr("stack(2, node, true, root, false) as (id, has_root)")
    nodes = endpoints.groupBy("id").agg(
        expr("any(has_root) and count(*) > 1 as shared")
    )
    return nodes.where("shared").count() == 0


def _move_to_smallest(stars: DataFrame) -> DataFrame:
    parents = materialize(stars.groupBy("node").agg(F.min("root").alias("parent")))
    joined = lookup_join(stars, parents, ["node"], "inner", ["root"])
    joined = lookup_join(
        joined, parents.toDF("root", "grandparent"), ["root"], "left", ["node"]
    )
    relinked = joined.selectExpr(
        "if(root = parent, node, parent) as a", "nvl(grandparent, root) as b"
    )
    return relinked.where("a != b").distinct()

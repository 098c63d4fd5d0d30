"""Connected components by local contraction, then large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratemill.cluster import materialize
from ratemill.llm.batches import prepare_workers
from ratemill.llm.checkpoints import checkpoint_and_coalesce
from ratemill.operators.relational import salted_join

EDGES_PER_BLOCK = 1 << 18


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return one edge from each node (``high``) to the minimum node of its component (``low``).

    Input edges must satisfy ``high > low``. The minimum node itself has no output row. Bounded blocks of edges are
    first contracted to stars without a shuffle. Each subsequent step is a min aggregation with map-side combine
    followed by a salted join, and a path of n nodes converges in about log2(n) steps.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield _find_local_components(pa.concat_batches(block))
                block = []
        if block:
            yield _find_local_components(pa.concat_batches(block))

    prepare_workers(edges.sparkSession)
    edges = materialize(edges.select("high", "low"))
    edges = checkpoint_and_coalesce(
        edges.coalesce(edges.count() // edges_per_block + 1).mapInArrow(
            contract_partition, edges.schema
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_coalesce(
            _small_star(checkpoint_and_coalesce(_large_star(edges)))
        )
    return edges


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find the components of one batch by repeatedly hooking each tree to its minimum neighbour and compressing paths."""
    nodes, endpoints = np.unique(
        [col.to_numpy(zero_copy_only=False) for col in edges.columns],
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch([nodes[leaves], nodes[roots[leaves]]], schema=edges.schema)


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = salted_join(edges, _min_neighbors(edges, "low"), ["low"], ["high"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbors(edges, "high"), ["high"], ["low"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    node_status = endpoints.groupBy("node").agg(
        expr("max(downward) = 1 AND count(*) > 1 AS unsettled")
    )
    return not node_status.filter("unsettled").count()

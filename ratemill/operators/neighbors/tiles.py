"""Neighbour search as a cogroup over tiles of bounded size.

Each group's queries and candidates are hash-partitioned into blocks by row key, so frequent classes and
duplicate points do not cause skew. A tile compares one query block with one candidate block and emits only
the top k per query rather than all pairs. The per-tile neighbour lists are then merged by tree aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from ratemill.cluster import MIN_TASKS, ship_package
from ratemill.functions.arrays import get_column_ddl, group_indices_by_key, to_matrix
from ratemill.functions.sql import quote
from ratemill.operators.neighbors.kernel import Eligibility, Probes, k_best
from ratemill.operators.neighbors.metrics import Metric, get_metric
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import collect_aggregates

BLOCK_ROWS = 32_768
# A tile with fewer pairs than this does not justify the overhead of a separate task.
MIN_TASK_PAIRS = 500_000
LONG_TASK_PAIRS = 300_000_000
MAX_TASKS_PER_CORE = 256
MERGE_FAN_IN = 64
SPARE_DONORS = 8


class GroupSize(NamedTuple):
    """A group's query and candidate counts, and the largest k requested by its queries."""

    queries: int
    candidates: int
    k: int


type Sizes = dict[tuple, GroupSize]


@dataclass(frozen=True)
class SearchRequest:
    """Options for a neighbour search; see :func:`ratemill.operators.neighbors.nearest`."""

    by: tuple[str, ...]
    carry: tuple[str, ...]
    exclude_self: bool
    farthest: bool
    outside: str | None
    having: str | None
    block_rows: int
    self_join: bool = False


def group_by_metric(queries: pa.Table) -> Iterator[tuple[Metric, np.ndarray]]:
    """Yield each requested metric with the row indices of the queries that use it."""
    metrics = queries["_metric"].combine_chunks().dictionary_encode()
    for code, rows in group_indices_by_key(metrics.indices.to_numpy()):
        yield get_metric(metrics.dictionary[code].as_py()), rows


def _build_probes(queries: pa.Table, candidates: pa.Table) -> Probes | None:
    if "_cells" not in queries.column_names:
        return None
    return Probes(
        np.unique(candidates["_cell"].to_numpy(), return_inverse=True)[1],
        to_matrix(queries["_cells"]),
    )


def _build_eligibility(
    request: SearchRequest, queries: pa.Table, candidates: pa.Table, vectors: np.ndarray
) -> Eligibility | None:
    if request.outside:
        folds, mask_indices = np.unique(
            queries[request.outside].to_numpy(), return_inverse=True
        )
        return Eligibility(
            mask_indices, folds[:, None] != candidates[request.outside].to_numpy()
        )
    if request.having in queries.column_names:
        features, mask_indices = np.unique(
            queries[request.having].to_numpy(), return_inverse=True
        )
        return Eligibility(mask_indices, ~np.isnan(vectors.T[features]))
    return None


def _best_candidates(
    request: SearchRequest,
    queries: pa.Table,
    candidates: pa.Table,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top k candidates, padded with -1, and their distances."""
    indices = np.full((len(queries), k), -1)
    distances = np.zeros((len(queries), k))
    if not len(candidates):
        return indices, distances
    ids = candidates["id"].to_numpy()
    for metric, rows in group_by_metric(queries):
        metric_queries = queries if len(rows) == len(queries) else queries.take(rows)
        radii = (
            metric_queries["_reach"].to_numpy()
            if "_reach" in metric_queries.column_names
            else None
        )
        search_args = (
            request.farthest,
            _build_eligibility(request, metric_queries, candidates, vectors),
            _build_probes(metric_queries, candidates),
            radii,
        )
        indices[rows], distances[rows] = k_best(
            to_matrix(metric_queries["vector"]), vectors, ids, k, metric, *search_args
        )
    return indices, distances


def _best_donors(
    request: SearchRequest,
    queries: pa.Table,
    candidates: pa.Table,
    vectors: np.ndarray,
    k: int,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return one query per missing value, with the indices and distances of its best imputation donors.

    Candidates that also lack the feature get index -1. A point with several missing values is searched once for
    an extended neighbour list. A missing value is searched individually if that list has too few donors for it,
    or if it is the point's only missing value.
    """
    missing = np.isnan(to_matrix(queries["vector"]))
    (rows, features), has_multiple_missing = (
        np.nonzero(missing),
        missing.sum(axis=1) > 1,
    )
    feature_queries = queries.take(rows).append_column(
        request.having, pa.array(features, pa.int32())
    )
    extended_k = 2 * k + SPARE_DONORS
    indices = np.full((len(queries), extended_k), -1)
    distances = np.zeros((len(queries), extended_k))
    multi_missing_queries = queries.filter(has_multiple_missing)
    indices[has_multiple_missing], distances[has_multiple_missing] = _best_candidates(
        request, multi_missing_queries, candidates, vectors, extended_k
    )
    indices = indices[rows]
    distances = distances[rows]
    if len(candidates):
        exhausted = has_multiple_missing[rows] & (indices[:, -1] < 0)
        indices[np.isnan(vectors[indices, features[:, None]])] = -1
        incomplete_rows = np.flatnonzero(~exhausted & ((indices >= 0).sum(axis=1) < k))
        indices[incomplete_rows] = -1
        indices[incomplete_rows, :k], distances[incomplete_rows, :k] = _best_candidates(
            request, feature_queries.take(incomplete_rows), candidates, vectors, k
        )
    return feature_queries, indices, distances


def compute_search_radii(
    request: SearchRequest, queries: pa.Table, candidates: pa.Table
) -> np.ndarray:
    """Return a radius per query within which these candidates fill all its neighbour lists, or infinity if they cannot."""
    vectors = to_matrix(candidates["vector"])
    k = pc.max(queries["_k"]).as_py() + request.exclude_self
    if not request.having:
        indices, distances = _best_candidates(request, queries, candidates, vectors, k)
        return np.where(indices[:, -1] >= 0, distances[:, -1], np.inf)
    indexed_queries = queries.append_column("_row", pa.array(np.arange(len(queries))))
    radii = np.zeros(len(queries))
    feature_queries, indices, distances = _best_donors(
        request, indexed_queries, candidates, vectors, k
    )
    np.maximum.at(
        radii,
        feature_queries["_row"].to_numpy(),
        np.sort(np.where(indices >= 0, distances, np.inf))[:, k - 1],
    )
    return radii


def search_tile(
    request: SearchRequest, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return one row per query, or per missing value if ``request.having`` is set, with its ``neighbors``.

    Distances are negated in a farthest-neighbour search. Candidates must be sorted by id, or by ``_cell`` and id
    if the queries have a ``_cells`` mask.
    """
    vectors = to_matrix(candidates["vector"])
    k = pc.max(queries["_k"]).as_py() + request.exclude_self
    if request.having:
        queries, indices, distances = _best_donors(
            request, queries, candidates, vectors, k
        )
    else:
        indices, distances = _best_candidates(request, queries, candidates, vectors, k)

    keep_mask = indices >= 0
    if request.exclude_self and len(candidates):
        keep_mask &= (
            candidates["id"].to_numpy()[indices] != queries["id"].to_numpy()[:, None]
        )
    keep_mask &= keep_mask.cumsum(axis=1) <= queries["_k"].to_numpy()[:, None]
    fields = {
        "distance": pa.array(
            -distances[keep_mask] if request.farthest else distances[keep_mask]
        )
    }
    fields |= {
        name: candidates[name].combine_chunks().take(indices[keep_mask])
        for name in ("id", *request.carry)
    }
    if request.having:
        features = queries[request.having].to_numpy()[np.nonzero(keep_mask)[0]]
        fields["value"] = pa.array(vectors[indices[keep_mask], features], pa.float64())
    offsets = np.concatenate([[0], keep_mask.sum(axis=1).cumsum()]).astype(np.int32)
    neighbors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return queries.append_column(
        "neighbors", pa.ListArray.from_arrays(offsets, neighbors)
    )


def group_sizes(
    queries: DataFrame, candidates: DataFrame, by: tuple[str, ...]
) -> Sizes:
    """Return the size of each group that has at least one query."""
    keys = list(map(quote, by))
    combined_df = queries.selectExpr(*keys, "_k").unionByName(
        candidates.selectExpr(*keys, "int(NULL) AS _k")
    )
    sizes = collect_aggregates(
        combined_df, by, "count(_k)", "count_if(_k IS NULL)", "max(_k)"
    )
    return {group: GroupSize(*size) for group, size in sorted(sizes.items()) if size[0]}


def _plan_tiles(
    sizes: Sizes, block_rows: int, num_cores: int
) -> tuple[list[tuple], int]:
    """Return each group's first tile id and its query and candidate block counts, plus the total number of tasks."""
    num_pairs = sum(size.queries * size.candidates for size in sizes.values())
    num_rows = sum(size.queries + size.candidates for size in sizes.values())
    # Use one task per core once there is enough work, a few per core once tasks run long, then one per full tile.
    num_tasks = max(
        MIN_TASKS,
        min(num_cores, num_pairs // MIN_TASK_PAIRS),
        min(3 * num_cores, num_pairs // LONG_TASK_PAIRS),
    )
    num_tasks = min(
        max(num_tasks, num_pairs // block_rows**2, num_rows // (8 * block_rows)),
        MAX_TASKS_PER_CORE * num_cores,
    )
    layout, num_tiles = [], 0
    for group, (num_queries, num_candidates, _) in sorted(
        sizes.items(), key=lambda item: -item[1].queries * item[1].candidates
    ):
        candidate_blocks = max(1, math.ceil(num_candidates / block_rows))
        query_blocks = max(
            math.ceil(num_queries / block_rows),
            math.ceil(
                num_queries
                * num_candidates
                * num_tasks
                / max(num_pairs, 1)
                / candidate_blocks
            ),
        )
        layout.append((*group, num_tiles, query_blocks, candidate_blocks))
        num_tiles += query_blocks * candidate_blocks
    return layout, max(1, num_tiles if num_tiles < 2 * num_tasks else num_tasks)


def merge_neighbor_lists(
    df: DataFrame, key_cols: list[str], num_parts: int
) -> DataFrame:
    """Merge up to ``num_parts`` partial neighbour lists per query into a single top-k list."""
    top_k = expr(
        "slice(sort_array(flatten(collect_list(neighbors))), 1, _k) AS neighbors"
    )
    while num_parts > MERGE_FAN_IN:
        num_parts = math.ceil(num_parts / MERGE_FAN_IN)
        salt = expr(
            f"pmod(xxhash64(get(neighbors, 0).id, {num_parts}), {num_parts}) AS _branch"
        )
        df = df.groupBy(*key_cols, salt).agg(top_k).drop("_branch")
    return df.groupBy(*key_cols).agg(top_k)


def neighbor_list_schema(
    queries: DataFrame,
    candidates: DataFrame,
    passthrough_cols: list[str],
    request: SearchRequest,
) -> str:
    """Return the DDL schema of the queries' ``passthrough_cols``, the missing feature if requested, and ``neighbors``."""
    fields = ["distance double", *get_column_ddl(candidates, ["id", *request.carry])]
    columns = get_column_ddl(queries, passthrough_cols)
    if request.having:
        fields = [*fields, "value double"]
        columns = [*columns, f"{quote(request.having)} int"]
    return ", ".join([*columns, f"neighbors array<struct<{', '.join(fields)}>>"])


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    request: SearchRequest,
    sizes: Sizes | None = None,
) -> DataFrame:
    """Replace each query's ``vector`` with its ``neighbors``, using the query's ``_k`` and ``_metric``.

    Each row is shuffled once per block of the other side, so one side of every group should be small.
    """
    spark, by = queries.sparkSession, request.by
    ship_package(spark)
    passthrough_cols = [name for name in queries.columns if name != "vector"]
    key_cols = list(map(quote, passthrough_cols))
    missing_feature_cols = [request.having] if request.having else []
    sizes = sizes or group_sizes(queries, candidates, by)
    layout, num_tasks = _plan_tiles(
        sizes, request.block_rows, spark.sparkContext.defaultParallelism
    )

    def group_by_tile(
        df: DataFrame, offset: str, count: str, stride: str
    ) -> GroupedData:
        """Replicate each row to ``count`` of its group's tiles, ``stride`` apart from ``offset``, and group by tile."""
        joined_df = with_group_lookup(
            df, by, layout, dict.fromkeys(["_first", "_lines", "_columns"], "bigint")
        )
        tile_expr = f"explode(sequence(_first + {offset}, _first + {offset} + ({count} - 1) * {stride}, {stride})) AS _tile"
        replicated_df = joined_df.selectExpr(
            *map(quote, df.columns), tile_expr
        ).selectExpr("*", f"int(_tile % {num_tasks}) AS _task")
        # toDF assigns new attribute ids, which avoids ambiguous columns when both sides come from one table.
        return (
            replicated_df.toDF(*replicated_df.columns)
            .repartitionById(num_tasks, "_task")
            .groupBy("_task", "_tile")
        )

    # A group's tiles form a grid. Each query is replicated across one grid row, and each candidate down one column.
    query_tiles = group_by_tile(
        queries,
        f"pmod(xxhash64({', '.join(key_cols)}), _lines) * _columns",
        "_columns",
        "1L",
    )
    candidate_tiles = group_by_tile(
        candidates, "pmod(xxhash64(id), _columns)", "_lines", "_columns"
    )

    def search_cogroup(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block):
            return pa.table({})
        return search_tile(request, query_block, candidate_block.sort_by("id")).select(
            [*passthrough_cols, *missing_feature_cols, "neighbors"]
        )

    neighbor_lists = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_cogroup,
        neighbor_list_schema(queries, candidates, passthrough_cols, request),
    )
    num_parts = max((candidate_blocks for *_, candidate_blocks in layout), default=1)
    return (
        merge_neighbor_lists(
            neighbor_lists, [*key_cols, *map(quote, missing_feature_cols)], num_parts
        )
        if num_parts > 1
        else neighbor_lists
    )

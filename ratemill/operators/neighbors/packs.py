"""Neighbour search over packs: serialized batches of nearby rows, each stored once regardless of join fan-out.

Each query first probes a few cells in its home shard. The k-th distance found there is its search radius (``_reach``),
an upper bound on the true k-th distance. The two checkpointed pack tables are then joined without a shuffle, so a
task holds about one pack per side. Each task prunes cells outside the radius and emits only the few candidates
inside it. A self-join uses the same pack table for both sides.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from ratemill.cluster import run_concurrently, materialize, release_freed_memory
from ratemill.functions.arrays import (
    group_indices_by_key,
    matrix_to_list_array,
    to_matrix,
)
from ratemill.functions.sql import quote
from ratemill.operators.neighbors.cells import INITIAL_PROBES, ROWS_PER_TASK, CellIndex
from ratemill.operators.neighbors.kernel import first_k_duplicate_indices
from ratemill.operators.neighbors.tiles import (
    SearchRequest,
    group_by_metric,
    neighbor_list_schema,
    merge_neighbor_lists,
    compute_search_radii,
    search_tile,
)
from ratemill.operators.points import filter_variants
from ratemill.operators.relational import with_group_lookup, union_all
from ratemill.operators.statistics import collect_aggregates

# A search makes several copies of its queries, so packs are processed in slices of this many rows to limit memory.
SLICE_ROWS = 16_384
# Join groups in batches of about this many rows, since the join is a Cartesian product of both sides' partitions.
BATCH_ROWS = 1 << 20
# A candidate missing more than this fraction of its features would prevent any query from pruning its cell.
SPARSE_SHARE = 0.2
PART_BY_ID = "int(pmod(xxhash64(id), _parts))"

type ShardSizes = dict[tuple[int, int], int]


def _packed(table: pa.Table) -> pa.Array:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _unpacked(pack: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(pack.as_buffer()).read_all()


def _iter_slices(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table.slice(start, SLICE_ROWS) for start in range(0, len(table), SLICE_ROWS)
    )


class _PackLayout:
    """Assigns pack ids for one side of the join. A shard too large for one pack is split into ``_parts`` packs."""

    def __init__(self, sizes: ShardSizes, pack_rows: int):
        self._shards, num_packs = [], 0
        for shard, num_rows in sorted(sizes.items()):
            self._shards.append((*shard, num_packs, math.ceil(num_rows / pack_rows)))
            num_packs += math.ceil(num_rows / pack_rows)
        min_packs = math.ceil(sum(sizes.values()) / pack_rows)
        self._tasks = num_packs if num_packs < 2 * min_packs else min_packs

    def grouped(self, df: DataFrame, part_expr: str) -> GroupedData:
        """Group rows by pack, using ``part_expr`` to assign each row to a part of its shard."""
        assigned_df = with_group_lookup(
            df, ["variant", "_shard"], self._shards, {"_first": "int", "_parts": "int"}
        )
        assigned_df = assigned_df.selectExpr("*", f"{part_expr} AS _part")
        assigned_df = assigned_df.selectExpr(
            "* EXCEPT (_first, _parts)",
            f"int((_first + _part) % {self._tasks}) AS _task",
        )
        partitioned_df = assigned_df.toDF(*assigned_df.columns).repartitionById(
            self._tasks, "_task"
        )
        return partitioned_df.groupBy("_task", "variant", "_shard", "_part")


def _candidate_cells(
    probed_cells: dict[int, CellIndex] | None, rows: pa.Table
) -> np.ndarray:
    """Return each row's candidate cell id, moving sparse rows to separate cells with negative ids.

    An exact search puts all sparse rows in one cell. Otherwise, each of ``probed_cells`` has a sparse counterpart
    whose id is the equivalent negative index, so that both share a centroid and are probed together.
    """
    cell_ids = rows["_cell"].to_numpy()
    sparse_cell_ids = (
        cell_ids - len(probed_cells[rows["variant"][0].as_py()].centres)
        if probed_cells
        else -1
    )
    return np.where(
        np.isnan(to_matrix(rows["vector"])).mean(axis=1) > SPARSE_SHARE,
        sparse_cell_ids,
        cell_ids,
    )


def _pack_candidates(
    probed_cells: dict[int, CellIndex] | None, candidates: pa.Table
) -> pa.Table:
    """Serialize the candidates into one pack, sorted by cell and id."""
    rows = candidates.drop_columns(["_task", "variant", "_shard", "_part", "_cell"])
    rows = rows.append_column(
        "_cell", pa.array(_candidate_cells(probed_cells, candidates))
    )
    rows = rows.sort_by([("_cell", "ascending"), ("id", "ascending")])
    return (
        candidates.select(["variant", "_shard", "_part"])
        .slice(0, 1)
        .append_column("candidates", _packed(rows))
    )


def _compute_search_bounds(
    request: SearchRequest,
    cells: CellIndex,
    probes: int | None,
    queries: pa.Table,
    candidates: pa.Table,
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's search radius (``_reach``) and probe cutoff (``_horizon``), plus the shards to probe."""
    cell_ids = np.unique(candidates["_cell"].to_numpy())
    chunks = []
    probed_mask = np.full(len(cells.centres), not probes)
    unique_centroid_indices = np.unique(
        cell_ids % len(cells.centres), return_index=True
    )[1]
    for query_slice in _iter_slices(queries):
        vectors = to_matrix(query_slice["vector"])
        bounds = {}
        scores = cells.remoteness(vectors, cell_ids)
        cell_mask = (
            scores
            <= np.sort(scores[:, unique_centroid_indices], axis=1)[:, :INITIAL_PROBES][
                :, -1:
            ]
        )
        if probes:
            bounds["_horizon"], slice_probed_mask = cells.horizons(vectors, probes)
            cell_mask &= scores <= bounds["_horizon"][:, None]
            probed_mask |= slice_probed_mask
        bounds["_reach"] = compute_search_radii(
            request,
            query_slice.append_column("_cells", matrix_to_list_array(cell_mask)),
            candidates,
        )
        chunks.append(pa.table(bounds))
        release_freed_memory()
    return pa.concat_tables(chunks), cells.shards[probed_mask]


def _build_query_pack(
    variant: int, home: int, queries: pa.Table, bounds: pa.Table, shards: np.ndarray
) -> pa.Table:
    rows = pa.table(
        [*queries.columns, *bounds.columns],
        [*queries.column_names, *bounds.column_names],
    )
    return pa.table(
        {
            "variant": pa.array([variant], pa.int32()),
            "home": pa.array([home], pa.int32()),
            "shards": pa.array(
                [np.union1d(shards, [home]).tolist()], pa.list_(pa.int32())
            ),
            "queries": _packed(rows),
        }
    )


def _pack_queries(
    request: SearchRequest,
    cells: dict[int, CellIndex],
    probes: dict[int, int] | None,
    queries: pa.Table,
    home: pa.Table,
) -> pa.Table:
    """Pack the queries with search bounds computed from the candidates in their ``home`` shard."""
    if not len(queries):
        return pa.table({})
    variant, shard = (queries[name][0].as_py() for name in ("variant", "_shard"))
    queries = queries.drop_columns(["_task", "_shard", "_part"])
    queries = queries.sort_by([("_metric", "ascending"), ("_cell", "ascending")])
    bounds_and_shards = _compute_search_bounds(
        request,
        cells[variant],
        probes and probes[variant],
        queries,
        _unpacked(home["candidates"][0]),
    )
    return _build_query_pack(variant, shard, queries, *bounds_and_shards)


def _pack_queries_and_candidates(
    request: SearchRequest,
    cells: dict[int, CellIndex],
    probes: dict[int, int] | None,
    copies: int,
    rows: pa.Table,
) -> pa.Table:
    """Build a self-join pack in which the first ``copies`` rows of each distinct point are also candidates.

    Candidate rows sort first and store their candidate cell id in ``_place``.
    """
    (variant, shard), part = (
        rows[name][0].as_py() for name in ("variant", "_shard")
    ), rows["_part"][:1]
    id_order = np.argsort(rows["id"].to_numpy())
    is_excess = np.ones(len(rows), bool)
    folds = [rows[request.outside].to_numpy()] if request.outside else []
    is_excess[
        id_order[
            first_k_duplicate_indices(
                np.column_stack([to_matrix(rows["vector"]), *folds])[id_order], copies
            )
        ]
    ] = False
    cell_ids = pa.array(_candidate_cells(probes and cells, rows), mask=is_excess)
    rows = rows.drop_columns(["_task", "_shard", "_part"]).append_column(
        "_place", cell_ids
    )
    rows = rows.sort_by([("_place", "ascending"), ("id", "ascending")])
    bounds = pa.table({})
    shards = np.empty(0, int)
    is_query = rows["_k"].is_valid().to_numpy()
    if is_query.any():
        sides = _as_queries(rows), _as_candidates(rows)
        bounds, shards = _compute_search_bounds(
            request, cells[variant], probes and probes[variant], *sides
        )
        bounds = bounds.take(pa.array(is_query.cumsum() - 1, mask=~is_query))
    return _build_query_pack(variant, shard, rows, bounds, shards).append_column(
        "part", part
    )


def _as_queries(rows: pa.Table) -> pa.Table:
    return rows.filter(rows["_k"].is_valid()) if rows["_k"].null_count else rows


def _as_candidates(rows: pa.Table) -> pa.Table:
    if "_place" not in rows.column_names:
        return rows
    candidates = rows.slice(0, len(rows) - rows["_place"].null_count)
    return candidates.drop_columns("_cell").rename_columns({"_place": "_cell"})


def _select_probe_cells(
    cells: CellIndex, queries: pa.Table, candidates: pa.Table
) -> np.ndarray:
    """Return a per-query mask of the candidate cells that are probed and may fall within the search radius."""
    query_vectors = to_matrix(queries["vector"])
    query_cells = queries["_cell"].to_numpy()
    radii = queries["_reach"].to_numpy()
    candidate_vectors = to_matrix(candidates["vector"])
    candidate_cells = candidates["_cell"].to_numpy()
    cell_ids = np.unique(candidate_cells)
    cell_mask = np.ones((len(query_vectors), len(cell_ids)), bool)
    if "_horizon" in queries.column_names:
        cell_mask = (
            cells.remoteness(query_vectors, cell_ids)
            <= queries["_horizon"].to_numpy()[:, None]
        )
        cell_mask |= query_cells[:, None] == cell_ids % len(cells.centres)
    for metric, rows in group_by_metric(queries):
        if len(rows := rows[cell_mask[rows].any(axis=1)]):
            cell_mask[rows] &= cells.within(
                metric,
                query_vectors[rows],
                query_cells[rows],
                radii[rows],
                candidate_vectors,
                candidate_cells,
            )
    return cell_mask


def _iter_neighbor_lists(
    request: SearchRequest,
    cells: CellIndex,
    is_home_pack: bool,
    queries: pa.Table,
    candidates: pa.Table,
) -> Iterator:
    """Yield the neighbour lists for one pair of packs.

    Empty lists are kept only for the home pack, which ensures that every query has at least one list.
    """
    for query_slice in _iter_slices(_as_queries(queries)):
        cell_mask = _select_probe_cells(cells, query_slice, candidates)
        query_slice = query_slice.append_column(
            "_cells", matrix_to_list_array(cell_mask)
        )
        if is_home_pack:
            yield search_tile(request, query_slice, candidates)
        elif cell_mask.any():
            neighbor_lists = search_tile(
                request, query_slice.filter(cell_mask.any(axis=1)), candidates
            )
            yield neighbor_lists.filter(
                neighbor_lists["neighbors"].combine_chunks().value_lengths().to_numpy()
                > 0
            )


def _search_pairs(
    request: SearchRequest,
    cells: dict[int, CellIndex],
    columns: list[str],
    pairs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for variant, is_home_pack, *packs in zip(*batch.columns):
            queries, candidates = map(_unpacked, packs)
            for neighbor_lists in _iter_neighbor_lists(
                request,
                cells[variant.as_py()],
                is_home_pack.as_py(),
                queries,
                _as_candidates(candidates),
            ):
                yield from neighbor_lists.select(columns).to_batches()
        release_freed_memory()


def search_packs(
    queries: DataFrame,
    candidates: DataFrame,
    cells: dict[int, CellIndex],
    place: Callable[[dict[int, CellIndex], DataFrame], DataFrame],
    request: SearchRequest,
    pack_rows: int,
    probes: dict[int, int] | None = None,
    copies: int | None = None,
) -> DataFrame:
    """Find neighbours like ``search_tiles``, for inputs that are cheap to rescan.

    ``place`` adds the ``_cell`` and ``_shard`` columns. The search is exact unless ``probes`` limits each variant's
    queries to that many cells with the nearest centroids. Pass ``copies`` when the candidates are just the first
    ``copies`` rows of each distinct query point, so that only the queries are materialized.
    """
    spark = queries.sparkSession
    passthrough_cols = [
        name for name in queries.columns if name not in ("vector", "_cell", "_shard")
    ]
    key_cols = [*passthrough_cols, *filter(None, [request.having])]
    schema = neighbor_list_schema(queries, candidates, passthrough_cols, request)
    shard_counts = collect_aggregates(
        place(cells, queries), ["variant", "_shard"], "count(*)"
    )
    query_counts = {shard: count for shard, (count,) in shard_counts.items()}
    candidate_counts = {
        (variant, shard): count
        for variant, index in cells.items()
        for shard, count in index.shard_sizes().items()
    }
    variant_sizes = {
        variant: int(cells[variant].sizes.sum()) for variant, _ in sorted(query_counts)
    }
    for (variant, _), count in query_counts.items():
        variant_sizes[variant] += count
    pack_schema = "variant int, home int, shards array<int>, queries binary"

    def build_shared_packs(
        batch_cells: dict[int, CellIndex],
    ) -> tuple[DataFrame, DataFrame]:
        layout = _PackLayout(
            {
                shard: count
                for shard, count in query_counts.items()
                if shard[0] in batch_cells
            },
            pack_rows,
        )
        shared_packs = layout.grouped(
            place(batch_cells, filter_variants(queries, batch_cells)), PART_BY_ID
        ).applyInArrow(
            lambda rows: _pack_queries_and_candidates(
                request, batch_cells, probes, copies, rows
            ),
            f"{pack_schema}, part int",
        )
        shared_packs = materialize(shared_packs)
        return shared_packs, shared_packs.selectExpr(
            "variant", "home AS _shard", "part AS _part", "queries AS candidates"
        )

    def build_separate_packs(
        batch_cells: dict[int, CellIndex],
    ) -> tuple[DataFrame, DataFrame]:
        layout = _PackLayout(
            {
                shard: count
                for shard, count in candidate_counts.items()
                if shard[0] in batch_cells
            },
            pack_rows,
        )
        candidate_packs = layout.grouped(
            place(batch_cells, filter_variants(candidates, batch_cells)), PART_BY_ID
        ).applyInArrow(
            lambda rows: _pack_candidates(probes and batch_cells, rows),
            "variant int, _shard int, _part int, candidates binary",
        )
        candidate_packs = materialize(candidate_packs)

        sizes = {
            shard: count
            for shard, count in query_counts.items()
            if shard[0] in batch_cells
        }
        queries_per_core = math.ceil(
            sum(query_counts.values()) / spark.sparkContext.defaultParallelism
        )
        layout = _PackLayout(
            sizes, min(pack_rows, max(ROWS_PER_TASK, queries_per_core))
        )
        part_expr = (
            f"int(pmod(xxhash64({', '.join(map(quote, passthrough_cols))}), _parts))"
        )
        home_packs = layout.grouped(
            candidate_packs.filter("_part = 0").drop("_part"),
            "explode(sequence(0, _parts - 1))",
        )
        query_packs = layout.grouped(
            place(batch_cells, filter_variants(queries, batch_cells)), part_expr
        ).cogroup(home_packs)
        query_packs = query_packs.applyInArrow(
            lambda rows, home: _pack_queries(request, batch_cells, probes, rows, home),
            pack_schema,
        )
        return materialize(query_packs), candidate_packs

    def search_batch(variants: list[int]) -> DataFrame:
        batch_cells = {variant: cells[variant] for variant in variants}
        query_packs, candidate_packs = (
            build_shared_packs(batch_cells)
            if copies
            else build_separate_packs(batch_cells)
        )
        join_condition = expr(
            "asking.variant = offered.variant AND array_contains(shards, _shard)"
        )
        pairs = query_packs.alias("asking").join(
            candidate_packs.alias("offered").hint("shuffle_replicate_nl"),
            join_condition,
        )
        pairs = pairs.selectExpr(
            "asking.variant",
            "home = _shard AND _part = 0 AS at_home",
            "queries",
            "candidates",
        )
        return pairs.mapInArrow(
            partial(_search_pairs, request, batch_cells, [*key_cols, "neighbors"]),
            schema,
        )

    batches = group_indices_by_key(
        np.cumsum(list(variant_sizes.values())) // BATCH_ROWS
    )
    batch_results = run_concurrently(
        spark,
        *(
            partial(search_batch, np.array(list(variant_sizes))[batch].tolist())
            for _, batch in batches
        ),
    )
    num_parts = max(
        math.ceil(index.sizes.sum() / pack_rows) for index in cells.values()
    )
    return merge_neighbor_lists(
        union_all(batch_results), list(map(quote, key_cols)), num_parts
    )

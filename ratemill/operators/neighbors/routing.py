"""Neighbour search that routes each query to a subset of the candidate cells.

An exact search scans every cell that may contain one of the query's neighbours. An approximate search probes
the cells with the nearest centroids, and calibrates the number of probes against an exact search on a sample.

Adjacent cells share a shard. Both sides are stored by shard, so rows are not replicated for each shard they join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ratemill.cluster import materialize
from ratemill.functions.arrays import get_column_ddl, to_matrix
from ratemill.functions.draws import DEFAULT_SEED, uniform
from ratemill.functions.sql import quote
from ratemill.operators.blocks import split_by_variant
from ratemill.operators.neighbors.cells import (
    ROWS_PER_TASK,
    CellIndex,
    Centres,
    build_cell_indexes,
    fit_centroids,
    assign_cells,
)
from ratemill.operators.neighbors.packs import search_packs
from ratemill.operators.neighbors.tiles import SearchRequest, Sizes, search_tiles
from ratemill.operators.ordering import top_rows
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import collect_aggregates

CALIBRATION_QUERIES = 512
MIN_PROBES = 2
# Each query probes enough cells to scan about this many candidates per neighbour. Scanning fewer would save no time.
MIN_CANDIDATES_PER_NEIGHBOR = 32
# A shard holds up to SHARD_BLOCKS blocks of rows, or fewer if they would exceed SHARD_VALUES vector elements.
SHARD_BLOCKS = 2
SHARD_VALUES = 3 << 20
# With this many rows per part, hash-partitioning an oversized shard leaves no part empty.
MIN_SHARD_ROWS = 64
# Broadcast the hashes of up to this many points with excess duplicates. Above this limit, shuffle all rows instead.
MAX_CROWDED_POINTS = 1 << 18


def _append_arrow_columns(
    df: DataFrame, append_fn: Callable[[int, pa.RecordBatch], Iterator], columns: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variant, batch in split_by_variant(batches):
            yield from append_fn(variant, batch)

    return df.mapInArrow(
        map_batches, ", ".join([*get_column_ddl(df, df.columns), columns])
    )


def _with_cell_ids(points: DataFrame, centroids: Centres) -> DataFrame:
    def append_cell_ids(
        variant: int, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield batch.append_column(
            "_cell",
            pa.array(assign_cells(to_matrix(batch["vector"]), centroids[variant])),
        )

    return _append_arrow_columns(points, append_cell_ids, "_cell bigint")


def _with_shard_ids(cells: dict[int, CellIndex], points: DataFrame) -> DataFrame:
    if "_cell" not in points.columns:
        points = _with_cell_ids(
            points, {variant: index.centres for variant, index in cells.items()}
        )
    shard_lookup = [
        (variant, *entry)
        for variant, index in cells.items()
        for entry in enumerate(index.shards.tolist())
    ]
    return with_group_lookup(
        points, ["variant", "_cell"], shard_lookup, {"_shard": "int"}
    )


def _make_duplicate_limiter(
    points: DataFrame, keys: list[str], copies: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that limits these points to the ``copies`` lowest-id rows per distinct value of ``keys``.

    Key hashes are counted first, so that only rows whose key exceeds the limit have to be shuffled and compared.
    """
    hash_expr = f"xxhash64({', '.join(map(quote, keys))}) AS _digest"
    frequent_hashes = materialize(
        points.selectExpr(hash_expr)
        .groupBy("_digest")
        .count()
        .filter(f"count > {copies}")
        .drop("count")
    )
    if not (num_frequent := frequent_hashes.count()):
        return lambda df: df

    def keep_lowest_ids(hashed_df: DataFrame) -> DataFrame:
        return materialize(
            top_rows(hashed_df, ["_digest", *keys], ["id"], copies, "_copy").drop(
                "_digest", "_copy"
            )
        )

    def limit_duplicates(df: DataFrame) -> DataFrame:
        hashed_df = df.selectExpr("*", hash_expr)
        if num_frequent > MAX_CROWDED_POINTS:
            return keep_lowest_ids(hashed_df)
        over_limit_df, within_limit_df = (
            hashed_df.join(broadcast(frequent_hashes), "_digest", how)
            for how in ("left_semi", "left_anti")
        )
        return within_limit_df.drop("_digest").unionByName(
            keep_lowest_ids(over_limit_df)
        )

    return limit_duplicates


def _calibrate_probes(
    queries: DataFrame,
    assigned_candidates: DataFrame,
    cells: dict[int, CellIndex],
    request: SearchRequest,
    sizes: Sizes,
    recall: float,
) -> dict[int, int]:
    """Return the minimum number of probes per group that achieves the target ``recall`` on a sample of queries."""

    def count_probes(variant: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ranks = cells[variant].ranks(
            to_matrix(batch["vector"]), batch["_cell"].to_numpy()
        )
        yield batch.append_column("needed", pa.array(ranks))

    sample_fractions = [
        (variant, CALIBRATION_QUERIES / size.queries)
        for variant, size in enumerate(sizes.values())
    ]
    random_value = uniform(
        DEFAULT_SEED,
        "calibration",
        *(quote(name) for name in queries.columns if name != "vector"),
    )
    sample = with_group_lookup(
        queries, ["variant"], sample_fractions, {"_chance": "double"}
    ).filter(random_value < col("_chance"))
    ground_truth = search_tiles(
        sample.selectExpr("*", "vector AS _point"),
        assigned_candidates,
        replace(request, carry=("_cell",)),
    )
    # Duplicates of a query are always found, so counting them would overestimate recall for the other rows.
    neighbors_expr = (
        "neighbors" if request.having else "filter(neighbors, one -> one.distance > 0)"
    )
    pairs = ground_truth.selectExpr(
        "variant", "_point AS vector", f"explode({neighbors_expr}._cell) AS _cell"
    )
    probe_counts = _append_arrow_columns(pairs, count_probes, "needed bigint")
    probe_quantiles = collect_aggregates(
        probe_counts, ["variant"], f"percentile_approx(needed, {recall})"
    )
    probes = {}
    for variant, size in enumerate(sizes.values()):
        min_group_probes = math.ceil(
            MIN_CANDIDATES_PER_NEIGHBOR
            * size.k
            * len(cells[variant].centres)
            / size.candidates
        )
        probes[variant] = max(
            [MIN_PROBES, min_group_probes, *probe_quantiles.get((variant,), ())]
        )
    return probes


def _fall_back_to_exact_search(
    results: DataFrame,
    queries: DataFrame,
    exact_search_fn: Callable,
    request: SearchRequest,
) -> DataFrame:
    """Run an exact search for queries whose probed cells held fewer than k eligible candidates."""
    incomplete_df = results.filter("size(neighbors) < _k").drop("neighbors")
    if incomplete_df.isEmpty():
        return results

    def filter_to_incomplete(df: DataFrame) -> DataFrame:
        join_conditions = [
            expr(f"own.{quote(name)} <=> short.{quote(name)}")
            for name in incomplete_df.columns
            if name in df.columns
        ]
        return df.alias("own").join(
            incomplete_df.alias("short").hint("merge"), join_conditions, "left_semi"
        )

    exact_results = exact_search_fn(materialize(filter_to_incomplete(queries)))
    return results.filter("size(neighbors) >= _k").unionByName(
        filter_to_incomplete(exact_results) if request.having else exact_results
    )


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    request: SearchRequest,
    sizes: Sizes,
    recall: float | None,
) -> DataFrame:
    """Find neighbours like ``search_tiles``, using a cell index. Every group must have candidates.

    If ``recall`` is set, the search is approximate and targets that fraction of the true neighbours.
    Distances are always exact, and duplicates of a query are always found.
    In an exact self-join, a row whose ``_k`` is NULL is only a candidate.
    """
    # Renumber the groups so that each is treated as a separate variant from here on.
    group_ids = [(*group, group_id) for group_id, group in enumerate(sizes)]
    queries, candidates = (
        with_group_lookup(df, request.by, group_ids, {"_group": "int"})
        .withColumnRenamed("variant", "_variant")
        .withColumnRenamed("_group", "variant")
        for df in (queries, candidates)
    )
    request = replace(request, by=("variant",))

    materialized_df = materialize(queries if request.self_join else candidates)
    candidate_cols = list(map(quote, candidates.columns))
    if request.self_join:
        queries = materialized_df
    # Only the first k + 1 duplicates of a point can be neighbours, and the rest would skew the cell sizes.
    copies = max(size.k for size in sizes.values()) + 1
    limit_duplicates = _make_duplicate_limiter(
        materialized_df, ["variant", "vector", *filter(None, [request.outside])], copies
    )
    candidates = limit_duplicates(materialized_df.select(*candidate_cols))
    centroids = fit_centroids(candidates)
    num_features = max(matrix.shape[1] for matrix in centroids.values())
    shard_rows = max(
        MIN_SHARD_ROWS,
        min(SHARD_BLOCKS * request.block_rows, SHARD_VALUES // num_features),
    )
    num_candidates = sum(size.candidates for size in sizes.values())
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    if request.self_join:
        shard_rows = min(
            shard_rows, max(ROWS_PER_TASK, 2 * num_candidates // num_cores)
        )
    prepared_queries = (
        queries
        if request.self_join and not recall
        else materialize(_with_cell_ids(queries, centroids))
    )
    assigned_candidates = _with_cell_ids(candidates, centroids)
    # An exact search needs the cell ids only twice, so it recomputes them instead of materializing the rows again.
    if recall:
        candidates = assigned_candidates = (
            limit_duplicates(prepared_queries.select(*candidate_cols, "_cell"))
            if request.self_join
            else materialize(assigned_candidates)
        )
    cells = build_cell_indexes(assigned_candidates, centroids, shard_rows)
    search = partial(
        search_packs,
        candidates=candidates,
        cells=cells,
        place=_with_shard_ids,
        request=request,
        pack_rows=shard_rows,
    )
    # When most rows are excess duplicates, it is faster to search the few remaining candidates in separate packs.
    use_shared_packs = (
        request.self_join
        and 2 * sum(index.sizes.sum() for index in cells.values()) > num_candidates
    )
    search_all = (
        partial(search, prepared_queries, copies=copies)
        if use_shared_packs
        else partial(search, prepared_queries.filter("_k IS NOT NULL"))
    )
    if recall is None:
        results = search_all()
    else:
        probes = _calibrate_probes(
            prepared_queries.select(*map(quote, queries.columns)),
            assigned_candidates,
            cells,
            request,
            sizes,
            recall,
        )
        results = _fall_back_to_exact_search(
            materialize(search_all(probes=probes)), prepared_queries, search, request
        )
    return results.drop("variant").withColumnRenamed("_variant", "variant")

"""k-means cell index over neighbour search candidates, used to select the cells each query must probe."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ratemill.cluster import materialize, spread
from ratemill.functions.arrays import group_indices_by_key
from ratemill.functions.draws import DEFAULT_SEED, uniform
from ratemill.operators.blocks import Block, BlockTable
from ratemill.operators.neighbors.metrics import Metric
from ratemill.operators.relational import with_group_lookup, collect_summary
from ratemill.operators.statistics import collect_aggregates

# Cap the total cell count, because the centroids of all groups are sent to every task.
MAX_CELLS = 65_536
SAMPLE_PER_CELL = 64
CLUSTERING_SCANS = 3
ROUTING_CHUNK_PAIRS = 1 << 18
ROWS_PER_TASK = 4_096
# Number of cells probed to determine a query's search radius.
INITIAL_PROBES = 4

type Centres = dict[int, np.ndarray]


def _split_into_chunks(points: np.ndarray, cells: int) -> list[np.ndarray]:
    return np.array_split(points, math.ceil(len(points) * cells / ROUTING_CHUNK_PAIRS))


def _centroid_distance_scores(
    points: np.ndarray, centres: np.ndarray, cells: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield, per chunk of points, scores that rank the centroids by distance over non-missing features."""
    origin = centres.mean(axis=0)
    centres = (centres if cells is None else centres[cells]) - origin
    squares = np.square(centres)
    cross_weights = -2 * centres.T
    squared_norms = squares.sum(axis=1)
    for chunk in _split_into_chunks(points, len(centres)):
        present = ~np.isnan(chunk)
        scores = np.where(present, chunk - origin, 0) @ cross_weights
        scores += squared_norms if present.all() else present @ squares.T
        yield scores


def assign_cells(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return np.concatenate(
        [scores.argmin(axis=1) for scores in _centroid_distance_scores(points, centres)]
    )


def _bounding_box(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the per-feature min and max of the points and their centroid, padded for rounding error."""
    bounds = np.array(
        [ufunc(ufunc.reduce(points), centre) for ufunc in (np.fmin, np.fmax)]
    )
    return bounds + [[-1e-9], [1e-9]] * np.abs(bounds)


def _with_missing_flags(points: np.ndarray) -> np.ndarray:
    missing = np.isnan(points)
    return np.hstack([np.where(missing, 0, points), missing])


@dataclass(frozen=True)
class CellIndex:
    """The centroid, candidate count and shard assignment of each cell in one group."""

    centres: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray

    def shard_sizes(self) -> dict[int, int]:
        return {
            shard: int(self.sizes[cells].sum())
            for shard, cells in group_indices_by_key(self.shards)
        }

    def ranks(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of cells each point must probe to reach its given cell."""
        chunks = zip(
            _centroid_distance_scores(points, self.centres),
            _split_into_chunks(cells[:, None], len(self.centres)),
        )
        return np.concatenate(
            [
                (scores <= np.take_along_axis(scores, cell, 1)).sum(axis=1)
                for scores, cell in chunks
            ]
        )

    def remoteness(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return, for each point, scores that rank the given cells by centroid distance."""
        return np.concatenate(
            list(_centroid_distance_scores(points, self.centres, cells))
        )

    def horizons(
        self, points: np.ndarray, num_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's score cutoff for its ``num_probes`` nearest cells, and a mask of all probed cells."""
        kth = min(num_probes, len(self.centres)) - 1
        cutoffs = []
        probed = np.zeros(len(self.centres), bool)
        for scores in _centroid_distance_scores(points, self.centres):
            kth_scores = np.partition(scores, kth, axis=1)[:, kth]
            excluded = scores > kth_scores[:, None]
            cutoffs.append(
                (kth_scores + np.where(excluded, scores, np.inf).min(axis=1)) / 2
            )
            probed |= ~excluded.all(axis=0)
        return np.concatenate(cutoffs), probed

    def within(
        self,
        metric: Metric,
        points: np.ndarray,
        query_cells: np.ndarray,
        radii: np.ndarray,
        candidates: np.ndarray,
        candidate_cells: np.ndarray,
    ) -> np.ndarray:
        """Return, per point, a mask of the distinct ``candidate_cells`` that may hold a candidate within its radius.

        Points and candidates are projected onto the metric's gradient from the candidate cell to the point's cell.
        The point's projection minus the cell's largest is a lower bound on its distance to any candidate there.
        Missing values on either side take the value that minimizes the bound, so it also holds for distances
        over shared features.
        """
        (cell_ids, starts), groups = np.unique(
            candidate_cells, return_index=True
        ), dict(group_indices_by_key(query_cells))
        gradients = metric.slope(
            self.centres[list(groups), None] - self.centres[cell_ids]
        )
        cells = np.split(candidates, starts[1:])
        thresholds = radii if metric.squared else radii ** (1 / metric.degree)
        thresholds = thresholds + 1e-9 * (
            thresholds + np.nansum(np.abs(points), axis=1)
        )
        cell_weights = query_weights = gradients
        if has_missing := np.isnan(points).any() or np.isnan(candidates).any():
            query_boxes = np.array(
                [
                    _bounding_box(points[rows], self.centres[cell])
                    for cell, rows in groups.items()
                ]
            )
            cell_boxes = np.array(
                [
                    _bounding_box(cell, centre)
                    for cell, centre in zip(cells, self.centres[cell_ids])
                ]
            )
            cell_weights = np.dstack(
                [gradients, (gradients[:, :, None] * query_boxes[:, None]).max(axis=2)]
            )
            query_weights = np.dstack(
                [gradients, (gradients[:, :, None] * cell_boxes).min(axis=2)]
            )
        encode = _with_missing_flags if has_missing else np.asarray
        maxima = np.column_stack(
            [
                (cell_weights[:, i] @ encode(cell).T).max(axis=1)
                for i, cell in enumerate(cells)
            ]
        )
        pruned = np.empty((len(points), len(cell_ids)), bool)
        for rows, group_weights, group_maxima in zip(
            groups.values(), query_weights, maxima
        ):
            pruned[rows] = (
                encode(points[rows]) @ group_weights.T - group_maxima
                > thresholds[rows, None]
            )
        return ~pruned


def _cell_sums(centres: Centres, block: Block) -> Iterator:
    num_cells, dim = centres[block.variant].shape
    bins = (
        assign_cells(block.vector, centres[block.variant])[:, None] * dim
        + np.arange(dim)
    ).ravel()
    weights = (np.nan_to_num(block.vector), ~np.isnan(block.vector))
    yield block.variant, tuple(
        np.bincount(bins, w.ravel(), num_cells * dim).reshape(num_cells, dim)
        for w in weights
    )


def _assign_shards(
    centres: np.ndarray, sizes: np.ndarray, shard_rows: int
) -> np.ndarray:
    """Assign cells to shards by bisecting along the highest-variance feature until each part is small enough.

    Empty cells go to the first shard, so that every shard has candidates.
    """
    shards = np.zeros(len(centres), np.int32)
    pending = [np.flatnonzero(sizes)]
    next_shard = 0
    while pending:
        cells = pending.pop()
        if len(cells) == 1 or (num_rows := sizes[cells].sum()) <= shard_rows:
            shards[cells], next_shard = next_shard, next_shard + 1
        else:
            cells = cells[
                np.argsort(
                    centres[cells, centres[cells].var(axis=0).argmax()], kind="stable"
                )
            ]
            num_shards = math.ceil(num_rows / shard_rows)
            split_idx = np.abs(
                sizes[cells[:-1]].cumsum() - num_rows * (num_shards // 2) / num_shards
            ).argmin()
            pending += np.split(cells, [split_idx + 1])
    return shards


def _init_centroids(seeds: list[list[float | None]]) -> np.ndarray:
    masked = np.ma.masked_invalid(np.array(seeds, float))
    return np.unique(
        np.where(masked.mask, np.ma.median(masked, axis=0).filled(0), masked), axis=0
    )


def fit_local_cells(points: np.ndarray, num_cells: int) -> CellIndex:
    """Fit a single-shard index of about ``num_cells`` cells on a sample of one task's points."""
    sample = points[:: len(points) // (SAMPLE_PER_CELL * num_cells) + 1]
    centres = _init_centroids(sample[:: len(sample) // num_cells + 1].tolist())
    for _ in range(CLUSTERING_SCANS):
        for _, (sums, counts) in _cell_sums(
            {0: centres}, Block(variant=0, vector=sample)
        ):
            np.divide(sums, counts, out=centres, where=counts > 0)
    return CellIndex(centres, *np.zeros((2, len(centres)), int))


def fit_centroids(points: DataFrame) -> Centres:
    """Fit about sqrt(n) centroids per variant of n points, using a few iterations of Lloyd's algorithm on a sample."""
    groups = collect_aggregates(points, ["variant"], "count(*)", "min(id)")
    rates = [
        (*group, min(n**0.5, MAX_CELLS / len(groups)) / n, min_id)
        for group, (n, min_id) in groups.items()
    ]
    with_rates = with_group_lookup(
        points, ["variant"], rates, {"chance": "double", "first_id": "bigint"}
    )
    # Rows with a draw below 1 seed the centroids: about one per cell, and at least one per variant.
    draw = when(expr("id = first_id"), 0.0).otherwise(
        uniform(DEFAULT_SEED, "centres", "id") / col("chance")
    )
    sample = materialize(
        with_rates.select("variant", "vector", draw.alias("draw")).filter(
            f"draw < {SAMPLE_PER_CELL}"
        )
    )

    seeds: dict[int, list] = {}
    for variant, point in collect_summary(sample.filter("draw < 1").drop("draw")):
        seeds.setdefault(variant, []).append(point)
    centres = {
        variant: _init_centroids(variant_seeds)
        for variant, variant_seeds in seeds.items()
    }
    with BlockTable(
        spread(sample, SAMPLE_PER_CELL * sum(map(len, seeds.values())), ROWS_PER_TASK)
    ) as blocks:
        for _ in range(CLUSTERING_SCANS):
            for variant, (sums, counts) in blocks.total(
                partial(_cell_sums, centres)
            ).items():
                np.divide(sums, counts, out=centres[variant], where=counts > 0)
    return centres


def build_cell_indexes(
    assigned_df: DataFrame, centres: Centres, shard_rows: int
) -> dict[int, CellIndex]:
    """Build each variant's index by counting the points per ``_cell`` and packing adjacent cells into shards."""
    sizes = {variant: np.zeros(len(c), int) for variant, c in centres.items()}
    for (variant, cell), (num_rows,) in collect_aggregates(
        assigned_df, ["variant", "_cell"], "count(*)"
    ).items():
        sizes[variant][cell] = num_rows
    return {
        key: CellIndex(c, sizes[key], _assign_shards(c, sizes[key], shard_rows))
        for key, c in centres.items()
    }

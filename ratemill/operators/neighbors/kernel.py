"""Top-k candidate selection for the queries of one tile."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ratemill.operators.neighbors.cells import (
    INITIAL_PROBES,
    assign_cells,
    fit_local_cells,
)
from ratemill.operators.neighbors.metrics import PREFILTER_RATIO, Metric

# Batch sizes for approximate scoring (pairs), cell probing (queries) and exact rescoring (pairs).
SCREENED_PAIRS = 3 << 16
PROBING_CHUNK = 4_096
RESCORING_CHUNK = 384
LANES = 256
# Minimum query and candidate counts that justify clustering a tile's candidates into cells of about CELL_ROWS.
CELL_QUERIES = 2_048
CELL_CANDIDATES = 12_288
CELL_ROWS = 384
# NumPy copies rows that are shorter than its buffer, which would double the time to scan one cell.
BUFFERED_VALUES = 256
SINGLE = np.finfo(np.float32)


class Eligibility(NamedTuple):
    """Restricts query i to the candidates in the mask ``allowed[kinds[i]]``."""

    kinds: np.ndarray
    allowed: np.ndarray


class Probes(NamedTuple):
    """Each candidate's cell id, in ascending order, and a per-query mask of the cells to probe."""

    cells: np.ndarray
    wanted: np.ndarray


def _rows_as_bytes(matrix: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )


def first_k_duplicate_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each distinct row's first ``k`` occurrences. Later duplicates always lose the tie-break."""
    rows = _rows_as_bytes(matrix)
    order = np.argsort(rows, kind="stable")
    keep = np.ones(len(rows), bool)
    keep[order[k:]] = rows[order[k:]] != rows[order[:-k]]
    return np.flatnonzero(keep)


def _scale_to_float32(
    matrix: np.ndarray, centre: np.ndarray, scale: float
) -> np.ndarray:
    """Centre, scale and cast to float32, working in chunks to avoid a full float64 copy."""
    chunks = np.array_split(matrix, len(matrix) // PROBING_CHUNK + 1)
    return np.concatenate(
        [((chunk - centre) / scale).astype(SINGLE.dtype) for chunk in chunks]
    )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, skipping false entries eight at a time."""
    aligned = len(mask) // 8 * 8
    words = mask[:aligned].view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    byte_idx = np.flatnonzero(words[word_idx].view(bool))
    return np.concatenate(
        [
            8 * word_idx[byte_idx >> 3] + (byte_idx & 7),
            aligned + np.flatnonzero(mask[aligned:]),
        ]
    )


def _iter_exhaustive_comparisons(
    queries: int, candidates: int, span: int
) -> Iterator[list]:
    """Yield the ``(query rows, candidate slice)`` batches to compare for each chunk of queries."""
    bounds = np.linspace(0, candidates, max(1, round(candidates / span)) + 1).astype(
        int
    )
    batch_size = max(1, SCREENED_PAIRS // bounds[1])
    for offset in range(0, queries, batch_size):
        rows = np.arange(offset, min(offset + batch_size, queries))
        yield [(rows, slice(*endpoints)) for endpoints in pairwise(bounds)]


def _iter_probed_comparisons(cells: np.ndarray, probes: np.ndarray) -> Iterator[list]:
    bounds = np.searchsorted(cells, np.arange(probes.shape[1] + 1))
    for offset in range(0, len(probes), PROBING_CHUNK):
        chunk = probes[offset : offset + PROBING_CHUNK]
        batches = []
        for cell in np.flatnonzero(chunk.any(axis=0) & (np.diff(bounds) > 0)):
            rows, span = offset + np.flatnonzero(chunk[:, cell]), slice(
                bounds[cell], bounds[cell + 1]
            )
            batch_size = max(1, SCREENED_PAIRS // (span.stop - span.start))
            batches += [
                (rows[start : start + batch_size], span)
                for start in range(0, len(rows), batch_size)
            ]
        yield batches


class _CandidateSelector:
    """Selects the pairs whose approximate score is no worse than their query's k-th best, up to rounding error."""

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        k: int,
        metric: Metric,
        farthest: bool,
        rule: Eligibility,
        reaches: np.ndarray,
    ):
        self._kinds = rule.kinds
        self._bars = (
            None
            if rule.allowed.all()
            else np.where(rule.allowed, 0, np.nan).astype(SINGLE.dtype, "C")
        )
        sample = np.sort(candidates[:: len(candidates) // 64 + 1], axis=0)
        centre = np.nan_to_num(
            sample[np.isfinite(sample).sum(axis=0) // 2, np.arange(sample.shape[1])]
        )
        extrema = [
            ufunc.reduce(side)
            for side in (queries, candidates)
            for ufunc in (np.fmin, np.fmax)
        ]
        scale = np.nanmax(np.abs(extrema - centre), initial=0.0) or 1.0
        self._sides = _scale_to_float32(queries, centre, scale), _scale_to_float32(
            candidates, centre, scale
        )
        self._screen = metric.screen(*self._sides)
        self._score = metric.score
        self._sieve = (
            metric.sieve(*self._sides) if metric.sieve and not farthest else None
        )
        self._farthest = farthest
        self._buffer = np.empty(2 * SCREENED_PAIRS + len(candidates), SINGLE.dtype)
        # An approximate score's error is bounded by a multiple of the score itself plus the query's magnitude,
        # which is weighted more heavily when few features are shared.
        dim = queries.shape[1]
        min_shared = np.maximum(
            np.isfinite(queries).sum(axis=1) - np.isnan(candidates).sum(axis=1).max(), 1
        )
        magnitudes = metric.score(np.nan_to_num((queries - centre) / scale))
        self._sizes = magnitudes * dim / min_shared + SINGLE.tiny / SINGLE.eps
        self._error = 10 * (3 * dim + 8) * SINGLE.eps
        max_scores = (
            np.square(reaches / scale)
            if metric.squared
            else reaches / scale**metric.degree
        )
        self._best = np.repeat(max_scores.astype(SINGLE.dtype)[:, None], k, axis=1)
        self._ceiling = (max_scores + self._error * (max_scores + self._sizes)).astype(
            SINGLE.dtype
        )

    def _tighten(self, rows: np.ndarray, *scores: np.ndarray) -> None:
        k = self._best.shape[1]
        self._best[rows] = top_k = np.partition(
            np.hstack([self._best[rows], *scores]), k - 1, axis=1
        )[:, :k]
        self._ceiling[rows] = top_k[:, -1] + self._error * (
            np.abs(top_k[:, -1]) + self._sizes[rows]
        )

    def _tighten_by_pairs(
        self, rows: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        if len(scores):
            col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
            padded = np.full((len(rows), col_idx.max() + 1), np.inf, SINGLE.dtype)
            padded[row_idx, col_idx] = scores
            self._tighten(rows, padded)

    def _sift(
        self, rows: np.ndarray, span: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Return a batch's pairs within the score threshold, or None if too many pass the prefilter."""
        passed = self._sieve(rows, span, self._ceiling[rows])
        if PREFILTER_RATIO * np.count_nonzero(passed) > passed.size:
            return None
        row_idx, col_idx = np.divmod(
            _sparse_flatnonzero(passed.ravel()), passed.shape[1]
        )
        query = rows[row_idx]
        candidate = span.start + col_idx
        scores = self._score(self._sides[0][query] - self._sides[1][candidate])
        if self._bars is not None:
            scores += self._bars[self._kinds[query], candidate]
        in_range = scores <= self._ceiling[query]
        self._tighten_by_pairs(rows, row_idx[in_range], scores[in_range])
        return query[in_range], candidate[in_range], scores[in_range]

    def _visit(
        self, rows: np.ndarray, span: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if (
            self._sieve
            and np.isfinite(self._ceiling[rows]).any()
            and (pairs := self._sift(rows, span))
        ):
            return pairs
        width = span.stop - span.start
        approx = self._buffer[: len(rows) * width].reshape(len(rows), width)
        self._screen(rows, span, approx)
        if self._farthest:
            np.negative(approx, out=approx)
        # Most queries have no match in a batch, and argmin is NumPy's fastest way to check.
        matched = np.flatnonzero(
            ~(approx[np.arange(len(rows)), approx.argmin(axis=1)] > self._ceiling[rows])
        )
        if len(matched) < len(rows):
            rows, approx = rows[matched], approx[matched]
        if not len(rows):
            return rows, rows, approx.ravel()
        if self._bars is not None:
            approx += self._bars[self._kinds[rows], span]
        in_range = approx <= self._ceiling[rows, None]
        if is_dense := 16 * np.count_nonzero(in_range) > in_range.size:
            # The k-th smallest per-lane minimum is a cheap upper bound on the k-th smallest score.
            aligned = width // LANES * LANES if 4 * self._best.shape[1] <= LANES else 0
            lane_minima = (
                [
                    np.fmin.reduce(
                        approx[:, :aligned].reshape(len(rows), -1, LANES), axis=1
                    )
                ]
                if aligned
                else []
            )
            self._tighten(rows, *lane_minima, approx[:, aligned:])
            in_range = approx <= self._ceiling[rows, None]
        row_idx, col_idx = np.divmod(_sparse_flatnonzero(in_range.ravel()), width)
        scores = approx[row_idx, col_idx]
        if not is_dense:
            self._tighten_by_pairs(rows, row_idx, scores)
        return rows[row_idx], span.start + col_idx, scores

    def pairs(self, batches: list) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's shortlisted query and candidate indices, given all the batches for its queries."""
        query, candidate, score = map(
            np.concatenate, zip(*(self._visit(*batch) for batch in batches))
        )
        in_range = score <= self._ceiling[query]
        return query[in_range], candidate[in_range]


def _top_k_by_cells(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
    metric: Metric,
    rule: Eligibility,
) -> tuple[np.ndarray, np.ndarray]:
    """Probe each query's nearest cells, then any other cells that may lie within the k-th distance found."""
    cell_index = fit_local_cells(candidates, len(candidates) // CELL_ROWS)
    q_cells, c_cells = (
        assign_cells(side, cell_index.centres) for side in (queries, candidates)
    )
    q_order = np.argsort(q_cells)
    c_order = np.argsort(c_cells, kind="stable")
    queries, q_cells, candidates, c_cells = (
        queries[q_order],
        q_cells[q_order],
        candidates[c_order],
        c_cells[c_order],
    )
    ids = ids[c_order]
    rule = Eligibility(rule.kinds[q_order], rule.allowed[:, c_order])
    cell_ids, cell_codes = np.unique(c_cells, return_inverse=True)
    scores = cell_index.remoteness(queries, cell_ids)
    initial_mask = scores <= np.sort(scores, axis=1)[:, :INITIAL_PROBES][:, -1:]
    first_pass = k_best(
        queries,
        candidates,
        ids,
        k,
        metric,
        False,
        rule,
        Probes(cell_codes, initial_mask),
    )
    radii = np.where(first_pass[0][:, -1] >= 0, first_pass[1][:, -1], np.inf)
    remaining_mask = (
        cell_index.within(metric, queries, q_cells, radii, candidates, c_cells)
        & ~initial_mask
    )
    second_pass = k_best(
        queries,
        candidates,
        ids,
        k,
        metric,
        False,
        rule,
        Probes(cell_codes, remaining_mask),
        radii,
    )
    indices, distances = (
        np.hstack(arrays)[np.argsort(q_order)]
        for arrays in zip(first_pass, second_pass)
    )
    top_k = np.lexsort((ids[indices], distances))[:, :k]
    indices, distances = (
        np.take_along_axis(values, top_k, axis=1) for values in (indices, distances)
    )
    return np.where(indices >= 0, c_order[indices], -1), distances


@np.errstate(invalid="ignore", divide="ignore", over="ignore")
def k_best(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
    metric: Metric,
    farthest: bool = False,
    rule: Eligibility | None = None,
    probes: Probes | None = None,
    reaches: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices (padded with -1) and distances of each query's top k candidates by exact distance, then id.

    Candidates must be sorted by id or, with ``probes``, by cell and id. Duplicate queries are evaluated once.
    ``reaches`` sets a search radius per query; candidates beyond it, allowing for rounding error, are excluded.
    """
    np.setbufsize(BUFFERED_VALUES)
    kinds, allowed = rule or (
        np.zeros(len(queries), int),
        np.ones((1, len(candidates)), bool),
    )
    query_keys = _rows_as_bytes(np.column_stack([kinds, queries]))
    _, distinct, inverse = np.unique(query_keys, return_index=True, return_inverse=True)
    # Preserve the input order, because consecutive queries tend to probe the same cells.
    distinct, inverse = np.unique(distinct[inverse], return_inverse=True)
    indices = np.full((len(distinct), k), -1)
    distances = np.full((len(distinct), k), np.nan)
    eligible = np.flatnonzero(
        allowed.any(axis=0)
        & (probes is None or probes.wanted.any(axis=0)[probes.cells])
    )
    if not len(eligible):
        return indices[inverse], distances[inverse]

    # Candidates grouped into cells have already had their excess duplicates removed.
    if probes is None:
        eligible = eligible[
            first_k_duplicate_indices(
                np.column_stack([candidates, np.packbits(allowed, axis=0).T])[eligible],
                k,
            )
        ]
    reaches = np.full(len(distinct), np.inf) if reaches is None else reaches[distinct]
    queries = queries[distinct]
    candidates = candidates[eligible]
    rule = Eligibility(kinds[distinct], allowed[:, eligible])
    is_large = len(queries) >= CELL_QUERIES and len(candidates) >= CELL_CANDIDATES
    is_plain_knn = probes is None and not farthest and np.isinf(reaches).all()
    # Missing values loosen the bounds so much that pruning the few cells of one tile saves nothing.
    if (
        is_large
        and is_plain_knn
        and np.isfinite(queries).all()
        and np.isfinite(candidates).all()
    ):
        indices, distances = _top_k_by_cells(
            queries, candidates, ids[eligible], k, metric, rule
        )
        return (
            np.where(indices >= 0, eligible[indices], -1)[inverse],
            distances[inverse],
        )
    selector = _CandidateSelector(
        queries, candidates, k, metric, farthest, rule, reaches
    )
    if probes is None:
        chunks = _iter_exhaustive_comparisons(
            len(queries), len(candidates), metric.span
        )
    else:
        chunks = _iter_probed_comparisons(
            probes.cells[eligible], probes.wanted[distinct]
        )
    for query, candidate in map(selector.pairs, filter(None, chunks)):
        score = np.empty(len(query))
        for batch in (
            slice(start, start + RESCORING_CHUNK)
            for start in range(0, len(query), RESCORING_CHUNK)
        ):
            score[batch] = metric.score(
                queries[query[batch]] - candidates[candidate[batch]]
            )
        distance = np.sqrt(score) if metric.squared else score
        in_range = distance <= reaches[query] * (1 + 1e-9)
        query, candidate, distance = (
            query[in_range],
            candidate[in_range],
            distance[in_range],
        )
        order = np.lexsort(
            (ids[eligible[candidate]], -distance if farthest else distance, query)
        )
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < k], rank[rank < k]
        indices[query[order], rank], distances[query[order], rank] = (
            eligible[candidate[order]],
            distance[order],
        )
    return indices[inverse], distances[inverse]

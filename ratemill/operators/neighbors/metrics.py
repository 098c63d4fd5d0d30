"""Distance metrics, each with a fast approximate score for bulk comparison and an exact score for rescoring."""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

import numpy as np

# Writes the approximate scores of the given query rows against a candidate slice into an output matrix.
type Screen = Callable[[np.ndarray, slice, np.ndarray], object]
# Prefilters query rows against a candidate slice. Pairs within the query's threshold always pass; others may too.
type Sieve = Callable[[np.ndarray, slice, np.ndarray], np.ndarray]

# Per-feature scans process this many pairs at a time to stay within the CPU cache.
CACHED_PAIRS = 1 << 16
# Scoring pairs individually beats bulk scoring if at most one in this many passes the prefilter.
PREFILTER_RATIO = 16
# Minimum feature count at which sign estimation errors average out enough for a prefilter.
SIGN_PREFILTER_WIDTH = 12
GRID_STEPS = 64


class Metric(NamedTuple):
    """A distance metric. ``score`` maps rows of coordinate differences to the distance, or its square if ``squared``.

    ``screen`` computes approximate float32 scores and is fastest on ``span`` candidates at a time. The score is a
    norm raised to ``degree``. ``slope`` maps a difference to a linear function that increases along it and never
    faster than the norm, giving a lower bound on distances. ``sieve`` is an optional prefilter that rejects most
    pairs faster than ``screen``.
    """

    screen: Callable[[np.ndarray, np.ndarray], Screen]
    score: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]
    squared: bool = False
    span: int = 4_096
    degree: int = 1
    sieve: Callable[[np.ndarray, np.ndarray], Sieve] | None = None


def _normalize_rows(rows: np.ndarray, order: float) -> np.ndarray:
    norms = np.linalg.norm(rows, order, axis=-1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def _euclidean_gradient(differences: np.ndarray) -> np.ndarray:
    return _normalize_rows(_normalize_rows(differences, np.inf), 2)


def _manhattan_gradient(differences: np.ndarray) -> np.ndarray:
    """Return the signs of the differences, shrunk towards zero for features with small differences."""
    return np.clip(2 * differences.shape[-1] * _normalize_rows(differences, 1), -1, 1)


def _chebyshev_gradient(differences: np.ndarray) -> np.ndarray:
    """Return weights that average the largest differences, which is more robust to an outlier than their maximum."""
    normalized = _normalize_rows(differences, np.inf)
    return _normalize_rows(normalized * np.square(normalized), 1)


def _vdm_gradient(run: int, differences: np.ndarray) -> np.ndarray:
    weights = _euclidean_gradient(
        sum(np.abs(differences[..., i::run]) for i in range(run))
    )
    return np.sign(differences) * np.repeat(weights, run, axis=-1)


def _euclidean_screen(queries: np.ndarray, candidates: np.ndarray) -> Screen:
    left = np.column_stack(
        [-2 * queries, np.square(queries).sum(axis=1), np.ones_like(queries[:, 0])]
    )
    right = np.column_stack(
        [candidates, np.ones_like(candidates[:, 0]), np.square(candidates).sum(axis=1)]
    )
    return lambda rows, span, scores: np.matmul(left[rows], right[span].T, out=scores)


def _masked_terms(
    rows: np.ndarray, missing: np.ndarray, other_missing: np.ndarray
) -> list[np.ndarray]:
    """Return the rows' squares, values and presence flags. Features never missing on a side share one column."""
    squares = np.square(values := np.nan_to_num(rows))
    squares = np.column_stack(
        [squares[:, other_missing], squares[:, ~other_missing].sum(axis=1)]
    )
    return [
        squares,
        values,
        np.column_stack([np.isfinite(rows[:, missing]), np.ones_like(rows[:, 0])]),
    ]


def _shared_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Callable[..., np.ndarray]:
    """Build a function that sums squared differences over shared features for query rows and a candidate slice."""
    query_missing, candidate_missing = (
        ~np.isfinite(side).all(axis=0) for side in (queries, candidates)
    )
    squares, values, flags = _masked_terms(queries, query_missing, candidate_missing)
    left = np.ascontiguousarray(np.hstack([squares, -2 * values, flags]))
    right = cache(
        lambda span: np.hstack(
            _masked_terms(candidates[span], candidate_missing, query_missing)[::-1]
        )
    )
    return lambda rows, span, out=None: np.matmul(left[rows], right(span).T, out=out)


def _shared_feature_screen(queries: np.ndarray, candidates: np.ndarray) -> Screen:
    query_present, candidate_present = (
        np.isfinite(side).astype(side.dtype) for side in (queries, candidates)
    )
    squared_distances = _shared_squared_distances(queries, candidates)
    weights = query_present / queries.shape[1]

    def score_batch(rows: np.ndarray, span: slice, scores: np.ndarray) -> None:
        squared_distances(rows, span, scores)
        scores /= weights[rows] @ candidate_present[span].T

    return score_batch


def _shared_feature_prefilter(queries: np.ndarray, candidates: np.ndarray) -> Sieve:
    """Prefilter on unscaled scores. Rescaling only increases a score, so shared features need not be counted."""
    squared_distances = _shared_squared_distances(queries, candidates)
    return (
        lambda rows, span, thresholds: squared_distances(rows, span)
        <= thresholds[:, None]
    )


def _shared_feature_score(differences: np.ndarray) -> np.ndarray:
    num_shared = np.isfinite(differences).sum(axis=1)
    return np.nansum(np.square(differences), axis=1) / num_shared * differences.shape[1]


def _sweep_screen(
    combine: np.ufunc, run: int | None, queries: np.ndarray, candidates: np.ndarray
) -> Screen:
    """Build a scorer that combines absolute differences, or their squared sums over consecutive groups of ``run``."""
    columns = np.ascontiguousarray(candidates.T)

    def score_batch(rows: np.ndarray, span: slice, scores: np.ndarray) -> None:
        right = columns[:, span]
        chunk_size = max(1, CACHED_PAIRS // scores.shape[1])
        buffers = np.empty((2, chunk_size, scores.shape[1]), scores.dtype)
        for start in range(0, len(rows), chunk_size):
            left = queries[rows[start : start + chunk_size]].T[:, :, None]
            acc = scores[start : start + chunk_size]
            diff, next_diff = buffers[:, : len(acc)]
            acc.fill(0)
            for feature in range(0, len(right), run or 1):
                np.abs(np.subtract(left[feature], right[feature], out=diff), out=diff)
                if run:
                    for i in range(feature + 1, feature + run):
                        diff += np.abs(
                            np.subtract(left[i], right[i], out=next_diff), out=next_diff
                        )
                    np.square(diff, out=diff)
                combine(acc, diff, out=acc)

    return score_batch


def _grid_prefilter(queries: np.ndarray, candidates: np.ndarray) -> Sieve:
    """Prefilter on Manhattan distance over int16-quantized coordinates, with at most one step of error per feature.

    The grid covers the typical value range. Outliers are clipped to it, which can only reduce distances.
    """
    dtype, tolerance = np.int16, queries.shape[1]
    steps = np.iinfo(dtype).max // (2 * tolerance)
    sample = np.abs(np.nan_to_num(candidates[:: len(candidates) // 256 + 1]))
    scale = np.float64(steps) / (np.quantile(sample, 0.995) or 1.0)
    left, right = (
        np.array(
            [
                np.rint(np.clip(np.nan_to_num(feature) * scale, -steps, steps)).astype(
                    dtype
                )
                for feature in side.T
            ]
        )
        for side in (queries, candidates)
    )

    def prefilter(rows: np.ndarray, span: slice, thresholds: np.ndarray) -> np.ndarray:
        acc, diff = np.zeros((2, len(rows), span.stop - span.start), dtype)
        for query_values, candidate_values in zip(left[:, rows, None], right[:, span]):
            acc += np.abs(
                np.subtract(query_values, candidate_values, out=diff), out=diff
            )
        return (
            acc
            <= np.fmin(thresholds * scale + tolerance, np.iinfo(dtype).max).astype(
                dtype
            )[:, None]
        )

    return prefilter


def _sign_prefilter(queries: np.ndarray, candidates: np.ndarray) -> Sieve:
    """Lower-bound Manhattan distances with a matrix product that uses an estimated sign for each difference.

    Relative to the candidates' median, the query determines the sign if it is far away; otherwise the candidate does.
    """
    tolerance = 8 * (queries.shape[1] + 1) * np.finfo(queries.dtype).eps

    @cache
    def compute_factors(span: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sample = candidates[span][:: (span.stop - span.start) // 64 + 1]
        median = np.nan_to_num(np.sort(sample, axis=0)[len(sample) // 2])
        centred = candidates[span] - median
        cutoff = np.sort(np.abs(sample - median), axis=0)[len(sample) // 3]
        return median, cutoff, np.hstack([centred, np.sign(centred), np.abs(centred)])

    def prefilter(rows: np.ndarray, span: slice, thresholds: np.ndarray) -> np.ndarray:
        median, cutoff, right = compute_factors(span)
        magnitudes = np.abs(query_offsets := median - queries[rows])
        is_far = magnitudes > cutoff
        left = np.hstack(
            [np.sign(query_offsets) * is_far, query_offsets * ~is_far, ~is_far]
        )
        return (
            left @ right.T
            <= (thresholds - (magnitudes * (is_far - tolerance)).sum(axis=1))[:, None]
        )

    return prefilter


def _manhattan_prefilter(queries: np.ndarray, candidates: np.ndarray) -> Sieve:
    """Use the faster sign prefilter in high dimensions, and the tighter grid otherwise or if too many pairs pass."""
    if queries.shape[1] < SIGN_PREFILTER_WIDTH:
        return _grid_prefilter(queries, candidates)
    coarse = _sign_prefilter(queries, candidates)
    fine = cache(partial(_grid_prefilter, queries, candidates))

    def prefilter(rows: np.ndarray, span: slice, thresholds: np.ndarray) -> np.ndarray:
        passed = coarse(rows, span, thresholds)
        return (
            passed
            if PREFILTER_RATIO * np.count_nonzero(passed) <= passed.size
            else fine()(rows, span, thresholds)
        )

    return prefilter


def _chebyshev_prefilter(queries: np.ndarray, candidates: np.ndarray) -> Sieve:
    """Prefilter by intersecting per-feature bitmaps of the candidates in grid bins within a query's threshold.

    The grid covers the typical value range, and outliers fall into its outermost bins.
    """
    sample = np.abs(np.nan_to_num(candidates[:: len(candidates) // 256 + 1]))
    scale = GRID_STEPS / 2 / max(float(np.quantile(sample, 0.995)) or 1.0, 1e-30)
    offsets = (GRID_STEPS + 1) * np.arange(queries.shape[1])[:, None]

    def quantize(values: np.ndarray) -> np.ndarray:
        return (
            (values * scale + GRID_STEPS / 2)
            .clip(0, GRID_STEPS - 1)
            .astype(np.uint8)
            .T.copy()
        )

    @cache
    def build_range_bitmaps(span: slice) -> np.ndarray:
        edges = np.arange(GRID_STEPS + 1, dtype=np.uint8)[:, None]
        return np.vstack(
            [
                np.packbits(feature < edges, axis=1)
                for feature in quantize(candidates[span])
            ]
        )

    def prefilter(rows: np.ndarray, span: slice, thresholds: np.ndarray) -> np.ndarray:
        lower, upper = (
            offsets + quantize(queries[rows] + delta[:, None])
            for delta in (-thresholds, thresholds)
        )
        in_range = np.bitwise_and.reduce(
            build_range_bitmaps(span).take(upper + 1, axis=0, mode="clip")
        )
        in_range &= ~np.bitwise_or.reduce(
            build_range_bitmaps(span).take(lower, axis=0, mode="clip")
        )
        return np.unpackbits(in_range, axis=1, count=span.stop - span.start).view(bool)

    return prefilter


def _vdm_prefilter(run: int, queries: np.ndarray, candidates: np.ndarray) -> Sieve:
    """Lower-bound distances with a matrix product, using ``sum(abs(d))^2 >= 2 * sum(d^2) - sum(d)^2`` per feature d."""
    quadratic_form = 2 * np.eye(run, dtype=queries.dtype) - 1
    q_terms, c_terms = (
        (side.reshape(-1, run) @ quadratic_form).reshape(side.shape)
        for side in (queries, candidates)
    )
    left = np.column_stack(
        [
            -2 * q_terms,
            np.einsum("ij,ij->i", q_terms, queries),
            np.ones_like(queries[:, 0]),
        ]
    )
    right = np.column_stack(
        [
            candidates,
            np.ones_like(candidates[:, 0]),
            np.einsum("ij,ij->i", c_terms, candidates),
        ]
    )
    return (
        lambda rows, span, thresholds: left[rows] @ right[span].T <= thresholds[:, None]
    )


def _vdm_score(run: int, differences: np.ndarray) -> np.ndarray:
    return np.square(sum(np.abs(differences[:, i::run]) for i in range(run))).sum(
        axis=1
    )


_EUCLIDEAN = Metric(
    _euclidean_screen,
    lambda differences: np.square(differences).sum(axis=1),
    squared=True,
    span=1_024,
    degree=2,
    slope=_euclidean_gradient,
)

METRICS = {
    "euclidean": _EUCLIDEAN,
    "minkowski": _EUCLIDEAN,
    "manhattan": Metric(
        partial(_sweep_screen, np.add, None),
        lambda differences: np.abs(differences).sum(axis=1),
        slope=_manhattan_gradient,
        sieve=_manhattan_prefilter,
    ),
    "chebyshev": Metric(
        partial(_sweep_screen, np.maximum, None),
        lambda differences: np.abs(differences).max(axis=1),
        slope=_chebyshev_gradient,
        sieve=_chebyshev_prefilter,
    ),
    # Euclidean distance over the features present in both rows, rescaled to the full feature count.
    "shared_euclidean": _EUCLIDEAN._replace(
        screen=_shared_feature_screen,
        score=_shared_feature_score,
        sieve=_shared_feature_prefilter,
    ),
}


def vdm_metric_name(num_classes: int) -> str:
    """Return the value difference metric (VDM) name for features encoded as ``num_classes`` class proportions."""
    return f"profile/{num_classes}"


def get_metric(name: str) -> Metric:
    """Look up a metric in :data:`METRICS`, or build one from a name returned by :func:`vdm_metric_name`."""
    kind, _, num_classes = name.partition("/")
    if kind == "profile":
        screen = partial(_sweep_screen, np.add, int(num_classes))
        score = partial(_vdm_score, int(num_classes))
        gradient = partial(_vdm_gradient, int(num_classes))
        prefilter = partial(_vdm_prefilter, int(num_classes))
        return Metric(screen, score, gradient, degree=2, sieve=prefilter)
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}")
    return METRICS[name]

"""Train multiple models using shared table scans.

A learner is a generator that yields a picklable function of a block of rows, receives that function's sum over
all blocks of its variant, and eventually returns a model. Each scan serves every active learner, so any
number of folds, trials or trees needs only as many scans as the slowest one.
"""

import pickle
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from ratemill.cluster import spread
from ratemill.functions.arrays import group_indices_by_key
from ratemill.models.classifier import DecisionRule
from ratemill.operators.blocks import Block, BlockTable
from ratemill.operators.points import with_label_codes
from ratemill.operators.statistics import MAX_CLASSES, collect_aggregates

type Learner[T] = Generator[Callable[[Block], Any], Any, T]

ROWS_PER_TASK = 8_192


class FitSpec[Settings](NamedTuple):
    """Specification of a model to train on ``variant``, holding out rows whose ``fold_no`` equals ``fold``."""

    settings: Settings
    variant: int = 0
    fold: int | None = None


class _ScanRequests(dict[int, list]):
    """One scan's ``(learner index, function)`` pairs by variant. Each task deserializes only the variants it reads."""

    def __init__(self, by_variant: dict[int, list]):
        self._packed = {
            variant: pickle.dumps(reqs, pickle.HIGHEST_PROTOCOL)
            for variant, reqs in by_variant.items()
        }

    def __missing__(self, variant: int) -> list:
        return self.setdefault(
            variant,
            pickle.loads(self._packed[variant]) if variant in self._packed else [],
        )

    def __call__(self, block: Block) -> Iterator:
        return (
            (learner_idx, map_fn(block)) for learner_idx, map_fn in self[block.variant]
        )


def single_scan_learner(map_fn: Callable[[Block], Any]) -> Learner:
    """Create a learner that returns the sum of ``map_fn`` over the blocks in a single scan."""
    return (yield map_fn)


def _count_correct(rule: DecisionRule, fold: int | None, block: Block) -> int:
    in_fold = block.fold_no == fold
    return (
        int((rule.choose(block.vector[in_fold]) == block.label[in_fold]).sum())
        if in_fold.any()
        else 0
    )


class TrainingRows:
    """Context manager that caches a point table as blocks. The table must have no missing values.

    Within the blocks, ``label`` is the class index into ``labels``, and ``fold_no`` defaults to 0.
    """

    def __init__(
        self,
        points: DataFrame,
        preprocess: Callable[[Block], Block] = lambda block: block,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self.points = (
            points
            if "fold_no" in points.columns
            else points.selectExpr("*", "0 AS fold_no")
        )
        missing_expr = "count_if(array_contains(vector, double('nan')) IS NOT FALSE)"
        stats = collect_aggregates(
            self.points,
            ["variant", "fold_no", "label"],
            "count(*)",
            "max(size(vector))",
            missing_expr,
        )
        if any(
            n_incomplete or label is None
            for (_, _, label), (_, _, n_incomplete) in stats.items()
        ):
            raise ValueError("training rows must have a label and all features")
        self.labels = sorted({label for _, _, label in stats})
        if not 0 < len(self.labels) <= MAX_CLASSES:
            raise ValueError(f"can't train on {len(self.labels)} classes")
        self.widths = {
            variant: width for (variant, _, _), (_, width, _) in stats.items()
        }
        self.fold_sizes: dict[int, dict[int, np.ndarray]] = {
            variant: {} for variant in self.widths
        }
        for (variant, fold, label), (count, _, _) in sorted(stats.items()):
            self.fold_sizes[variant].setdefault(fold, np.zeros(len(self.labels), int))[
                self.labels.index(label)
            ] = count
        n_rows = sum(count for count, _, _ in stats.values())
        encoded_df = with_label_codes(self.points, self.labels)
        self.blocks = BlockTable(
            spread(encoded_df, n_rows, rows_per_task, "variant", len(self.widths)),
            preprocess,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.__exit__(*exc_info)

    def class_sizes(self, variant: int, fold: int | None = None) -> np.ndarray:
        """Return a variant's row count per class, excluding the given fold."""
        fold_counts = [
            counts
            for fold_no, counts in self.fold_sizes[variant].items()
            if fold_no != fold
        ]
        return sum(fold_counts, np.zeros(len(self.labels), int))

    def run[T](
        self,
        learners: Sequence[tuple[int, Learner[T]]],
        start_order: Sequence[int] | None = None,
    ) -> list[T]:
        """Run ``(variant, learner)`` pairs to completion and return their results in input order.

        If ``start_order`` is given, one group of learners starts per scan in that order, which staggers
        their expensive first steps.
        """
        results: list = [None] * len(learners)
        pending = deque(
            group_indices_by_key(
                np.zeros(len(learners), int)
                if start_order is None
                else np.asarray(start_order)
            )
        )
        aggregates: dict[int, Any] = {}
        while aggregates or pending:
            aggregates |= dict.fromkeys(
                pending.popleft()[1].tolist() if pending else ()
            )
            requests: dict[int, list] = {}
            for learner_idx, aggregate in aggregates.items():
                variant, learner = learners[learner_idx]
                try:
                    map_fn = learner.send(aggregate)
                except StopIteration as stop:
                    results[learner_idx] = stop.value
                else:
                    requests.setdefault(variant, []).append((learner_idx, map_fn))
            aggregates = (
                self.blocks.total(_ScanRequests(requests), variants=requests)
                if requests
                else {}
            )
        return results

    def fold_accuracies(
        self, specs: Sequence[FitSpec], rules: Sequence[DecisionRule]
    ) -> np.ndarray:
        """Return each rule's accuracy on its held-out fold."""
        scorers = [
            (
                spec.variant,
                single_scan_learner(partial(_count_correct, rule, spec.fold)),
            )
            for spec, rule in zip(specs, rules)
        ]
        return np.array(self.run(scorers)) / [
            self.fold_sizes[spec.variant][spec.fold].sum() for spec in specs
        ]


def class_weights(counts: np.ndarray, balanced: bool) -> np.ndarray:
    """Return each class's sample weight: ``n / (classes * class size)`` if balanced, else 1. Absent classes get 0."""
    present = counts > 0
    return present * (
        counts.sum() / (max(present.sum(), 1) * np.where(present, counts, 1))
        if balanced
        else 1.0
    )

"""Cross-validate Gaussian naive Bayes on median-imputed, standardised features using per-fold statistics.

Rows are aggregated once by fold, class and feature. Each model merges its training folds' statistics, counts missing
values as the median, and standardises the result, so no imputed or scaled table is ever materialized.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from ratemill.cluster import materialize, spread
from ratemill.functions.sql import array_literal
from ratemill.models.classifier import predict_points
from ratemill.models.naive_bayes import GaussianRule
from ratemill.operators.points import POINT_ROLES
from ratemill.operators.quantiles import quantiles
from ratemill.operators.split import stratified_folds
from ratemill.operators.statistics import (
    ClassSummary,
    Summary,
    collect_aggregates,
    summaries,
    explode_vector,
)

ROWS_PER_TASK = 2_048


@dataclass(frozen=True)
class _FoldModel:
    medians: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    rule: GaussianRule

    def choose(self, rows: np.ndarray) -> np.ndarray:
        return self.rule.choose(
            (np.where(np.isnan(rows), self.medians, rows) - self.centres) / self.spreads
        )


def _build_fold_model(
    train_stats: Mapping[tuple, Summary],
    class_counts: Mapping[object, int],
    medians: list[float],
    labels: list,
) -> _FoldModel:
    """Build a fold's model from statistics keyed by ``(label, feature)`` and the row count of each class."""

    def impute_stats(label: object, feature: int) -> Summary:
        stats = train_stats.get((label, feature), Summary.of_all([]))
        median = medians[feature]
        return Summary.of_all(
            [
                stats,
                Summary(class_counts[label] - stats.size, median, median, median, 0.0),
            ]
        )

    imputed_stats = [
        [impute_stats(label, feature) for feature in range(len(medians))]
        for label in class_counts
    ]
    *_, means, variances = np.transpose(
        [Summary.of_all(by_class) for by_class in zip(*imputed_stats)]
    )
    scales = np.sqrt(np.where(variances > 0, variances, 1))
    counts, *location_stats, class_variances = np.transpose(imputed_stats, (2, 0, 1))
    scaled_stats = ClassSummary(
        list(class_counts),
        counts,
        *((stat - means) / scales for stat in location_stats),
        class_variances / scales**2,
    )
    return _FoldModel(
        np.array(medians), means, scales, GaussianRule.of(scaled_stats, labels)
    )


def _merge_other_folds(
    fold_stats: Mapping[tuple, Summary], held_out_fold: int, key_slice: slice
) -> dict[tuple, Summary]:
    """Merge the summaries of all folds except ``held_out_fold``, grouped by ``key[key_slice]``."""
    groups: dict[tuple, list] = {}
    for key, summary in sorted(fold_stats.items()):
        if key[0] != held_out_fold:
            groups.setdefault(key[key_slice], []).append(summary)
    return {key: Summary.of_all(group) for key, group in groups.items()}


def baseline_predictions(points_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return each point's out-of-fold ``predicted`` label, using unshuffled stratified folds."""
    folds_df = materialize(
        spread(
            stratified_folds(points_df, POINT_ROLES, num_folds),
            points_df.count(),
            ROWS_PER_TASK,
        )
    )
    group_shapes = dict(
        sorted(
            collect_aggregates(
                folds_df, ["fold_no", "label"], "count(*)", "max(size(vector))"
            ).items()
        )
    )
    fold_ids, labels = (sorted({key[i] for key in group_shapes}) for i in (0, 1))
    values_df = explode_vector(folds_df, "fold_no", "label")
    fold_stats = summaries(values_df, ["fold_no", "label", "feature"])

    feature_stats = {
        (fold, *key): stats
        for fold in fold_ids
        for key, stats in _merge_other_folds(fold_stats, fold, slice(2, 3)).items()
    }
    train_values_df = values_df.selectExpr(
        "*", f"explode(array_remove({array_literal(fold_ids, 'int')}, fold_no)) AS fold"
    )
    medians = quantiles(
        train_values_df, ["fold", "feature"], [Fraction(1, 2)], feature_stats
    )
    num_features = max(
        (vector_size for _, vector_size in group_shapes.values()), default=0
    )
    if len(medians) < len(fold_ids) * num_features:
        raise ValueError("a fold has no training values to fill some feature from")

    models = {}
    for fold in fold_ids:
        class_counts: dict[object, int] = {}
        for (group_fold, label), (row_count, _) in group_shapes.items():
            if group_fold != fold:
                class_counts[label] = class_counts.get(label, 0) + row_count
        fold_medians = [medians[fold, feature][0] for feature in range(num_features)]
        models[fold] = fold, _build_fold_model(
            _merge_other_folds(fold_stats, fold, slice(1, 3)),
            class_counts,
            fold_medians,
            labels,
        )
    return predict_points(
        folds_df.selectExpr("fold_no AS variant", "id", "label", "vector"),
        models,
        labels,
        "fold_no",
    )

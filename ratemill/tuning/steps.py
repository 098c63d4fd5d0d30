"""Preprocessing steps that are applied to many variants of a table at once.

The input is a point table with two extra columns. ``split`` is one of ``train``, ``validation``,
``test`` or ``synthetic``. ``fits`` marks the rows used to fit steps and models, so a removed outlier
is excluded from training but is still transformed and scored.

Each step type takes all branches that use it, as ``{child variant: (parent variant, step)}``, and
returns the child variants' rows. Computation shared by children of the same parent runs only once.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratemill.functions.arrays import matrix_to_list_array, to_matrix
from ratemill.functions.draws import DEFAULT_SEED
from ratemill.functions.sql import double, array_mean, with_expressions
from ratemill.models.elimination import eliminate_points
from ratemill.operators import lof, oversample, undersample
from ratemill.operators.blocks import split_by_variant
from ratemill.operators.impute import (
    aggregate_donor_values,
    fill_values,
    find_nearest_donors,
)
from ratemill.operators.moments import (
    Moments,
    as_class_summary,
    class_moments,
    pool_moments,
)
from ratemill.operators.neighbors.folds import FoldCopies
from ratemill.operators.pca import principal_axes
from ratemill.operators.points import (
    POINT_KEY,
    POINT_ROLES,
    filter_variants,
    replicate_variants,
)
from ratemill.operators.relational import with_group_lookup, shuffle_join, union_all
from ratemill.operators.scale import centres_and_spreads
from ratemill.operators.selection import (
    earlier_correlations,
    f_scores,
    in_top_k,
    in_top_percent,
)
from ratemill.operators.statistics import explode_vector

type Branches = Mapping[int, tuple[int, Step]]
type PerClass = dict[object, Moments]


@dataclass
class StepContext:
    """Settings shared by all steps, plus the error message for each failed child variant.

    ``folds`` is set while the variants are still unmodified copies of a table, each with one fold held out.
    ``graphs`` caches neighbour graphs from earlier calls as ``{parent variant: (k, graph)}``.
    """

    seed: int = DEFAULT_SEED
    recall: float | None = None
    failures: dict[int, str] = field(default_factory=dict)
    folds: FoldCopies | None = None
    graphs: dict[int, tuple[int, DataFrame]] = field(default_factory=dict)

    def folds_of_children(self, branches: Branches) -> FoldCopies | None:
        return self.folds and self.folds.renumbered(
            {child: parent for child, (parent, _) in branches.items()}
        )


class Step(Protocol):
    """Hashable configuration of a step. ``apply`` runs many steps of the same type in one batch."""

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame: ...


def fan_out(df: DataFrame, branches: Branches) -> DataFrame:
    """Replicate each parent variant's rows once per child variant."""
    replicated_df = replicate_variants(
        df, {child: parent for child, (parent, _) in branches.items()}, "_child"
    )
    return replicated_df.selectExpr(
        "int(_child) AS variant", "* EXCEPT (variant, _child)"
    )


def _parent_training_rows(df: DataFrame, branches: Branches) -> DataFrame:
    """Return the training rows of the parent variants."""
    parents = {parent for parent, _ in branches.values()}
    return (
        filter_variants(df, parents)
        .filter("fits")
        .select("variant", "id", "label", "vector")
    )


def _compute_feature_statistics(
    df: DataFrame, branches: Branches, statistic: Callable, methods: Mapping[int, str]
) -> dict[int, list]:
    """For each child, compute ``statistic`` per parent feature using the child's method (None if unavailable)."""
    parent_stats: dict[tuple, dict] = {}
    for method in set(methods.values()):
        method_branches = {
            child: branch
            for child, branch in branches.items()
            if methods[child] == method
        }
        values_df = explode_vector(
            _parent_training_rows(df, method_branches), "variant"
        )
        for (parent, feature), value in statistic(
            values_df, ["variant", "feature"], method
        ).items():
            parent_stats.setdefault((parent, method), {})[feature] = value
    child_stats = {
        child: parent_stats.get((parent, methods[child]), {})
        for child, (parent, _) in branches.items()
    }
    return {
        child: [stats.get(i) for i in range(max(stats, default=-1) + 1)]
        for child, stats in child_stats.items()
    }


def _rewrite_vectors(
    children_df: DataFrame,
    params: Mapping[int, tuple],
    columns: Mapping[str, str],
    vector_expr: str,
) -> DataFrame:
    joined_df = with_group_lookup(
        children_df,
        ["variant"],
        [(child, *row) for child, row in params.items()],
        columns,
    )
    return with_expressions(joined_df, {"vector": vector_expr}).drop(*columns)


def _max_k_by_parent(branches: Branches) -> dict[int, int]:
    """Return the largest k per parent, since its neighbour lists include those for every smaller k."""
    return dict(sorted((parent, step.k) for parent, step in branches.values()))


def _setting_by_child(branches: Branches, setting: str) -> dict:
    return {child: getattr(step, setting) for child, (_, step) in branches.items()}


def _exclude_from_training(children_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    flagged_df = shuffle_join(
        children_df,
        excluded_df.selectExpr(*POINT_KEY, "true AS _removed"),
        POINT_KEY,
        "left",
    )
    return with_expressions(flagged_df, {"fits": "fits AND _removed IS NULL"}).drop(
        "_removed"
    )


def _with_synthetic(df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    return union_all(
        [
            df,
            synthetic_df.selectExpr(
                *POINT_KEY, "label", "vector", "'synthetic' AS split", "true AS fits"
            ),
        ]
    )


@dataclass(frozen=True)
class Scale:
    """Apply ``minmax``, ``standard`` or ``robust`` scaling."""

    method: str

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        stats = _compute_feature_statistics(
            df, branches, centres_and_spreads, _setting_by_child(branches, "method")
        )
        scale_expr = "transform(vector, (x, at) -> (x - get(_lines, at)[0]) / get(_lines, at)[1])"
        params = {child: (child_stats,) for child, child_stats in stats.items()}
        return _rewrite_vectors(
            fan_out(df, branches),
            params,
            {"_lines": "array<array<double>>"},
            scale_expr,
        )


_IMPUTE_ERROR_EXPR = "raise_error(concat('no training values to fill the feature at position ', at, ' from'))"


@dataclass(frozen=True)
class Impute:
    """Impute missing values with the ``mean``, ``median`` or ``most_frequent`` value."""

    strategy: str

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        stats = _compute_feature_statistics(
            df, branches, fill_values, _setting_by_child(branches, "strategy")
        )
        impute_expr = f"transform(vector, (x, at) -> coalesce(x, get(_fills, at), {_IMPUTE_ERROR_EXPR}))"
        params = {child: (child_stats,) for child, child_stats in stats.items()}
        return _rewrite_vectors(
            fan_out(df, branches), params, {"_fills": "array<double>"}, impute_expr
        )


@dataclass(frozen=True)
class ImputeFromNeighbors:
    """Impute each missing value with the mean of the k nearest training rows where the feature is not null."""

    k: int

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        key = ["variant", "split", "id"]
        parents_df = filter_variants(df, _max_k_by_parent(branches))
        train_df = _parent_training_rows(df, branches)
        donors_df = find_nearest_donors(
            parents_df.select(*key, "vector"),
            train_df,
            _max_k_by_parent(branches),
            context.recall,
        )
        means = _compute_feature_statistics(
            df, branches, fill_values, dict.fromkeys(branches, "mean")
        )
        children_df = fan_out(
            shuffle_join(
                parents_df, aggregate_donor_values(donors_df, key), key, "left"
            ),
            branches,
        )
        mean_expr = array_mean("slice(donated[at], 1, _k)")
        impute_expr = f"transform(vector, (x, at) -> coalesce(x, {mean_expr}, get(_fills, at), {_IMPUTE_ERROR_EXPR}))"
        params = {
            child: (step.k, means[child]) for child, (_, step) in branches.items()
        }
        return _rewrite_vectors(
            children_df, params, {"_k": "int", "_fills": "array<double>"}, impute_expr
        ).drop("donated")


def _neighbor_graphs(
    df: DataFrame, branches: Branches, context: StepContext
) -> DataFrame:
    """Return the parents' neighbour graphs, reusing cached ones with a large enough k and evicting all others."""
    required_k = _max_k_by_parent(branches)
    cache = context.graphs
    for parent in [
        parent
        for parent, (k, _) in cache.items()
        if parent not in required_k or k < required_k[parent]
    ]:
        del cache[parent]
    if uncached := {
        child: branch for child, branch in branches.items() if branch[0] not in cache
    }:
        search_k = dict(
            sorted(
                (parent, max(step.k, step.widest)) for parent, step in uncached.values()
            )
        )
        new_graph_df = lof.neighbor_graph(
            _parent_training_rows(df, uncached), search_k, context.recall
        )
        cache.update({parent: (k, new_graph_df) for parent, k in search_k.items()})
    parents_by_graph: dict[DataFrame, list[int]] = {}
    for parent, (_, graph_df) in cache.items():
        parents_by_graph.setdefault(graph_df, []).append(parent)
    return union_all(
        filter_variants(graph_df, parents)
        for graph_df, parents in parents_by_graph.items()
    )


@dataclass(frozen=True)
class DropOutliers:
    """Exclude rows whose local outlier factor exceeds 1.5 from training.

    When this is a recipe's first step, later calls reuse the neighbour search if their k is at most ``widest``.
    """

    k: int = lof.DEFAULT_NEIGHBORS
    widest: int = 0

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        graph_df = _neighbor_graphs(df, branches, context)
        with_k_df = with_group_lookup(
            fan_out(graph_df, branches),
            ["variant"],
            list(_setting_by_child(branches, "k").items()),
            {"k": "int"},
        )
        lof_df = lof.graph_factors(
            with_k_df.selectExpr(*POINT_KEY, "slice(neighbors, 1, k) AS neighbors")
        )
        return _exclude_from_training(
            fan_out(df, branches), lof_df.filter(f"lof > {double(lof.OUTLIER_FACTOR)}")
        )


def _selection_projection(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(len(mask)), np.eye(len(mask))[:, mask]


@dataclass(frozen=True)
class TopFeatures:
    """Select the k features with the highest ANOVA F-score."""

    k: int

    def linear_map(self, moments: PerClass) -> tuple[np.ndarray, np.ndarray]:
        return _selection_projection(
            in_top_k(f_scores(as_class_summary(moments)), self.k)
        )


@dataclass(frozen=True)
class TopPercent:
    """Select the top percentage of features by ANOVA F-score."""

    percent: int

    def linear_map(self, moments: PerClass) -> tuple[np.ndarray, np.ndarray]:
        return _selection_projection(
            in_top_percent(f_scores(as_class_summary(moments)), self.percent)
        )


@dataclass(frozen=True)
class DropCollinear:
    """Drop features whose correlation with any earlier feature is at or above the threshold."""

    threshold: float

    def linear_map(self, moments: PerClass) -> tuple[np.ndarray, np.ndarray]:
        return _selection_projection(
            ~(earlier_correlations(pool_moments(moments)) >= self.threshold)
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """Apply PCA. ``keep`` is either a number of components or a target explained variance ratio."""

    keep: int | float

    def linear_map(self, moments: PerClass) -> tuple[np.ndarray, np.ndarray]:
        pooled = pool_moments(moments)
        return pooled.mean, principal_axes(pooled, self.keep)[0]


@dataclass(frozen=True)
class Reduce:
    """Chain feature selections and projections. All are linear, so fitting needs only one scan for class moments."""

    chain: tuple[TopFeatures | TopPercent | DropCollinear | PrincipalComponents, ...]

    @classmethod
    def of(cls, *chain: object) -> "Reduce | None":
        """Build a chain from the enabled reducers, or return None if all are disabled."""
        return cls(tuple(filter(None, chain))) if any(chain) else None

    def compose(self, moments: PerClass) -> tuple[np.ndarray, np.ndarray]:
        """Compose the chain into a single affine transform, ``row @ weights - shift``."""
        num_features = len(pool_moments(moments).mean)
        weights = np.eye(num_features)
        shift = np.zeros(num_features)
        for reducer in self.chain:
            centre, projection = reducer.linear_map(moments)
            if not projection.shape[1]:
                raise ValueError(f"{reducer} leaves no feature")
            moments = {
                label: label_moments.projected(centre, projection)
                for label, label_moments in moments.items()
            }
            weights = weights @ projection
            shift = (shift + centre) @ projection
        return weights, shift

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        moments = class_moments(_parent_training_rows(df, branches))
        transforms = {}
        for child, (parent, step) in branches.items():
            try:
                transforms.setdefault(parent, {})[child] = step.compose(moments[parent])
            except ValueError as error:
                context.failures[child] = str(error)

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for parent, rows in split_by_variant(batches):
                matrix = to_matrix(rows["vector"])
                columns = dict(zip(rows.schema.names, rows.columns))
                for child, (weights, shift) in transforms[parent].items():
                    variant = np.full(len(rows), child, np.int32)
                    vector = matrix_to_list_array(matrix @ weights - shift)
                    yield pa.record_batch(
                        columns | {"variant": variant, "vector": vector}
                    )

        return filter_variants(df, transforms).mapInArrow(
            project_batches, df.schema.toNullable()
        )


@dataclass(frozen=True)
class EliminateFeatures:
    """Select features by recursive feature elimination with cross-validation (RFECV)."""

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        results = eliminate_points(_parent_training_rows(df, branches))
        params = {
            child: (results[parent].chosen,) for child, (parent, _) in branches.items()
        }
        select_expr = "transform(_chosen, at -> vector[at])"
        return _rewrite_vectors(
            fan_out(df, branches), params, {"_chosen": "array<int>"}, select_expr
        )


@dataclass(frozen=True)
class Smote:
    """Oversample every class to the majority class size by interpolating between same-class neighbours."""

    k: int = oversample.DEFAULT_NEIGHBORS
    synthesize = staticmethod(oversample.smote_points)
    shares_search = True

    @classmethod
    def apply(
        cls, df: DataFrame, branches: Branches, context: StepContext
    ) -> DataFrame:
        children_df = fan_out(df, branches)
        options = {"seed": context.seed, "recall": context.recall}
        if cls.shares_search:
            options["folds"] = context.folds_of_children(branches)
        return _with_synthetic(
            children_df,
            cls.synthesize(
                children_df.filter("fits"), _setting_by_child(branches, "k"), **options
            ),
        )


class NominalSmote(Smote):
    """Oversample every class to the majority class size, treating all features as categorical."""

    synthesize = staticmethod(oversample.smote_nominal_points)
    # Distances depend on class proportions, which differ between folds.
    shares_search = False


class Adasyn(Smote):
    """Oversample the minority classes, generating more samples near class boundaries."""

    synthesize = staticmethod(oversample.adasyn_points)


@dataclass(frozen=True)
class OverUnder:
    """Oversample one class with SMOTE and randomly undersample another, each given as ``(label, fraction of rows)``."""

    over: tuple[object, Fraction]
    under: tuple[object, Fraction]
    k: int = oversample.DEFAULT_NEIGHBORS

    def resample(self, children_df: DataFrame, context: StepContext) -> DataFrame:
        train_df = children_df.filter("fits")
        synthetic_df = oversample.smote_points(
            train_df, self.k, dict([self.over]), context.seed, context.recall
        )
        flagged_df = undersample.undersample_random(
            train_df, POINT_ROLES, dict([self.under]), context.seed, by=["variant"]
        )
        return _with_synthetic(
            _exclude_from_training(children_df, flagged_df.filter("NOT kept")),
            synthetic_df,
        )

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        return union_all(
            step.resample(
                fan_out(
                    df,
                    {
                        child: branch
                        for child, branch in branches.items()
                        if branch[1] == step
                    },
                ),
                context,
            )
            for step in dict.fromkeys(step for _, step in branches.values())
        )


@dataclass(frozen=True)
class NearMiss:
    """Undersample the training rows of every class to the minority class size."""

    k: int = 3

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        children_df = fan_out(df, branches)
        flagged_df = undersample.near_miss_points(
            children_df.filter("fits"), _setting_by_child(branches, "k")
        )
        return _exclude_from_training(children_df, flagged_df.filter("NOT kept"))


@dataclass(frozen=True)
class Tomek:
    """Exclude rows in Tomek links from training. Minority class rows are kept by default."""

    spare_minority: bool = True

    @staticmethod
    def apply(df: DataFrame, branches: Branches, context: StepContext) -> DataFrame:
        links_df = undersample.tomek_points(
            _parent_training_rows(df, branches), recall=context.recall
        )
        lookup_rows = list(_setting_by_child(branches, "spare_minority").items())
        flagged_df = with_group_lookup(
            fan_out(links_df, branches), ["variant"], lookup_rows, {"spares": "boolean"}
        )
        return _exclude_from_training(
            fan_out(df, branches), flagged_df.filter("NOT (kept AND spares)")
        )

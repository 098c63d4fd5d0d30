"""Impute missing values from training set statistics or the k nearest training rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.arrays import vector
from ratemill.functions.sql import double, array_mean, observed, quote, with_expressions
from ratemill.operators.fitted import ColumnExprTransformer, FittedTransformer
from ratemill.operators.neighbors import nearest
from ratemill.operators.points import PerVariant, per_variant, to_points
from ratemill.operators.quantiles import quantiles
from ratemill.operators.relational import shuffle_join, union_all
from ratemill.operators.statistics import key_by_column_name, cells, modes, summaries
from ratemill.roles import Roles

STRATEGIES = ("mean", "median", "most_frequent")


def fill_values(
    values: DataFrame, by: Sequence[str], strategy: str
) -> dict[tuple, float]:
    """Compute each group's mean, interpolated median or mode (the smallest value on ties)."""
    if strategy == "mean":
        return {group: summary.mean for group, summary in summaries(values, by).items()}
    if strategy == "median":
        return {
            group: median
            for group, (median,) in quantiles(values, by, [Fraction(1, 2)]).items()
        }
    if strategy == "most_frequent":
        return modes(values, by)
    raise ValueError(f"unknown imputation strategy {strategy!r}")


def compute_fill_values(
    train: DataFrame, cols: Sequence[str], strategy: str
) -> dict[str, float]:
    """Compute the fill value for each column. Raise ``ValueError`` if a column has no observed values."""
    fill_by_col = key_by_column_name(
        cols, fill_values(cells(train, cols), ["feature"], strategy)
    )
    if empty_cols := [name for name, value in fill_by_col.items() if value is None]:
        raise ValueError(f"no training values to fill {', '.join(empty_cols)} from")
    return fill_by_col


def fit_simple_imputer(
    train: DataFrame, cols: Sequence[str], strategy: str = "mean"
) -> ColumnExprTransformer:
    """Fit an imputer with one fill value per column. ``strategy`` must be one of :data:`STRATEGIES`."""
    fill_by_col = compute_fill_values(train, cols, strategy)
    return ColumnExprTransformer(
        {
            name: f"coalesce({observed(name)}, {double(value)})"
            for name, value in fill_by_col.items()
        }
    )


def _rows_where(df: DataFrame, condition: str) -> DataFrame:
    # Filter via explode: a predicate on all columns would be pushed down and stall Catalyst's constraint propagation.
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _once"
    ).drop("_once")


def find_nearest_donors(
    points: DataFrame, donors: DataFrame, k: PerVariant, recall: float | None = None
) -> DataFrame:
    """Return one row per point and missing ``feature``, with the k nearest ``neighbors`` that have that feature.

    Each incomplete point is queried once, regardless of how many values it is missing.
    """
    incomplete_df = _rows_where(points, "exists(vector, x -> x IS NULL)")
    return nearest(
        incomplete_df,
        donors,
        per_variant(k),
        "shared_euclidean",
        having="feature",
        recall=recall,
    )


def aggregate_donor_values(
    knn_df: DataFrame, key_cols: Sequence[str], expr: str = "neighbors.value"
) -> DataFrame:
    """Build a ``donated`` map per row key, from each missing feature to ``expr`` evaluated on its donors."""
    return knn_df.groupBy(*key_cols).agg(
        F.expr(f"map_from_entries(collect_list(struct(feature, {expr}))) AS donated")
    )


@dataclass(eq=False)
class NeighborImputer(FittedTransformer):
    """Imputes each missing value with the mean of the k nearest training rows (donors) that have the feature.

    Rows that share no observed feature with any donor use the value in ``fallback``. Features are returned as
    doubles, except those in ``integers``, which keep their exact values and have imputed values truncated toward zero.
    """

    donors: DataFrame
    roles: Roles
    k: int
    fallback: dict[str, float | None]
    recall: float | None = None
    integers: Sequence[str] = ()
    shuffles = True

    def gaps(self, df: DataFrame) -> DataFrame:
        """Find the donors for each missing value in ``df``. See :func:`find_nearest_donors`."""
        points = to_points(df, self.roles, *self.roles.row_key(df)[:-1]).drop("label")
        return find_nearest_donors(
            points, to_points(self.donors, self.roles), self.k, self.recall
        )

    def fill(self, df: DataFrame, knn_df: DataFrame) -> DataFrame:
        """Impute missing values in ``df`` from the donors in ``knn_df``. Only incomplete rows are shuffled."""
        key_cols = self.roles.row_key(df)
        means_df = aggregate_donor_values(
            knn_df.withColumnRenamed("id", self.roles.id),
            key_cols,
            array_mean("neighbors.value"),
        )
        exprs, dtypes = {}, dict(df.dtypes)
        for i, name in enumerate(self.roles.features):
            value, dtype = (
                (quote(name), dtypes[name])
                if name in self.integers
                else (observed(name), "double")
            )
            exprs[name] = (
                f"coalesce({value}, CAST(coalesce(donated[{i}], {double(self.fallback[name])}) AS {dtype}))"
            )
        has_missing = f"exists({vector(self.roles.features)}, x -> x IS NULL)"
        joined_df = shuffle_join(
            _rows_where(df, has_missing), means_df, key_cols, "left"
        )
        combined_df = union_all([joined_df, _rows_where(df, f"NOT {has_missing}")])
        return with_expressions(combined_df, exprs).selectExpr(*map(quote, df.columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fill(dataset, self.gaps(dataset))


def fit_neighbor_imputer(
    train: DataFrame,
    roles: Roles,
    k: int = 4,
    recall: float | None = None,
    integers: Sequence[str] = (),
) -> NeighborImputer:
    """Fit a k-NN imputer. Distances use raw feature values, so scale features first if their ranges differ widely."""
    return NeighborImputer(
        train,
        roles,
        k,
        compute_fill_values(train, roles.features, "mean"),
        recall,
        integers,
    )

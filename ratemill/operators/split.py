"""Holdout splits and cross-validation folds with exact sizes.

Each split looks up its boundary keys and then assigns rows in a projection, so the input
DataFrame is neither sorted nor shuffled. The result depends only on the seed, ids and labels.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ratemill.functions.draws import DEFAULT_SEED, random_sort_key
from ratemill.functions.sql import quote, total
from ratemill.operators.quantiles import RankedValues
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import class_sizes
from ratemill.roles import Roles

type HoldoutSize = int | float | Fraction
type Rounding = Callable[[Fraction], int]


def holdout_row_count(
    size: HoldoutSize, total_rows: int, rounding: Rounding = math.ceil
) -> int:
    """Return the number of rows to hold out, given ``size`` as a count or as a fraction of ``total_rows``."""
    count = (
        size if isinstance(size, int) else rounding(Fraction(str(size)) * total_rows)
    )
    if not 0 <= count <= total_rows:
        raise ValueError(f"can't hold out {size} of {total_rows} rows")
    return count


def allocate_class_quotas[K](sizes: Mapping[K, int], num_samples: int) -> dict[K, int]:
    """Allocate ``num_samples`` in proportion to class size by largest remainder, breaking ties by smallest label."""
    total_rows = sum(sizes.values())
    quotas = {label: num_samples * size // total_rows for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(num_samples * sizes[label] % total_rows), label)
    )
    for label in labels_by_remainder[: num_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_groups_by_rank(
    df: DataFrame,
    sort_key: Column,
    group_cols: Sequence[str],
    get_boundaries: Callable[[dict[tuple, int]], dict[tuple, list[int]]],
    output_col: str,
) -> DataFrame:
    """Assign each row a zero-based split index within its group, ordered by a unique ``sort_key``.

    ``get_boundaries`` maps the group sizes to the starting rank of every split after the first in each group.
    """
    strata = {
        f"_stratum{i}": col(quote(name)) for i, name in enumerate(group_cols)
    } or {"_stratum": lit(0)}
    keyed_df = df.withColumns({**strata, "_key": sort_key})
    ranked_values = RankedValues(
        keyed_df.selectExpr(*strata, "_key AS value"), list(strata)
    )
    sizes = ranked_values.sizes
    ranks = {
        group: [rank for rank in group_ranks if rank < sizes[group]]
        for group, group_ranks in get_boundaries(sizes).items()
    }
    boundary_keys = ranked_values.at(ranks)
    lookup_rows = [
        (*group, [boundary_keys[group][rank] for rank in group_ranks])
        for group, group_ranks in ranks.items()
    ]
    joined_df = with_group_lookup(
        keyed_df,
        list(strata),
        lookup_rows,
        {"_starts": f"array<{dict(keyed_df.dtypes)['_key']}>"},
    )
    split_expr = total(
        f"IF(get(_starts, {i}) <= _key, 1, 0)"
        for i in range(max([1, *map(len, ranks.values())]))
    )
    return joined_df.withColumn(output_col, expr(split_expr)).drop(
        *strata, "_key", "_starts"
    )


def split_random(
    df: DataFrame, roles: Roles, size: HoldoutSize = 0.25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag the first rows of a seeded random ordering as ``held_out``."""

    def get_boundaries(sizes: dict) -> dict:
        return {
            group: [holdout_row_count(size, num_rows)]
            for group, num_rows in sizes.items()
        }

    split_df = split_groups_by_rank(
        df, random_sort_key(seed, "shuffle", roles.id), [], get_boundaries, "held_out"
    )
    return split_df.withColumn("held_out", expr("held_out = 0"))


def split_ordered(df: DataFrame, order_col: str, size: HoldoutSize = 0.3) -> DataFrame:
    """Flag the last rows as ``held_out``, ordering by a unique numeric column."""

    def get_boundaries(sizes: dict) -> dict:
        return {
            group: [num_rows - holdout_row_count(size, num_rows)]
            for group, num_rows in sizes.items()
        }

    return split_groups_by_rank(
        df, col(quote(order_col)), [], get_boundaries, "held_out"
    ).withColumn("held_out", expr("held_out = 1"))


def split_stratified(
    df: DataFrame,
    roles: Roles,
    size: HoldoutSize = 0.2,
    seed: int = DEFAULT_SEED,
    rounding: Rounding = math.ceil,
) -> DataFrame:
    """Flag a stratified random sample as ``held_out``, preserving class proportions."""

    def get_boundaries(sizes: dict) -> dict:
        holdout_count = holdout_row_count(size, sum(sizes.values()), rounding)
        return {
            group: [quota]
            for group, quota in allocate_class_quotas(sizes, holdout_count).items()
        }

    split_df = split_groups_by_rank(
        df,
        random_sort_key(seed, "holdout", roles.id),
        [roles.label],
        get_boundaries,
        "held_out",
    )
    return split_df.withColumn("held_out", expr("held_out = 0"))


def _fold_boundaries(folds: int) -> Callable[[dict], dict]:
    return lambda sizes: {
        group: [-(-fold * n // folds) for fold in range(1, folds)]
        for group, n in sizes.items()
    }


def stratified_folds(
    df: DataFrame,
    roles: Roles,
    folds: int = 5,
    seed: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold_no`` as ``floor(folds * rank / class size)``, ranking by id, or randomly if a seed is given."""
    sort_key = (
        col(quote(roles.id))
        if seed is None
        else random_sort_key(seed, "folds", *by, roles.id)
    )
    return split_groups_by_rank(
        df, sort_key, [*by, roles.label], _fold_boundaries(folds), "fold_no"
    )


def repeated_folds(
    df: DataFrame,
    roles: Roles,
    folds: int = 5,
    repeats: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Copy each row once per ``repeat_no`` and assign a stratified ``fold_no``, randomized independently per repeat."""
    repeated_df = df.selectExpr(
        f"explode(sequence(0, {repeats - 1})) AS repeat_no", "*"
    )
    return stratified_folds(repeated_df, roles, folds, seed, by=["repeat_no"])


def balanced_class_weights(
    df: DataFrame, label_col: str, output_col: str = "row_weight"
) -> DataFrame:
    """Weight each row by ``n / (number of classes * class size)``, so all classes have equal total weight."""
    sizes = class_sizes(df, label_col)
    weights = [
        (label, sum(sizes.values()) / (len(sizes) * size))
        for label, size in sizes.items()
    ]
    return with_group_lookup(df, [label_col], weights, {output_col: "double"}).select(
        *map(quote, [*df.columns, output_col])
    )

"""Oversample minority classes with SMOTE, its mixed (SMOTE-NC) and nominal (SMOTE-N) forms, and ADASYN.

The ``*_points`` functions return only the synthetic rows of a point table, with their ``parent_id``. New ids
are assigned sequentially after the variant's maximum id, in label order. The other functions return the
full DataFrame with named feature columns and an ``is_synthetic`` flag on the generated rows.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from ratemill.cluster import materialize
from ratemill.functions.arrays import (
    get_column_ddl,
    create_local_df,
    expand_array_column,
)
from ratemill.functions.draws import DEFAULT_SEED, random_int_below, uniform
from ratemill.functions.sql import observed, quote, total, with_expressions
from ratemill.operators.encode import fit_one_hot
from ratemill.operators.neighbors import nearest
from ratemill.operators.neighbors.folds import FoldCopies
from ratemill.operators.neighbors.metrics import vdm_metric_name
from ratemill.operators.ordering import number_rows, repeat_rows
from ratemill.operators.points import (
    POINT_KEY,
    PerVariant,
    per_variant,
    to_points,
    variant_class_sizes,
    with_label_codes,
)
from ratemill.operators.relational import (
    with_group_lookup,
    semi_join,
    shuffle_join,
    skew_join,
    union_all,
    with_group_totals,
)
from ratemill.operators.statistics import (
    collect_aggregates,
    class_sizes,
    class_summary,
    explode_vector,
)
from ratemill.roles import Roles

CLASS_KEY = ("variant", "label")
DEFAULT_NEIGHBORS = 5
# Number of salt buckets used to spread rows that share a feature value.
VALUE_SALTS = 1_024


def target_size(target: int | Fraction, total_rows: int) -> int:
    """Resolve a target class size given as a count or as a fraction of ``total_rows``, rounding down."""
    return target if isinstance(target, int) else int(target * total_rows)


def _most_frequent(values: str) -> str:
    """Build a SQL expression for the mode of a short array, breaking ties by the smallest value."""
    negated_count = f"-size(filter({values}, other -> other = one))"
    return f"array_min(transform({values}, one -> named_struct('rarity', {negated_count}, 'value', one))).value"


def _sample_parents(
    points: DataFrame, targets: Mapping | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the classes to oversample, and one ``(variant, label, id, parent_id)`` per synthetic row."""
    class_stats = sorted(
        collect_aggregates(points, CLASS_KEY, "count(*)", "max(id)").items()
    )
    sampling_plan, first_row = [], 0
    for _, variant_classes in groupby(class_stats, key=lambda item: item[0][0]):
        keys, stats = zip(*variant_classes)
        (max_size, last_id), total_rows = map(max, zip(*stats)), sum(
            size for size, _ in stats
        )
        for (variant, label), (size, _) in zip(keys, stats):
            num_synthetic = (
                max_size
                if targets is None
                else target_size(targets.get(label, size), total_rows)
            ) - size
            if num_synthetic > 0 and size > 1:
                sampling_plan.append(
                    (variant, label, first_row, size, last_id + 1, num_synthetic)
                )
                first_row = first_row + size
                last_id = last_id + num_synthetic
    minority_df = with_group_lookup(
        points,
        CLASS_KEY,
        [(*entry[:2], True) for entry in sampling_plan],
        {"grows": "boolean"},
    )
    numbered_df = number_rows(minority_df.select(*CLASS_KEY, "id"), [*CLASS_KEY, "id"])
    plan_ddl = "first_row bigint, size bigint, first_id bigint, missing bigint"
    schema = ", ".join([*get_column_ddl(points, CLASS_KEY), plan_ddl])
    synthetic_df = repeat_rows(
        create_local_df(points.sparkSession, sampling_plan, schema), "missing", "new_no"
    )
    synthetic_df = synthetic_df.selectExpr("*", "first_id + new_no AS id")
    sampled_df = synthetic_df.withColumn(
        "row_no", col("first_row") + random_int_below(col("size"), seed, "parent", "id")
    )
    parents_df = numbered_df.selectExpr("row_no", "id AS parent_id")
    synthetic_df = skew_join(sampled_df, parents_df, ["row_no"]).select(
        *CLASS_KEY, "id", "parent_id"
    )
    return minority_df.drop("grows"), materialize(synthetic_df)


def _find_same_class_neighbors(
    minority_df: DataFrame,
    synthetic_df: DataFrame,
    k: PerVariant,
    recall: float | None,
    metric: str = "euclidean",
    folds: FoldCopies | None = None,
) -> DataFrame:
    """Return the ids of each ``parent_id``'s k nearest same-class neighbors, excluding itself, as ``mates``."""
    candidates_df = minority_df.select(*CLASS_KEY, "id", "vector")
    parent_ids_df = synthetic_df.selectExpr("variant", "parent_id AS id")
    if folds:
        knn_df = folds.nearest(parent_ids_df, k, by=["label"])
    else:
        parents_df = semi_join(candidates_df, parent_ids_df, POINT_KEY)
        knn_df = nearest(
            parents_df,
            candidates_df,
            per_variant(k),
            metric,
            by=["label"],
            exclude_self=True,
            recall=recall,
        )
    return knn_df.selectExpr("variant", "id AS parent_id", "neighbors.id AS mates")


def _look_up(
    df: DataFrame, points: DataFrame, key: str, output_col: str, source: str = "vector"
) -> DataFrame:
    return skew_join(
        df,
        points.selectExpr("variant", f"id AS {key}", f"{source} AS {output_col}"),
        ["variant", key],
    )


def _interpolate(
    synthetic_df: DataFrame, minority_df: DataFrame, neighbors_df: DataFrame, seed: int
) -> DataFrame:
    """Interpolate each synthetic row between its parent and a random same-class neighbor, at a random ``gap``."""
    sampled_df = _look_up(
        skew_join(synthetic_df, neighbors_df, ["variant", "parent_id"]),
        minority_df,
        "parent_id",
        "start",
    ).withColumns(
        {
            "neighbor_id": get(
                "mates",
                random_int_below(F.size("mates"), seed, "neighbor", "id").cast("int"),
            ),
            "gap": uniform(seed, "gap", "id"),
        }
    )
    interpolation_expr = "zip_with(start, finish, (here, there) -> here + gap * (there - here)) AS vector"
    return _look_up(sampled_df, minority_df, "neighbor_id", "finish").selectExpr(
        *synthetic_df.columns, "neighbor_id", "gap", interpolation_expr
    )


def _neighbor_modes(
    neighbors_df: DataFrame, minority_df: DataFrame, source: str
) -> DataFrame:
    """Compute the element-wise mode of the neighbors' ``source`` arrays for each ``parent_id``."""
    edges_df = neighbors_df.selectExpr("variant", "parent_id", "explode(mates) AS mate")
    grouped = _look_up(edges_df, minority_df, "mate", "entries", source).groupBy(
        "variant", "parent_id"
    )
    transpose_expr = (
        "transform(lists[0], (unused, at) -> transform(lists, entries -> entries[at]))"
    )
    return grouped.agg(expr("collect_list(entries) AS lists")).selectExpr(
        "variant",
        "parent_id",
        f"transform({transpose_expr}, seen -> {_most_frequent('seen')}) AS {source}",
    )


def smote_points(
    points: DataFrame,
    k: PerVariant = DEFAULT_NEIGHBORS,
    targets: Mapping | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
    folds: FoldCopies | None = None,
) -> DataFrame:
    """Generate :func:`smote` rows for each variant. Variants that are ``folds`` share one exact k-NN search."""
    minority_df, synthetic_df = _sample_parents(
        points.select(*CLASS_KEY, "id", "vector"), targets, seed
    )
    return _interpolate(
        synthetic_df,
        minority_df,
        _find_same_class_neighbors(minority_df, synthetic_df, k, recall, folds=folds),
        seed,
    )


def _allocate_samples_by_hardness(
    row_counts: Mapping[tuple[object, int], int],
) -> dict[tuple[object, int], int]:
    """Return the number of samples to generate per row, given the row count for each ``(label, hardness)``."""
    sizes, total_hardness = Counter(), Counter()
    for (label, hardness), count in row_counts.items():
        sizes[label] += count
        total_hardness[label] += count * hardness
    max_size = max(sizes.values())
    return {
        (label, hardness): round(
            Fraction((max_size - sizes[label]) * hardness, total_hardness[label])
        )
        for label, hardness in row_counts
        if total_hardness[label] and 1 < sizes[label] < max_size
    }


def adasyn_points(
    points: DataFrame,
    k: PerVariant = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
    folds: FoldCopies | None = None,
) -> DataFrame:
    """Generate :func:`adasyn` rows for each variant. Variants that are ``folds`` share exact k-NN searches."""
    points = points.select(*CLASS_KEY, "id", "vector")
    variant_sizes = variant_class_sizes(points).items()
    minority_flags = [
        (variant, label, sizes[label] < max(sizes.values()))
        for variant, sizes in variant_sizes
        for label in sizes
    ]
    flagged_df = with_group_lookup(
        points, CLASS_KEY, minority_flags, {"grows": "boolean"}
    )
    if folds:
        knn_df = folds.nearest(flagged_df.filter("grows"), k, carry=["label"])
    else:
        options = {
            "only": "grows",
            "carry": ["label"],
            "exclude_self": True,
            "recall": recall,
        }
        knn_df = nearest(flagged_df, flagged_df, per_variant(k), **options)
    hardness_expr = "size(filter(neighbors.label, other -> other != label)) AS hardness"
    majority_df = flagged_df.filter("NOT grows").selectExpr(
        *CLASS_KEY, "id", "0 AS hardness"
    )
    hardness_df = materialize(
        knn_df.selectExpr(*CLASS_KEY, "id", hardness_expr).union(majority_df)
    )
    hardness_stats = sorted(
        collect_aggregates(
            hardness_df, [*CLASS_KEY, "hardness"], "count(*)", "max(id)"
        ).items()
    )

    # Synthetic rows are numbered across all variants; a per-variant offset converts each row number to an id.
    quotas, num_allocated = [], 0
    for variant, entries in groupby(hardness_stats, key=lambda item: item[0][0]):
        variant_stats = {key[1:]: stats for key, stats in entries}
        id_offset = (
            max(last_id for _, last_id in variant_stats.values()) + 1 - num_allocated
        )
        for key, samples_per_row in _allocate_samples_by_hardness(
            {key: count for key, (count, _) in variant_stats.items()}
        ).items():
            quotas.append((variant, *key, samples_per_row, id_offset))
            num_allocated += samples_per_row * variant_stats[key][0]

    parents_df = with_group_lookup(
        hardness_df,
        [*CLASS_KEY, "hardness"],
        quotas,
        {"children": "bigint", "id_shift": "bigint"},
    )
    numbered_df = number_rows(
        repeat_rows(parents_df, "children", "child_no"), [*CLASS_KEY, "id", "child_no"]
    )
    synthetic_df = numbered_df.selectExpr(
        *CLASS_KEY, "row_no + id_shift AS id", "id AS parent_id"
    )
    minority_df = with_group_lookup(
        points,
        CLASS_KEY,
        sorted({(*quota[:2], True) for quota in quotas}),
        {"grows": "boolean"},
    )
    return _interpolate(
        synthetic_df,
        minority_df,
        _find_same_class_neighbors(minority_df, synthetic_df, k, recall, folds=folds),
        seed,
    )


def smote_nominal_points(
    points: DataFrame,
    k: PerVariant = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Generate :func:`smote_nominal` rows for each variant."""
    minority_df, synthetic_df = _sample_parents(
        points.select(*CLASS_KEY, "id", "vector"), None, seed
    )
    labels = list(class_sizes(points, "label"))
    count_aggs = {
        f"n{code}": ("sum", f"int(label = {code})")
        for code in range(max(len(labels), 1))
    }
    values_df = explode_vector(with_label_codes(points, labels), *CLASS_KEY, "id")
    counts_df = with_group_totals(
        values_df,
        ["variant", "feature", "value"],
        f"pmod(xxhash64(id), {VALUE_SALTS})",
        count_aggs,
    )
    class_probs_expr = f"array({', '.join(f'{name} / {total(count_aggs)}' for name in count_aggs)}) AS profile"
    # Repartition first: a row's values are spread across tasks, so map-side aggregation would be wasted work.
    class_probs_df = (
        counts_df.repartition(*POINT_KEY)
        .groupBy(*POINT_KEY)
        .agg(
            expr(
                f"flatten(sort_array(collect_list(struct(feature, {class_probs_expr}))).profile) AS vector"
            )
        )
    )
    embedded_df = shuffle_join(minority_df.drop("vector"), class_probs_df, POINT_KEY)
    neighbors_df = _find_same_class_neighbors(
        materialize(embedded_df), synthetic_df, k, recall, vdm_metric_name(len(labels))
    )
    return skew_join(
        synthetic_df,
        _neighbor_modes(neighbors_df, minority_df, "vector"),
        ["variant", "parent_id"],
    )


def _with_synthetic_rows(
    df: DataFrame, synthetic_df: DataFrame, roles: Roles
) -> DataFrame:
    expanded_df = expand_array_column(
        synthetic_df.drop("variant"), roles.features
    ).withColumnsRenamed({"id": roles.id, "label": roles.label})
    return append_synthetic(
        with_expressions(df, {name: observed(name) for name in roles.features}),
        expanded_df,
        roles.id,
    )


def smote(
    df: DataFrame,
    roles: Roles,
    k: int = DEFAULT_NEIGHBORS,
    targets: Mapping | None = None,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Oversample by interpolating between random rows and one of their k nearest same-class neighbors.

    Classes with at least two rows are oversampled to the majority class size, or to the sizes in ``targets`` if given.
    """
    return _with_synthetic_rows(
        df, smote_points(to_points(df, roles), k, targets, seed, recall), roles
    )


def adasyn(
    df: DataFrame,
    roles: Roles,
    k: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Oversample like :func:`smote`, weighting each row by its number of neighbors from other classes."""
    return _with_synthetic_rows(
        df, adasyn_points(to_points(df, roles), k, seed, recall), roles
    )


def smote_nominal(
    df: DataFrame,
    roles: Roles,
    k: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Oversample with SMOTE-N: a synthetic row takes the per-feature mode of a random row's same-class neighbors.

    All features are treated as categorical. The value difference metric (VDM) compares values by class distribution.
    """
    return _with_synthetic_rows(
        df, smote_nominal_points(to_points(df, roles), k, seed, recall), roles
    )


def smote_mixed(
    df: DataFrame,
    roles: Roles,
    categorical: Sequence[str],
    k: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> DataFrame:
    """Oversample with SMOTE-NC: like :func:`smote`, but integer-coded ``categorical`` features take the neighbors' mode.

    Each category mismatch counts as a difference equal to the class's median standard deviation of the numeric features.
    """
    numeric_roles = roles.with_features(
        name for name in roles.features if name not in categorical
    )
    encoded_df = df.selectExpr(
        "*", f"array({', '.join(map(observed, categorical))}) AS categories"
    )
    indicators = map(fit_one_hot(df, categorical).indicators, categorical)
    encoded_df = encoded_df.selectExpr("*", f"concat({', '.join(indicators)}) AS flags")
    minority_df, synthetic_df = _sample_parents(
        to_points(encoded_df, numeric_roles, "categories", "flags"), None, seed
    )

    # A category mismatch flips two one-hot indicators, so each contributes half of the squared penalty.
    summary = class_summary(df, numeric_roles)
    indicator_weights = zip(
        summary.labels, np.median(np.sqrt(summary.variance), axis=1) / np.sqrt(2)
    )
    embedded_df = with_group_lookup(
        minority_df, ["label"], list(indicator_weights), {"height": "double"}
    )
    embedded_df = with_expressions(
        embedded_df,
        {"vector": "concat(vector, transform(flags, flag -> flag * height))"},
    )
    neighbors_df = materialize(
        _find_same_class_neighbors(embedded_df, synthetic_df, k, recall)
    )

    modes_df = _neighbor_modes(neighbors_df, minority_df, "categories")
    synthetic_df = skew_join(
        _interpolate(synthetic_df, minority_df, neighbors_df, seed),
        modes_df,
        ["variant", "parent_id"],
    )
    synthetic_df = with_expressions(
        synthetic_df, {"vector": "concat(vector, categories)"}
    ).drop("categories")
    return _with_synthetic_rows(
        df, synthetic_df, roles.with_features([*numeric_roles.features, *categorical])
    )


def append_synthetic(
    df: DataFrame,
    synthetic_df: DataFrame,
    id_col: str,
    order_by: Sequence[str] = (),
    start: int | None = None,
) -> DataFrame:
    """Append generated rows, flagged by ``is_synthetic``.

    With ``order_by``, they get consecutive ids from ``start`` or after the maximum existing id. Otherwise they
    keep their ids, which the oversamplers rely on because their random draws are keyed by id.
    """
    if order_by:
        start = (
            df.selectExpr(f"coalesce(max({quote(id_col)}) + 1, 0)").first()[0]
            if start is None
            else start
        )
        synthetic_df = with_expressions(
            number_rows(synthetic_df, order_by), {id_col: f"row_no + {start}"}
        ).drop("row_no")
    return union_all(
        [
            with_expressions(df, {"is_synthetic": "false"}),
            with_expressions(synthetic_df, {"is_synthetic": "true"}),
        ]
    )

"""Point tables: the input format for distance-based operators and model trainers.

A point table has the columns ``variant``, ``id``, ``label`` and ``vector``. Each variant is an independent
dataset with its own vector dimension, such as a cross-validation fold or one preprocessed version of the data.
Storing variants in one DataFrame lets a single Spark job process many folds or trials.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ratemill.functions.arrays import vector
from ratemill.functions.sql import array_literal, quote, with_expressions
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import collect_aggregates
from ratemill.roles import Roles

type PerVariant = int | Mapping[int, int]

POINT_KEY = ("variant", "id")
POINT_ROLES = Roles(features=(), label="label", id="id")


def to_points(df: DataFrame, roles: Roles, *extra_cols: str) -> DataFrame:
    """Convert a DataFrame with named feature columns to a point table as variant 0, including the label if present."""
    label_exprs = (
        [f"{quote(roles.label)} AS label"] if roles.label in df.columns else []
    )
    id_expr = f"CAST({quote(roles.id)} AS BIGINT) AS id"
    return df.selectExpr(
        "0 AS variant",
        id_expr,
        *label_exprs,
        f"{vector(roles.features)} AS vector",
        *map(quote, extra_cols),
    )


def per_variant(setting: PerVariant) -> Column:
    """Convert a shared or per-variant integer setting to a column expression."""
    if isinstance(setting, int):
        return lit(setting)
    dense_values = [
        setting.get(variant, 0) for variant in range(max(setting, default=0) + 1)
    ]
    return expr(f"get({array_literal(dense_values, 'INT')}, variant)")


def filter_variants(points: DataFrame, variants: Iterable[int]) -> DataFrame:
    """Return the rows of the given variants."""
    return points.filter(
        f"variant IN ({', '.join(map(str, sorted(variants))) or 'NULL'})"
    )


def replicate_variants(
    points: DataFrame, variants: Mapping[int, int], output_col: str
) -> DataFrame:
    """Copy a variant's rows once for each replica id that ``variants`` maps to it, storing the id in ``output_col``."""
    replicas_by_variant: dict[int, list[int]] = {}
    for replica_id, variant in variants.items():
        replicas_by_variant.setdefault(variant, []).append(replica_id)
    joined_df = with_group_lookup(
        points,
        ["variant"],
        list(replicas_by_variant.items()),
        {"_users": "array<bigint>"},
    )
    return joined_df.selectExpr(
        f"explode(_users) AS {quote(output_col)}", "* EXCEPT (_users)"
    )


def variant_class_sizes(points: DataFrame) -> dict[int, dict]:
    """Return the row count per class for each variant, in ascending label order."""
    sizes: dict[int, dict] = {}
    for (variant, label), (size,) in sorted(
        collect_aggregates(points, ["variant", "label"], "count(*)").items()
    ):
        sizes.setdefault(variant, {})[label] = size
    return sizes


def with_label_codes(points: DataFrame, labels: Sequence) -> DataFrame:
    """Encode each label as its zero-based index in ``labels``."""
    labels_expr = array_literal(labels, dict(points.dtypes)["label"])
    return with_expressions(
        points, {"label": f"int(array_position({labels_expr}, label)) - 1"}
    )

"""Feature selection and dimensionality reduction jobs."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.arrays import create_local_df
from ratemill.functions.sql import array_literal
from ratemill.models.elimination import eliminate_features
from ratemill.operators.moments import column_moments
from ratemill.operators.pca import fit_pca
from ratemill.operators.selection import (
    Selection,
    anova_f,
    earlier_correlations,
    in_top_k,
    in_top_percent,
)
from ratemill.plans.records import (
    FEATURES,
    ROLES,
    read_prepared_tables,
    read_table,
    union_train_test,
    write_tables,
)
from ratemill.sources.sinks import Outputs

__all__ = [
    "anova_selection",
    "drop_collinear",
    "feature_elimination_curve",
    "pca_explained_variance",
    "pca_by_variance",
]


def anova_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's ANOVA F-score against the rating, and flag the top 13 and the top 25%."""
    scores = anova_f(read_table(spark, data_dir, "train_prepared"), ROLES)
    rows = zip(FEATURES, scores, in_top_k(scores, 13), in_top_percent(scores, 25))
    return create_local_df(
        spark,
        rows,
        "feature string, f_score double, in_top_k boolean, in_percentile boolean",
    )


def drop_collinear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Write both tables without features highly correlated with an earlier one, and report which were dropped."""
    train_df, test_df = read_prepared_tables(spark, data_dir)
    max_abs_r = earlier_correlations(column_moments(train_df, FEATURES))
    drop_mask = max_abs_r >= threshold
    selected_features = Selection.keeping(FEATURES, ~drop_mask).features_after(FEATURES)
    write_tables(
        Outputs(spark, "drop_collinear", output_dir),
        union_train_test(train_df, test_df),
        selected_features,
        as_csv=False,
    )
    return create_local_df(
        spark,
        zip(FEATURES, max_abs_r, drop_mask),
        "feature string, max_abs_r double, dropped boolean",
    )


def feature_elimination_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate recursive feature elimination at every feature count, and report the best feature subset."""
    result = eliminate_features(read_table(spark, data_dir, "train_prepared"), ROLES)
    selected = [FEATURES[i] for i in result.chosen]
    rows = [
        (*point, True, selected) if point[0] == len(selected) else (*point, False, None)
        for point in result.curve
    ]
    schema = "feature_count int, mean_accuracy double, std_accuracy double, is_best boolean, selected array<string>"
    return create_local_df(spark, rows, schema)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each principal component's explained variance ratio on the training set, to decide how many to keep."""
    variance_ratios = fit_pca(
        read_table(spark, data_dir, "train_prepared"), FEATURES, len(FEATURES)
    ).variance_shares
    rows = zip(
        range(1, len(variance_ratios) + 1), variance_ratios, variance_ratios.cumsum()
    )
    return create_local_df(
        spark, rows, "component_no int, variance_share double, cumulative_share double"
    )


def pca_by_variance(
    spark: SparkSession, data_dir: str, share: float = 0.8
) -> DataFrame:
    """Project both tables onto the fewest principal components that explain ``share`` of the training variance."""
    train_df, test_df = read_prepared_tables(spark, data_dir)
    pca = fit_pca(train_df, FEATURES, share)
    scores_expr = f"posexplode(CAST(array({', '.join(pca.names)}) AS ARRAY<DOUBLE>)) AS (place, score)"
    long_df = pca.transform(union_train_test(train_df, test_df, FEATURES)).selectExpr(
        "dataset", "id", scores_expr
    )
    variance_expr = f"{array_literal(pca.variance_shares)}[place] AS variance_share"
    return long_df.selectExpr(
        "dataset", "id", "place + 1 AS component_no", "score", variance_expr
    )

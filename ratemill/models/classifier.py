"""Fitted classifiers and batch prediction with multiple models in a single scan."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratemill.cluster import ship_package
from ratemill.functions.arrays import get_column_ddl, to_matrix
from ratemill.functions.sql import array_literal, with_expressions
from ratemill.operators.blocks import split_by_variant
from ratemill.operators.fitted import FittedTransformer


class DecisionRule(Protocol):
    """A fitted model's parameters. Classes are indexed in ascending label order."""

    def choose(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the predicted class index for each row of a feature matrix."""

    def annotate(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add the predicted ``class_no`` and its underlying scores to a DataFrame with the given feature columns."""


def decode_label(labels: Sequence, index_col: str = "class_no") -> str:
    """Return a SQL expression that maps a class index to its label."""
    sql_type = {str: "string", bool: "boolean", int: "bigint", float: "double"}[
        type(labels[0]) if labels else str
    ]
    return f"{array_literal(labels, sql_type)}[{index_col}]"


def with_argmax_class(df: DataFrame, scores_col: str) -> DataFrame:
    """Add ``class_no``, the argmax of an array column. Ties go to the lowest index."""
    return df.selectExpr(
        "*",
        f"int(array_position({scores_col}, array_max({scores_col}))) - 1 AS class_no",
    )


def with_probabilities(df: DataFrame, log_scores: Sequence[str]) -> DataFrame:
    """Add ``probabilities``, the softmax of the scores, and the most probable ``class_no``."""
    classified = with_argmax_class(
        df.selectExpr("*", f"array({', '.join(log_scores)}) AS _logs"), "_logs"
    )
    exp_scores = classified.selectExpr(
        "* EXCEPT (_logs)",
        "transform(_logs, one -> exp(one - _logs[class_no])) AS _odds",
    )
    normalize_expr = "aggregate(_odds, 0D, (so_far, one) -> so_far + one, whole -> transform(_odds, one -> one / whole))"
    return exp_scores.selectExpr(
        "* EXCEPT (_odds)", f"{normalize_expr} AS probabilities"
    )


@dataclass(eq=False)
class Classifier(FittedTransformer):
    """Transformer that adds ``predicted`` along with the decision rule's ``probabilities``, ``margins`` or votes."""

    features: Sequence[str]
    labels: list
    rule: DecisionRule

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.rule.annotate(dataset, self.features)
        return with_expressions(scored, {"predicted": decode_label(self.labels)}).drop(
            "class_no"
        )

    def class_probabilities(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per input row and ``class_label``, with its ``probability`` and an ``is_predicted`` flag."""
        scored = self.rule.annotate(df, self.features)
        exploded = scored.selectExpr(
            *key_cols,
            "class_no",
            "posexplode_outer(probabilities) AS (place, probability)",
        )
        label_expr = f"{decode_label(self.labels, 'place')} AS class_label"
        return exploded.selectExpr(
            *key_cols, label_expr, "probability", "place = class_no AS is_predicted"
        )


def predict_points(
    points: DataFrame,
    models: Mapping[int, tuple[int, DecisionRule]],
    labels: Sequence,
    model_id_col: str,
) -> DataFrame:
    """Apply each ``(variant, rule)`` model, keyed by model id, to the points of its variant.

    The result has the model id in ``model_id_col``, the points' passthrough columns and ``predicted``.
    """
    ship_package(points.sparkSession)
    passthrough_cols = [
        column for column in points.columns if column not in ("variant", "vector")
    ]
    models_by_variant: dict[int, list] = {}
    for model_id, (variant, rule) in models.items():
        models_by_variant.setdefault(variant, []).append((model_id, rule))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variant, batch in split_by_variant(batches):
            feature_matrix = to_matrix(batch["vector"])
            for model_id, rule in models_by_variant.get(variant, ()):
                output = batch.select(passthrough_cols).add_column(
                    0, model_id_col, pa.array(np.full(len(batch), model_id))
                )
                yield output.append_column(
                    "class_no", pa.array(rule.choose(feature_matrix), pa.int32())
                )

    schema = ", ".join(
        [
            f"{model_id_col} bigint",
            *get_column_ddl(points, passthrough_cols),
            "class_no int",
        ]
    )
    return points.mapInArrow(predict, schema).selectExpr(
        "* EXCEPT (class_no)", f"{decode_label(labels)} AS predicted"
    )

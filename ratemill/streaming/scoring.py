"""Score streaming records with a model that is fitted once and persisted across restarts."""

import json
from collections.abc import Callable
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratemill.models.classifier import Classifier
from ratemill.models.naive_bayes import GaussianRule
from ratemill.operators.fitted import ColumnExprTransformer
from ratemill.sources import files
from ratemill.streaming.tables import start
from ratemill.tuning.recipe import FittedRecipe


def load_or_fit_recipe(
    spark: SparkSession, path: str, fit_fn: Callable[[], FittedRecipe]
) -> FittedRecipe:
    """Load a recipe of column transformers and a Gaussian model from JSON, fitting and saving it first if missing."""
    if not files.exists(spark, path):
        *transformers, model = fit_fn().stages
        payload = {
            "rewrites": [transformer.expressions for transformer in transformers],
            "features": model.features,
            "labels": model.labels,
            "rule": {
                name: values.tolist() for name, values in asdict(model.rule).items()
            },
        }
        files.write_text_atomically(spark, path, json.dumps(payload))
    payload = json.loads(files.read_text(spark, path))
    rule = GaussianRule(
        **{name: np.array(values) for name, values in payload["rule"].items()}
    )
    model = Classifier(payload["features"], payload["labels"], rule)
    return FittedRecipe(
        [*map(ColumnExprTransformer, payload["rewrites"]), model], payload["features"]
    )


def score_stream(
    records_df: DataFrame,
    model: FittedRecipe,
    id_col: str,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each record's ``predicted`` label and its ``probability`` to a Parquet table, exactly once."""
    scored_df = model.transform(records_df).selectExpr(
        id_col, "predicted", "array_max(probabilities) AS probability"
    )
    return start(
        scored_df.writeStream.format("parquet").option("path", output_path),
        checkpoint_path,
        trigger_interval,
    )

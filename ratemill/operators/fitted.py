"""Base classes for transformers that are fitted on one DataFrame and applied to others."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from ratemill.functions.sql import with_expressions


class FittedTransformer(Transformer):
    """A ``pyspark.ml`` transformer that stores its fitted state in dataclass fields."""

    # Whether the transform runs a join or search, making its output worth checkpointing if read more than once.
    shuffles = False

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def features_after(self, features: Sequence[str]) -> Sequence[str]:
        """Return the output feature columns for the given input feature columns."""
        return features


@dataclass(eq=False)
class ColumnExprTransformer(FittedTransformer):
    """Replaces columns with SQL expressions that embed the fitted statistics as literals."""

    expressions: dict[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_expressions(dataset, self.expressions)

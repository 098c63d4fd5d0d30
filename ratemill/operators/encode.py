"""Ordinal, indicator and one-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratemill.functions.sql import quote, string, with_expressions
from ratemill.operators.fitted import FittedTransformer
from ratemill.operators.relational import collect_summary

# Each category adds a value to every row, so higher-cardinality columns are unsuitable as nominal features.
MAX_CATEGORIES = 100_000


def ordinal_encode(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each value with its zero-based index in the column's levels. Unknown or null values raise an error."""

    def build_case_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN {string(level)} THEN {i}" for i, level in enumerate(levels[name])
        )
        error_message = f"concat({string(f'unknown level of {name}: ')}, coalesce({quote(name)}, 'NULL'))"
        return f"CASE {quote(name)} {cases} ELSE raise_error({error_message}) END"

    return with_expressions(df, {name: build_case_expr(name) for name in levels})


def indicator_encode(df: DataFrame, col: str, value: str) -> DataFrame:
    """Encode a column as 1 where it equals ``value`` and 0 otherwise, including for nulls."""
    return with_expressions(df, {col: f"CAST({quote(col)} <=> {string(value)} AS INT)"})


@dataclass(eq=False)
class OneHot(FittedTransformer):
    """One-hot encoder that replaces each column with a 0/1 ``<column>_<category>`` column per training category."""

    categories: dict[str, list[str]]

    def indicators(self, col: str) -> str:
        """Return a column's one-hot vector as a SQL array expression. Unseen or null values encode as all zeros."""
        literals = ", ".join(map(string, self.categories[col]))
        return f"transform(array({literals}), category -> CAST(CAST({quote(col)} AS STRING) <=> category AS INT))"

    def features_after(self, features: Sequence[str]) -> list[str]:
        output_cols = {
            col: [f"{col}_{value}" for value in values]
            for col, values in self.categories.items()
        }
        return [name for col in features for name in output_cols.get(col, [col])]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicator_exprs = {
            f"{col}_{value}": f"CAST(CAST({quote(col)} AS STRING) <=> {string(value)} AS INT)"
            for col, values in self.categories.items()
            for value in values
        }
        return with_expressions(dataset, indicator_exprs).drop(*self.categories)


def fit_one_hot(train: DataFrame, cols: Sequence[str]) -> OneHot:
    """Fit a one-hot encoder on string or integer columns, keeping every non-null category in ascending order."""
    cast_exprs = ", ".join(f"CAST({quote(name)} AS STRING)" for name in cols)
    categories_df = (
        train.selectExpr(f"posexplode(array({cast_exprs})) AS (feature, category)")
        .dropna()
        .distinct()
    )
    rows = collect_summary(categories_df, MAX_CATEGORIES)
    dtypes = dict(train.dtypes)
    return OneHot(
        {
            name: sorted(
                (value for feature, value in rows if feature == i),
                key=int if "int" in dtypes[name] else str,
            )
            for i, name in enumerate(cols)
        }
    )

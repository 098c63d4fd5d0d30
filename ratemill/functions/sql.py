"""Builders for SQL expression strings.

Operators that work on dozens of columns pass Spark one string per column. That takes a single JVM
call, whereas building the same expression from ``Column`` objects takes several per arithmetic operation.
"""

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Build a string literal. Dollar signs are also escaped to prevent Spark's ``${name}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044")
        + "'"
    )


def double(value: float | None) -> str:
    """Build an exact double literal. ``None`` and NaN become NULL."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{value}' AS DOUBLE)" if math.isinf(value) else f"({float(value)!r}D)"


def constant(value: object, data_type: str) -> str:
    """Build a constant of the given type from nested lists and dictionaries. Catalyst folds it into a literal."""
    return f"from_json({string(json.dumps(value, default=lambda array: array.tolist()))}, {string(data_type)})"


def array_literal(values: Iterable, element_type: str = "double") -> str:
    """Build a constant array."""
    return constant(list(values), f"array<{element_type}>")


def observed(name: str) -> str:
    """Cast a numeric column to double, converting NaN to NULL."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def total(terms: Iterable[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def dot_product(cols: Iterable[str], weights: Iterable[float]) -> str:
    """Compute the weighted sum of the given columns. Columns with zero weight are not read."""
    return total(
        f"{quote(name)} * {double(weight)}"
        for name, weight in zip(cols, weights)
        if weight
    )


def array_mean(array: str) -> str:
    """Compute the mean of an array of doubles, or NULL if it is empty."""
    return f"try_divide(aggregate({array}, 0D, (so_far, item) -> so_far + item), size({array}))"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in one projection."""
    columns = {name: quote(name) for name in df.columns}
    columns.update(
        {name: f"{expr} AS {quote(name)}" for name, expr in expressions.items()}
    )
    return df.selectExpr(*columns.values())

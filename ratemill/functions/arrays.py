"""Conversions between Spark arrays, Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.cluster import ship_package
from ratemill.functions.sql import observed, quote, with_expressions


def vector(cols: Iterable[str]) -> str:
    """Build a SQL expression that assembles the given columns into an array of doubles."""
    return f"array({', '.join(observed(name) for name in cols)})"


def expand_array_column(
    df: DataFrame, cols: Sequence[str], array_col: str = "vector"
) -> DataFrame:
    """Replace an array column with one named column per element."""
    return with_expressions(
        df, {name: f"{quote(array_col)}[{i}]" for i, name in enumerate(cols)}
    ).drop(array_col)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, mapping null to NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists, mapping NaN to null."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in ``keys`` with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def apply_matrix_udf(
    df: DataFrame,
    cols: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str,
) -> Column:
    """Return a column that applies ``func`` to batches of ``cols`` as matrices. NaN represents NULL."""
    ship_package(df.sparkSession)

    @arrow_udf(return_type)
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors))
        return (
            matrix_to_list_array(result)
            if result.ndim == 2
            else pa.array(result, from_pandas=True)
        )

    return apply_to_batch(expr(vector(cols)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for fitted statistics or settings. Reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(list(values), field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


def get_column_ddl(df: DataFrame, cols: Iterable[str]) -> list[str]:
    """Return a ``name type`` DDL string for each of the given columns, for use in a schema."""
    dtypes = dict(df.dtypes)
    return [f"{quote(name)} {dtypes[name]}" for name in cols]

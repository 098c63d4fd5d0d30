"""Helpers for running NumPy kernels on Arrow batches of documents."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ratemill.cluster import release_freed_memory, ship_package
from ratemill.session import QUERY_SETTINGS, apply_query_settings

# Document lengths vary by orders of magnitude, so limit batches by bytes as well as by row count.
# The JVM keeps several off-heap copies of a batch, and a kernel needs about 20 times the batch size in memory.
CORPUS_SETTINGS = QUERY_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and limit the Arrow batch size."""
    apply_query_settings(spark, CORPUS_SETTINGS)
    ship_package(spark)


def apply_arrow_udf(
    df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
) -> Column:
    """Return a column that applies ``func`` to batches of the input columns as Arrow arrays."""
    prepare_workers(df.sparkSession)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        release_freed_memory()
        return result

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from re-evaluating it per reference.
    return arrow_udf(apply_to_batch, return_type).asNondeterministic()(*inputs)


def to_list_array(
    rows: Sequence[np.ndarray], dtype: np.typing.DTypeLike
) -> pa.ListArray:
    """Convert variable-length NumPy arrays to Arrow lists. A structured dtype produces lists of structs."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype)
    if names := values.dtype.names:
        values = pa.StructArray.from_arrays(
            [pa.array(values[name]) for name in names], names
        )
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any of the arrays differs from its previous element."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)

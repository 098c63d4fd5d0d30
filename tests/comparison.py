"""Compare a job's result with that of an equivalent DuckDB SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from ratemill.plans.records import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table().to_pandas()


def _normalise_column(column: pd.Series) -> pd.Series:
    if isinstance(column.dtype, pd.DatetimeTZDtype):
        return column.dt.tz_convert("UTC").map(str)
    if column.dtype.kind in "fi":
        return column
    return column.map(
        lambda value: repr(value.tolist() if isinstance(value, np.ndarray) else value)
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    exact_cols = [name for name in actual if actual[name].dtype.kind != "f"]
    actual, expected = (
        df.apply(_normalise_column).sort_values(exact_cols, ignore_index=True)
        for df in (actual, expected)
    )
    for name in actual:
        if name in exact_cols:
            np.testing.assert_array_equal(actual[name], expected[name], err_msg=name)
        else:
            np.testing.assert_allclose(
                actual[name],
                expected[name].astype(float),
                rtol=1e-7,
                atol=1e-9,
                err_msg=name,
            )

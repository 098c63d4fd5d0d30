"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.arrays import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "É é ß İ 😀 漢字",
    "nul\0inside",
    "a\x0bb\x0cc\rd\x1ce\x85f\xa0g",
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
EDGE_CASE_COLUMN_NAMES = (
    "key value id row _row _hashed _words _digest _spans _gone _lines a.b".split()
)


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = tuple("bcdfghklmnprst")
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int, *syllables: Sequence[str]) -> str:
    return " ".join(words(rng, count, *syllables))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra edge-case columns, each holding its own name as its value."""
    extra_cols = (f"'{name}' AS `{name}`" for name in EDGE_CASE_COLUMN_NAMES)
    return (
        create_local_df(spark, rows, schema).selectExpr("*", *extra_cols).repartition(3)
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: Iterable[dict]) -> None:
    assert all(row[name] == name for row in rows for name in EDGE_CASE_COLUMN_NAMES)


def read_parquet_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pandas()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

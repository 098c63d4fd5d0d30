"""Sort, number and select rows without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from ratemill.cluster import materialize
from ratemill.functions.draws import DEFAULT_SEED, random_sort_key
from ratemill.functions.sql import array_literal, quote
from ratemill.operators.statistics import collect_aggregates

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33
# Maximum rows generated per chunk. Larger repeat counts are split into chunks and repartitioned before exploding.
REPEAT_CHUNK = 65_536


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 0 in ``row_no``."""
    top_df = df.orderBy(*order).limit(n)
    keyed_row = struct(struct(*order), struct("*").alias("row"))
    collected_df = top_df.agg(sort_array(collect_list(keyed_row)).alias("rows"))
    return collected_df.selectExpr("posexplode(rows.row) AS (row_no, row)").select(
        "row_no", "row.*"
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Assign consecutive row numbers from 0 in the given ``order``, which must end in a unique key.

    Rows are range-partitioned by the full sort key, which splits up a skewed leading value, and
    checkpointed, which pins the sampled range boundaries. Each partition then adds its own offset. To number
    rows within groups, sort by the group key first and subtract the sizes of the preceding groups.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_expr = f"CAST(shiftright({quote(name)}, {POSITION_BITS}) AS INT)"
    partition_sizes = collect_aggregates(
        sorted_df.selectExpr(f"{partition_expr} AS part"), ["part"], "count(*)"
    )
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=(0,))[0]):
        offsets.append(offsets[-1] + partition_sizes.get((partition_id,), (0,))[0])
    position_expr = f"({quote(name)} & {(1 << POSITION_BITS) - 1}L)"
    return sorted_df.withColumn(
        name,
        expr(f"{array_literal(offsets, 'BIGINT')}[{partition_expr}] + {position_expr}"),
    )


def shuffle_rows(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED, name: str = "shuffle_pos"
) -> DataFrame:
    """Number the rows from 0 in a seeded random order."""
    return number_rows(df, [random_sort_key(seed, "shuffle", key), key], name)


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    ranked_df = df.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(f"{quote(name)} <= {n}")


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], score_col: str, first_by: str | None = None
) -> DataFrame:
    """Return each group's highest-scoring rows, keeping all ties or only the first in ``first_by`` order."""
    scored_df = df.dropna(subset=[score_col])
    if first_by is not None:
        return top_rows(scored_df, by, [desc(score_col), first_by], 1, "_rank").drop(
            "_rank"
        )
    max_scores = scored_df.groupBy(*by).agg(F.max(score_col).alias(score_col))
    return scored_df.join(max_scores, [*by, score_col], "left_semi").select(*df.columns)


def repeat_rows(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0 in ``name``."""
    chunks = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {REPEAT_CHUNK})) AS _start"
    )
    copy_index_expr = f"explode(sequence(_start, least(_start + {REPEAT_CHUNK}, {count_col}) - 1)) AS {quote(name)}"
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(num_partitions)
        .selectExpr("*", copy_index_expr)
        .drop("_start")
    )

"""Projections, filters, joins and unions used between preprocessing steps."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit

from ratemill.functions.arrays import get_column_ddl, create_local_df
from ratemill.functions.sql import constant, observed, quote, with_expressions

# Statistics are grouped by feature, class or trial. A summary above this limit has a key whose
# cardinality grows with the data, so it is rejected instead of being collected to the driver.
MAX_SUMMARY_ROWS = 1_000_000
# Limits for inlining and broadcasting lookup tables, whose size is estimated from their repr length.
MAX_INLINED_ROWS = 48
MAX_INLINED_CHARACTERS = 4_000
MAX_BROADCAST_CHARACTERS = 100_000_000
# A salted join splits its hottest keys into buckets of about this many rows, estimated from a 1-in-64 sample.
ROWS_PER_PART = 65_536
MAX_HOT_KEYS = 10_000
HOT_KEY_THINNING = 64


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, reorder, drop and rename columns by name."""
    names = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.selectExpr(
        *(f"{quote(name)} AS {quote((rename or {}).get(name, name))}" for name in names)
    )


def select_positions(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Select the columns at positions ``[start, stop)``."""
    return select_columns(df, df.columns[start:stop])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in all floating-point columns."""
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return with_expressions(
        df,
        {
            name: f"nanvl({quote(name)}, CAST(NULL AS {dtype}))"
            for name, dtype in float_types.items()
        },
    )


def completeness_condition(df: DataFrame, cols: Iterable[str]) -> str:
    """Build a SQL predicate matching rows with no NULL or NaN in the given columns.

    The predicate has one term per column. The single predicate of ``dropna`` makes Catalyst's constraint
    propagation take exponential time when many of its columns are computed.
    """
    types = dict(df.dtypes)
    value_exprs = (
        observed(name) if types[name] in ("float", "double") else quote(name)
        for name in cols
    )
    return f"({' AND '.join(f'{expr} IS NOT NULL' for expr in value_exprs) or 'true'})"


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any of the given columns."""
    return df.filter(completeness_condition(df, cols))


def filter_rows(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep the rows that match at least one condition, such as falling below or above a range."""
    predicates = [
        F.expr(condition) if isinstance(condition, str) else condition
        for condition in conditions
    ]
    return df.filter(reduce(lambda left, right: left | right, predicates, lit(False)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Casting to an integer truncates toward zero."""
    return with_expressions(
        df, {name: f"CAST({quote(name)} AS {dtype})" for name, dtype in types.items()}
    )


def melt(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], value: str = "value"
) -> DataFrame:
    """Unpivot numeric columns to long format, with column names in ``feature``. Missing values are kept as NULL."""
    numeric_df = with_expressions(df, {name: observed(name) for name in cols})
    return numeric_df.unpivot(
        [quote(name) for name in ids], [quote(name) for name in cols], "feature", value
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, storing each one's mapping key in a leading ``tag_col`` column."""
    return union_all(df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs.items())


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both scale with the input size.

    Without the hint, Catalyst underestimates the output of ``explode`` and Arrow functions and might broadcast it.
    """
    return left.join(right.hint("merge"), list(on), how)


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`shuffle_join`, allowing for skewed join keys on the left side.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle. Adding a
    hash of the key to the join keys forces that shuffle, regardless of the existing partitioning.
    """
    hash_expr = f"xxhash64({', '.join(map(quote, on))}) AS _digest"
    left = left.selectExpr("*", hash_expr)
    right = right.selectExpr("*", hash_expr)
    return shuffle_join(left, right, ["_digest", *on], how).drop("_digest")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`skew_join`, but salt hot keys so they are split whether or not AQE is enabled.

    A hot key's left rows are bucketed by a hash of ``salt_by``, and its right rows are replicated to every
    bucket. Detecting hot keys takes an extra scan of ``left``, which should therefore be cheap to read.
    """
    key_hash, salt_hash = (
        f"xxhash64({', '.join(map(quote, names))})" for names in (on, salt_by)
    )
    num_buckets = F.expr(
        f"count(*) * {HOT_KEY_THINNING} DIV {ROWS_PER_PART} + 1 AS _parts"
    )
    bucket_counts_df = (
        left.filter(f"{salt_hash} % {HOT_KEY_THINNING} = 0")
        .groupBy(F.expr(f"{key_hash} AS _key"))
        .agg(num_buckets)
    )
    hot_keys_df = broadcast(
        bucket_counts_df.filter("_parts > 1")
        .orderBy(desc("_parts"), "_key")
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.selectExpr("*", f"{key_hash} AS _key").join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.selectExpr(*map(quote, df.columns), f"{salt_expr} AS _part")

    left = add_salt(left, f"pmod({salt_hash} DIV {HOT_KEY_THINNING}, nvl(_parts, 1))")
    right = add_salt(right, "explode(sequence(0, nvl(_parts, 1) - 1))")
    return shuffle_join(left, right, [*on, "_part"], how).drop("_part")


def with_aggregates(
    df: DataFrame, by: Sequence[str], salt_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, using map-side aggregation and a salted join."""
    return salted_join(
        df, df.groupBy(*map(quote, by)).agg(*map(F.expr, aggregates)), by, salt_by
    )


def with_group_totals(
    df: DataFrame,
    by: Sequence[str],
    salt_expr: str,
    totals: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add group-level totals to each row, each specified as ``("sum", "min" or "max", expression)``.

    A plain window would send each group to one task. Instead, ``salt_expr`` splits each group into buckets,
    the window runs only over the bucket subtotals, and the results are joined back on the group key and salt.
    """
    salted_df = df.selectExpr("*", f"{salt_expr} AS _salt")
    keys = [*map(quote, by), "_salt"]
    subtotals_df = salted_df.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in totals.items()
        )
    )
    window_spec = f"PARTITION BY {', '.join(keys[:-1])}"
    total_exprs = (
        f"{agg_func}({name}) OVER ({window_spec}) AS {name}"
        for name, (agg_func, _) in totals.items()
    )
    return shuffle_join(
        salted_df, subtotals_df.selectExpr(*keys, *total_exprs), [*by, "_salt"]
    ).drop("_salt")


def align_join(
    dfs: Sequence[DataFrame], key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames that describe the same rows on their shared key."""
    return reduce(lambda left, right: shuffle_join(left, right, key, how), dfs)


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key has a match in ``keys_df``."""
    return shuffle_join(df, keys_df.select(*key), key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key has no match in ``keys_df``."""
    return shuffle_join(df, keys_df.select(*key), key, "left_anti")


def collect_summary(summary: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small aggregate to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = summary.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} distinct rows of {summary.columns}")
    return rows


def with_group_lookup(
    df: DataFrame,
    by: Sequence[str],
    lookup_rows: Sequence[Sequence],
    columns: Mapping[str, str],
) -> DataFrame:
    """Look up per-group values for every row of ``df``.

    ``lookup_rows`` holds one ``(*by values, *new values)`` per group, and ``columns`` the names and types of
    the new values. Unmatched rows are dropped. Small lookups are inlined as a literal in the query plan and larger
    ones are broadcast, so ``df`` is shuffled only for a very large lookup.
    """
    key_fields = get_column_ddl(df, by)
    value_fields = [f"{quote(name)} {dtype}" for name, dtype in columns.items()]
    estimated_size = len(repr(lookup_rows))
    if (
        len(lookup_rows) * len(by) ** 2 > MAX_INLINED_ROWS
        or estimated_size > MAX_INLINED_CHARACTERS
    ):
        lookup = create_local_df(
            df.sparkSession, lookup_rows, ", ".join(key_fields + value_fields)
        )
        return (
            df.join(broadcast(lookup), list(by))
            if estimated_size <= MAX_BROADCAST_CHARACTERS
            else skew_join(df, lookup, by)
        )
    entries = [
        {"key": dict(zip(by, row)), "value": [dict(zip(columns, row[len(by) :]))]}
        for row in lookup_rows
    ]
    lookup = constant(
        entries,
        f"array<struct<key struct<{', '.join(key_fields)}>, value array<struct<{', '.join(value_fields)}>>>>",
    )
    lookup_keys = f"{lookup}.key"
    row_key = f"struct({', '.join(map(quote, by))})"
    if len(by) == 1:
        lookup_keys = f"{lookup_keys}.{quote(by[0])}"
        row_key = quote(by[0])
    return df.selectExpr(
        "*",
        f"inline(try_element_at(map_from_arrays({lookup_keys}, {lookup}.value), {row_key}))",
    )

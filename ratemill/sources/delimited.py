"""CSV readers with configurable null tokens, strict numeric parsing and inferred or explicit schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratemill.functions.sql import array_literal, quote, string, with_expressions
from ratemill.functions.text import (
    parse_decimal,
    parse_integer,
    split_csv_line,
    strip_carriage_return,
)
from ratemill.operators.ordering import number_rows
from ratemill.operators.relational import with_group_totals
from ratemill.operators.statistics import collect_aggregates

# Strings that represent a missing value in input files.
NULL_TOKENS = ("", "?", "NA", "N/A", "NaN", "nan", "null", "NULL")
# Inferred types, from narrowest to widest. An all-null column defaults to double.
TYPES = ("bigint", "double", "string")
DEFAULT_TYPE_INDEX = TYPES.index("double")
# Large files are split into buckets of this many lines when attaching the header to each line.
LINES_PER_BUCKET = 1_024


def _null_if_token(field: str, null_tokens: Sequence[str]) -> str:
    return f"IF({field} IN ({', '.join(map(string, null_tokens)) or 'NULL'}), NULL, {field})"


def _narrowest_type(field: str) -> str:
    """Build SQL for the ``TYPES`` index of the narrowest type that can hold a field, or NULL if the field is null."""
    return (
        f"CASE WHEN {field} IS NULL THEN NULL WHEN {parse_integer(field)} IS NOT NULL THEN 0 "
        f"WHEN {parse_decimal(field)} IS NOT NULL THEN 1 ELSE 2 END"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Without ``types``, one extra scan infers bigint, double or string.

    ``multiline`` allows line breaks inside quoted fields, but each file must then be read by a single task.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        sep=separator,
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
    )
    normalized_df = with_expressions(
        raw_df,
        {name: _null_if_token(quote(name), null_tokens) for name in raw_df.columns},
    )
    if types is None:
        fields_df = normalized_df.selectExpr(
            "posexplode(array(*)) AS (column_no, field)"
        )
        type_indices = collect_aggregates(
            fields_df,
            ["column_no"],
            f"coalesce(max({_narrowest_type('field')}), {DEFAULT_TYPE_INDEX})",
        )
        types = {
            name: TYPES[type_indices.get((i,), (DEFAULT_TYPE_INDEX,))[0]]
            for i, name in enumerate(normalized_df.columns)
        }
    return with_expressions(
        normalized_df,
        {name: f"CAST({quote(name)} AS {dtype})" for name, dtype in types.items()},
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)`` rows. Large files are still read in splits."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    numbered_df = number_rows(lines_df, ["file_name", "split_start", "place"])
    with_offsets_df = with_group_totals(
        numbered_df, ["file_name"], "split_start", {"first_row": ("min", "row_no")}
    )
    return with_offsets_df.selectExpr(
        "file_name", "row_no - first_row AS line_no", "line_text"
    )


def parse_lines(
    lines_df: DataFrame,
    types: Mapping[str, str],
    levels: Mapping[str, Sequence[str]],
    required: Sequence[str],
    field_count: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Add a validation ``status`` and one typed column per field, dropping headers and empty lines.

    The status is the first match among ``field_count``, ``bad_number``, ``bad_category`` and ``ok``.
    The typed columns are NULL unless it is ``ok``. The ``field_count`` argument is a SQL expression for the
    expected number of fields per line, for files that omit trailing columns.
    """
    column_index = {name: i for i, name in enumerate(types)}
    stripped_df = lines_df.filter("line_no > 0").selectExpr(
        "*", f"{strip_carriage_return('line_text')} AS _body"
    )
    fields_df = stripped_df.filter("_body != ''").selectExpr(
        "* EXCEPT (_body)",
        f"transform({split_csv_line('_body')}, one -> {_null_if_token('one', null_tokens)}) AS _fields",
    )

    number_expr = f"IF(kind = 'bigint', {parse_integer('one')}, {parse_decimal('one')})"
    is_invalid_number = (
        f"(one, kind) -> one IS NOT NULL AND kind != 'string' AND {number_expr} IS NULL"
    )
    error_conditions = {
        "bad_number": [
            f"array_contains(zip_with(_fields, {array_literal(types.values(), 'string')}, {is_invalid_number}), true)"
        ],
        "bad_category": ["false"],
    }
    for name in required:
        error = "bad_category" if types[name] == "string" else "bad_number"
        error_conditions[error].append(
            f"size(_fields) > {column_index[name]} AND get(_fields, {column_index[name]}) IS NULL"
        )
    for name, allowed_values in levels.items():
        error_conditions["bad_category"].append(
            f"get(_fields, {column_index[name]}) NOT IN ({', '.join(map(string, allowed_values))})"
        )
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{error}'"
        for error, conditions in error_conditions.items()
    )
    status_expr = f"CASE WHEN size(_fields) != {field_count or len(types)} THEN 'field_count' {when_clauses} ELSE 'ok' END"

    validated_df = fields_df.selectExpr(
        "*", f"{status_expr} AS status", "IF(status = 'ok', _fields, NULL) AS _good"
    )
    cast_exprs = (
        f"CAST(get(_good, {column_index[name]}) AS {dtype}) AS {quote(name)}"
        for name, dtype in types.items()
    )
    return validated_df.selectExpr("* EXCEPT (_fields, _good)", *cast_exprs)


def infer_file_schemas(
    lines_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return the ``inferred_type``, ``row_count`` and ``null_count`` for each column of each file.

    Empty lines, repeated headers and lines whose field count differs from the header's are ignored.
    """
    stripped_df = lines_df.selectExpr(
        "file_name", "line_no", f"{strip_carriage_return('line_text')} AS body"
    )
    header_aggs = {
        "header": ("max", "IF(line_no = 0, body, NULL)"),
        "width": ("max", f"IF(line_no = 0, size({split_csv_line('body')}), NULL)"),
    }
    with_header_df = with_group_totals(
        stripped_df, ["file_name"], f"line_no DIV {LINES_PER_BUCKET}", header_aggs
    )
    fields_df = with_header_df.filter("body NOT IN ('', header)").selectExpr(
        "*", f"{split_csv_line('body')} AS fields"
    )
    values_df = fields_df.selectExpr(
        "file_name",
        "posexplode(IF(size(fields) = width, fields, NULL)) AS (column_no, field)",
    )
    column_stats_df = (
        values_df.selectExpr("*", f"{_null_if_token('field', null_tokens)} AS value")
        .selectExpr("*", f"{_narrowest_type('value')} AS type_no")
        .groupBy("file_name", "column_no")
        .agg(
            expr(
                "struct(max(type_no) AS type_no, count(*) AS used, count(value) AS present) AS seen"
            )
        )
    )
    column_names_expr = (
        f"posexplode({split_csv_line('body')}) AS (column_no, column_name)"
    )
    columns_df = stripped_df.filter("line_no = 0").selectExpr(
        "file_name", column_names_expr
    )
    return columns_df.join(
        column_stats_df, ["file_name", "column_no"], "left"
    ).selectExpr(
        "* EXCEPT (seen)",
        f"{array_literal(TYPES, 'string')}[coalesce(seen.type_no, {DEFAULT_TYPE_INDEX})] AS inferred_type",
        "coalesce(seen.used, 0) AS row_count",
        "coalesce(seen.used - seen.present, 0) AS null_count",
    )

"""Ingest CSV files and leaderboard logs into tables, quarantining invalid records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.cluster import run_concurrently, materialize, spread
from ratemill.functions.sql import with_expressions
from ratemill.plans.records import (
    CATEGORICAL,
    LEVELS,
    RATES,
    RAW_TYPES,
    read_raw_tables,
    read_table,
    union_train_test,
)
from ratemill.sources.delimited import (
    infer_file_schemas,
    parse_lines,
    read_csv,
    read_lines,
)
from ratemill.sources.score_logs import parse_score_logs, read_texts
from ratemill.sources.sinks import Outputs

__all__ = [
    "ingest_raw_csv",
    "csv_schema_inference",
    "score_log_to_table",
    "export_raw_csv",
]

LINE_KEY = ("file_name", "line_no")
IS_TRAINING_FILE = "endswith(file_name, 'training_data.csv')"
LINES_PER_TASK = 1_000


def _read_input_lines(
    spark: SparkSession, data_dir: str, source: str | None
) -> DataFrame:
    return (
        read_lines(spark, source)
        if source
        else read_table(spark, data_dir, "csv_lines")
    )


def ingest_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse raw CSV lines into typed training and test tables, and quarantine invalid lines.

    Writes are idempotent: lines already in the outputs are skipped, so the job can be rerun as new files
    arrive. ``source`` is a directory of CSV files to read instead of the ``csv_lines`` table.
    """
    lines_df = _read_input_lines(spark, data_dir, source)
    parsed_df = parse_lines(
        spread(lines_df, lines_df.count(), LINES_PER_TASK),
        types=RAW_TYPES | {"rate": "string"},
        levels=LEVELS | {"rate": RATES},
        required=("id", *CATEGORICAL, "rate"),
        field_count=f"{len(RAW_TYPES)} + int({IS_TRAINING_FILE})",
    )
    parsed_df = materialize(
        with_expressions(parsed_df, {"line_text": "IF(status = 'ok', NULL, line_text)"})
    )
    valid_df = parsed_df.filter("status = 'ok'").drop("status", "line_text")
    tables = {
        "train": valid_df.filter(IS_TRAINING_FILE),
        "test": valid_df.filter(f"NOT {IS_TRAINING_FILE}").drop("rate"),
        "quarantine": parsed_df.filter("status != 'ok'").select(
            *LINE_KEY, "status", "line_text"
        ),
    }
    outputs = Outputs(spark, "ingest_raw_csv", output_dir)
    run_concurrently(
        spark,
        *(
            partial(outputs.append_new, name, df, LINE_KEY)
            for name, df in tables.items()
        ),
    )
    return parsed_df.drop("line_text")


def csv_schema_inference(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Infer each input file's column types and count its missing values to detect schema drift."""
    return infer_file_schemas(_read_input_lines(spark, data_dir, source))


def score_log_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse raw leaderboard logs into a score table, and quarantine records with a missing score.

    ``source`` is a path to log files to read instead of the ``score_logs`` table.
    """
    logs_df = (
        read_texts(spark, source, "log_name", "log_text")
        if source
        else read_table(spark, data_dir, "score_logs")
    )
    columns = ("submission", "private_score", "public_score", "details")
    parsed_df = materialize(
        parse_score_logs(logs_df).select("log_name", "record_no", *columns, "is_valid")
    )
    outputs = Outputs(spark, "score_log_to_table", output_dir)
    run_concurrently(
        spark,
        partial(outputs.csv, "scores", parsed_df.filter("is_valid").select(*columns)),
        partial(outputs.parquet, "quarantine", parsed_df.filter("NOT is_valid")),
    )
    return parsed_df


def export_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV, then read them back with schema inference as a downstream consumer would."""
    outputs = Outputs(spark, "export_raw_csv", output_dir)

    def export_and_reload(name: str, df: DataFrame) -> DataFrame:
        outputs.csv(name, df)
        return read_csv(spark, outputs.path(name))

    train_df, test_df = read_raw_tables(spark, data_dir)
    return union_train_test(
        *run_concurrently(
            spark,
            partial(export_and_reload, "train", train_df),
            partial(export_and_reload, "test", test_df),
        )
    )

"""Tests for file sources and sinks. All file contents are synthetic test data."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from ratemill.functions.arrays import create_local_df
from ratemill.plans import ingestion, tracking
from ratemill.sources.delimited import read_csv, read_lines
from ratemill.sources.sinks import write_csv
from tests.support import to_sorted_pandas, read_csv_folder


def test_null_tokens_and_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,amount,code,empty\n1,?,NA,\n2,1e3,"x,y",null\n3,7,N/A,NaN\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("amount", "double"),
        ("code", "string"),
        ("empty", "double"),
    ]
    assert sorted(map(tuple, df.collect())) == [
        (1, None, None, None),
        (2, 1000, "x,y", None),
        (3, 7, None, None),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = list(
        enumerate(
            [
                'say "hi"; twice',
                " padded ",
                "back\\slash\\",
                "two\nlines",
                "試験 🙂",
                None,
            ]
        )
    )
    df = create_local_df(spark, rows, "id bigint, text string")
    output_path = str(tmp_path / "out")
    write_csv(df, output_path, ";")
    assert (
        sorted(
            map(
                tuple,
                read_csv(spark, output_path, separator=";", multiline=True).collect(),
            )
        )
        == rows
    )
    with pytest.raises(AnalysisException):
        write_csv(df, output_path)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name, count in (("long", 3000), ("short", 2)):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(count)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = to_sorted_pandas(
            read_lines(spark, str(tmp_path)), "file_name", "line_no"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        lines.line_no.tolist()
        == lines.line_text.astype(int).tolist()
        == [*range(3000), 0, 1]
    )


def test_ingestion_rerun_adds_only_new_files(spark, odd_tables, tmp_path):
    all_lines = pd.read_parquet(f"{odd_tables}/csv_lines.parquet").sort_values(
        "line_no"
    )
    lines_by_file = all_lines.groupby("file_name").line_text
    for prefix in ("made/", ""):
        for name, lines in lines_by_file:
            if name.startswith(prefix):
                (path := tmp_path / "in" / name).parent.mkdir(
                    parents=True, exist_ok=True
                )
                path.write_bytes("\n".join(lines).encode())
        parsed_df = ingestion.ingest_raw_csv(
            spark, odd_tables, str(tmp_path / "out"), source=str(tmp_path / "in")
        )
    train, test, quarantine = (
        pd.read_parquet(tmp_path / "out" / name)
        for name in ("train", "test", "quarantine")
    )
    written_keys = pd.concat(
        [table[["file_name", "line_no"]] for table in (train, test, quarantine)]
    )
    assert (
        len(written_keys) == parsed_df.count() and not written_keys.duplicated().any()
    )
    assert (
        train.rate.notna().all()
        and "rate" not in test
        and quarantine.line_text.notna().all()
    )


def test_score_logs_are_read_from_files_and_written_as_csv(spark, tmp_path):
    (tmp_path / "log.txt").write_text(
        'a, "b".csv\nseñal\\ 🙂\n\n0.5\n\n0.25\ncut off\n'
    )
    ingestion.score_log_to_table(
        spark, str(tmp_path), str(tmp_path / "out"), source=str(tmp_path / "log.txt")
    )
    assert read_csv_folder(tmp_path / "out" / "scores").to_dict("records") == [
        {
            "submission": 'a, "b".csv',
            "private_score": 0.5,
            "public_score": 0.25,
            "details": "señal\\ 🙂",
        }
    ]
    assert pd.read_parquet(tmp_path / "out" / "quarantine").submission.tolist() == [
        "cut off"
    ]


def test_trial_history_csv_preserves_params(spark, odd_tables, tmp_path):
    history = to_sorted_pandas(
        tracking.trial_history(spark, odd_tables, str(tmp_path)), "trial_id"
    )
    written = read_csv_folder(tmp_path / "history", sep=";").sort_values("trial_id")
    assert written.params.fillna("").tolist() == history.params.fillna("").tolist()


def test_rerun_overwrites_only_affected_submission_partitions(
    spark, odd_tables, tmp_path
):
    (
        unrelated_file := tmp_path / "submissions" / "submission=other" / "kept.csv"
    ).parent.mkdir(parents=True)
    unrelated_file.write_text("ID,RATE\n")
    for _ in range(2):
        submissions = to_sorted_pandas(
            tracking.best_trial_submissions(spark, odd_tables, str(tmp_path))
        )
    assert unrelated_file.exists() and len(submissions)
    for name, rows in submissions.groupby("submission"):
        written = read_csv_folder(
            Path(tmp_path, "submissions", f"submission={name}")
        ).sort_values("ID")
        assert written.to_dict("list") == {
            "ID": rows.id.tolist(),
            "RATE": rows.predicted.tolist(),
        }

"""Check that streaming results match batch results regardless of arrival order, batch size and restarts."""

import shutil
from datetime import UTC, datetime
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratemill.plans import live, live_sql
from ratemill.plans.records import SCHEMAS
from ratemill.streaming import tables
from ratemill.streaming.tables import UpsertTable
from ratemill.streaming.trials import track_trial_accuracy
from tests.comparison import assert_same_rows, run_sql


def write_input_batches(source_dir: str, target_dir, name: str, parts: range) -> None:
    """Shuffle a table, split it into four batches and write each selected batch as a file in the table's directory."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    batch_indices = np.array_split(np.random.default_rng(0).permutation(len(table)), 4)
    (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(batch_indices[part]),
            target_dir / f"{name}.parquet" / f"{part}.parquet",
        )


def test_scoring_resumes_with_the_saved_model(spark, odd_tables, tmp_path):
    shutil.copy(f"{odd_tables}/train_raw.parquet", tmp_path)
    write_input_batches(odd_tables, tmp_path, "test_raw", range(2))
    live.stream_score_records(spark, str(tmp_path), str(tmp_path / "out"))
    pq.write_table(
        pq.read_table(tmp_path / "train_raw.parquet").slice(0, 9),
        tmp_path / "train_raw.parquet",
    )
    write_input_batches(odd_tables, tmp_path, "test_raw", range(2, 4))
    result = live.stream_score_records(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_same_rows(
        result.toArrow().to_pandas(), run_sql(odd_tables, live_sql.STREAM_SCORE_RECORDS)
    )


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        pytest.param(
            live.stream_study_store,
            "trial_log",
            live_sql.STREAM_STUDY_STORE,
            id="states",
        ),
        pytest.param(
            live.stream_trial_accuracy,
            "trial_predictions",
            live_sql.STREAM_TRIAL_ACCURACY,
            id="accuracy",
        ),
    ],
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, odd_tables, tmp_path, monkeypatch, job, name, sql
):
    upsert = UpsertTable.upsert

    def fail_after_writing(table, updates_df, batch):
        upsert(table, updates_df, batch)
        if batch == 1:
            raise OSError("stopped")

    shutil.copy(f"{odd_tables}/train_raw.parquet", tmp_path)
    write_input_batches(odd_tables, tmp_path, name, range(2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", fail_after_writing)
        job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    write_input_batches(odd_tables, tmp_path, name, range(2, 4))
    result = job(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result.toArrow().to_pandas(), run_sql(odd_tables, sql))


def test_accuracy_updates_incrementally_unless_latest_prediction_is_retracted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    read, reads = UpsertTable.read, []

    def spy_read(table, session, batch=None):
        result = read(table, session, batch)
        reads.append(
            (
                "id" in result.columns,
                len({path.rpartition("/")[0] for path in result.inputFiles()}),
            )
        )
        return result

    def process_predictions(*rows: tuple) -> tuple:
        (tmp_path / "in").mkdir(exist_ok=True)
        for record_id, predicted, day in rows:
            scored_at = datetime(2024, 1, day, tzinfo=UTC)
            row = {
                "trial_id": 1,
                "id": record_id,
                "split_name": "validation",
                "scored_at": scored_at,
            }
            table = pa.Table.from_pylist([row]).append_column(
                "predicted", pa.array([predicted], pa.string())
            )
            pq.write_table(table, tmp_path / "in" / f"{uuid4()}.parquet")
        stream_df = tables.read_stream(
            spark, str(tmp_path / "in"), SCHEMAS["trial_predictions"], 1
        )
        labels_df = spark.range(9).selectExpr("id", "'A' AS truth")
        query, scores = track_trial_accuracy(
            stream_df, labels_df, str(tmp_path / "out")
        )
        query.awaitTermination()
        return tuple(
            scores.read(spark)
            .selectExpr("row_count", "correct_count", "day(last_scored_at)")
            .first()
        )

    monkeypatch.setattr(UpsertTable, "read", spy_read)
    assert process_predictions(
        (1, "A", 2), (2, "B", 3), (1, "A", 2), (2, "A", 5), (1, "B", 1), (3, "B", 4)
    ) == (3, 2, 5)
    assert (
        not any(is_row_level for is_row_level, _ in reads)
        and max(num_dirs for _, num_dirs in reads) == 2
    )
    assert process_predictions((2, None, 6)) == (2, 1, 4)

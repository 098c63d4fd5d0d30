"""End-to-end job tests on small synthetic tables with hand-computed expected results."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemill.plans import exploration, ingestion, tracking
from ratemill.plans.records import FEATURES

BEYOND_DOUBLE_PRECISION = 2**53 + 1


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def raw_records() -> list[dict]:
    defaults = dict.fromkeys(FEATURES, 1) | {"x24": "LOW", "x25": "NO", "x30": "VTKGN"}
    columns = {
        "rate": "AABBC",
        "x1": [BEYOND_DOUBLE_PRECISION, 1, 1, 1, 1],
        "x2": [9, None, 2, 2, 2],
        "x4": [1, 2, 3, 4, 100],
    }
    return [
        defaults | {"id": record_id} | dict(zip(columns, values))
        for record_id, values in enumerate(zip(*columns.values()), 1)
    ]


def trial_log() -> list[tuple]:
    final_states = [(10, 0, "COMPLETE"), (11, 1, "FAIL"), (12, 2, "COMPLETE")]
    running_rows = [
        (trial_id, "s", trial_number, "RUNNING", day(1), None)
        for trial_id, trial_number, _ in final_states
    ]
    return [
        (trial_id, "s", trial_number, state, day(2), "{}")
        for trial_id, trial_number, state in final_states
    ] + running_rows


def trial_predictions() -> list[tuple]:
    labels_by_split = {
        (10, "validation", 1): "ABBB",
        (11, "validation", 1): "AABB",
        (12, "validation", 1): "AAAA",
        (10, "train", 5): "C",
        (10, "test", 101): "AAB",
        (11, "test", 101): "DDD",
        (12, "test", 101): "AC",
    }
    rows = [
        (trial_id, record_id, split, label, day(2))
        for (trial_id, split, start_id), labels in labels_by_split.items()
        for record_id, label in enumerate(labels, start_id)
    ]
    # Add a duplicate, a late-arriving prediction, and a null that retracts an earlier prediction.
    return [
        *rows,
        rows[0],
        (10, 2, "validation", "A", day(1)),
        (12, 4, "validation", None, day(3)),
    ]


MEMBER_VOTES = [
    *[(7, 0, 1, "A", False, 2.0)] * 2,
    (7, 1, 1, "B", False, 1.5),
    (7, 2, 1, "B", True, -1.0),
    (7, 0, 3, "C", False, None),
    (7, 1, 3, "B", True, None),
    (7, 2, 3, None, False, None),
]
SCORES = [
    ("s", 1, 0.5, None),
    ("s", 2, 0.75, 0.25),
    ("s", 2, 0.75, 0.25),
    ("s", 3, 0.75, 1.0),
    ("s", 4, 0.0, None),
]
CSV_LINES = ['ID,"X",Y,Z\r', "1,1.5,a,?", "", "+2,NA,3,", "3,4"]


@pytest.fixture(scope="module")
def folder(small_tables, tmp_path_factory) -> str:
    def to_dicts(column_names: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(column_names.split(), row, strict=True)) for row in rows]

    tables = {
        "train_raw": raw_records(),
        "test_raw": raw_records()[:1],
        "trial_log": to_dicts(
            "trial_id study_name trial_number trial_state logged_at params", trial_log()
        ),
        "trial_predictions": to_dicts(
            "trial_id id split_name predicted scored_at", trial_predictions()
        ),
        "member_votes": to_dicts(
            "ensemble_id member_no id vote in_bag member_weight", MEMBER_VOTES
        ),
        "leaderboard_scores": to_dicts(
            "series_name submission_no public_score private_score", SCORES
        ),
        "csv_lines": to_dicts(
            "file_name line_no line_text",
            [("f", *line) for line in enumerate(CSV_LINES)],
        ),
    }
    data_dir = tmp_path_factory.mktemp("known")
    for name, rows in tables.items():
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            tracking.best_trials,
            [
                ("s", 1, 10, 0, (3 / 4 + 11 / 15) / 2, 11 / 15, 100, 75, "{}"),
                ("s", 2, 12, 2, (2 / 3 + 2 / 5) / 2, 2 / 5, None, 200 / 3, "{}"),
            ],
        ),
        (
            tracking.prediction_diff,
            [("s", 12, 10, 102, "A", "C"), ("s", 12, 10, 103, "B", None)],
        ),
        (tracking.ensemble_vote, [(7, 1, "A", 2, 1, 3), (7, 3, "B", 1, 1, 2)]),
        (tracking.member_holdout_score, [(7, 0, 2, 0.5, 0.25), (7, 1, 1, 0, 0.25)]),
        (
            tracking.leaderboard_summary,
            [
                ("s", "both", 6, 3.25 / 6, 1, 3, [3]),
                ("s", "private", 2, 0.625, 1, 3, [3]),
                ("s", "public", 4, 0.5, 0.75, 2, [2, 3]),
            ],
        ),
        (
            ingestion.csv_schema_inference,
            [
                ("f", 0, "ID", "bigint", 2, 0),
                ("f", 1, "X", "double", 2, 1),
                ("f", 2, "Y", "string", 2, 0),
                ("f", 3, "Z", "double", 2, 2),
            ],
        ),
    ],
)
def test_job_returns_expected_rows(spark, folder, job, expected):
    assert sorted(job(spark, folder).collect()) == [
        tuple(map(pytest.approx, row)) for row in expected
    ]


def test_box_stats_match_expected_values(spark, folder):
    assert tuple(
        exploration.box_stats(spark, folder).filter("feature = 'x4'").first()
    ) == ("x4", 5, 2, 3, 4, 1, 4, 0, 1)

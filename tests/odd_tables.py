"""Extend the smallest tables with edge-case rows. All added rows and texts are synthetic test data."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratemill.plans.records import FEATURES, NUMERIC, RAW_TYPES, SCHEMAS

NAN = float("nan")


def _raw(rows: list[dict], first_id: int) -> list[dict]:
    overrides = [{}, {}, dict.fromkeys(NUMERIC), {"x4": NAN, "x6": -0.0, "x10": 0.0}]
    overrides += [{"x30": "o'k \\ é ${env:HOME}"}, {"x8": 1e9, "x9": None}]
    return [
        rows[0] | override | {"id": first_id + i}
        for i, override in enumerate(overrides)
    ]


def _prepared(rows: list[dict], first_id: int) -> list[dict]:
    label_overrides = [{"rate": "ABCD"[i % 4]} for i in range(24)]
    overrides = [*label_overrides, dict.fromkeys(FEATURES, 0), {"x1": 4096.0}]
    return [
        rows[0] | override | {"id": first_id - i}
        for i, override in enumerate(overrides)
    ]


def _csv_lines() -> list[dict]:
    valid_row = dict.fromkeys(RAW_TYPES, "1") | {
        "x24": "LOW",
        "x25": "NO",
        "x30": "VTKGN",
        "rate": "A",
    }
    overrides = [
        {"x30": '"a,""b"""', "x4": '"NA"', "x6": "+.5e-1", "x8": "5.", "id": "+007"},
        {"id": "9223372036854775807"},
        {"id": "9223372036854775808"},
        {"x1": "1.0"},
        {"x4": "1e999"},
        {"x6": " 1"},
        {"x8": "1d"},
        {"x9": "٣"},
        {"x24": "?"},
        {"x30": ""},
        {"rate": "NULL"},
        {"id": "", "x25": "maybe"},
        {"rate": "A,"},
    ]
    texts = [
        ",".join(valid_row).upper(),
        "\r",
        *(",".join((valid_row | override).values()) + "\r" for override in overrides),
    ]
    lines = [
        ("made/training_data.csv", line_no, text) for line_no, text in enumerate(texts)
    ]
    lines += [
        ("headless/test_data.csv", 1, "1,2"),
        ("bare/test_data.csv", 0, '"a,b",c'),
    ]
    return [dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines]


def _score_logs() -> list[dict]:
    texts = [
        "",
        "\n",
        "only a name",
        "a\nb\n\n0.5d\n\nNaN\n\n",
        "a\r\n\r\n\r\n1\r\n\r\n2\r\n",
    ]
    texts += ["a\r b  c　\r\r+1e-1\r\r.5\r"]
    return [{"log_name": f"made {i}", "log_text": text} for i, text in enumerate(texts)]


def _rescored_predictions(rows: list[dict]) -> list[dict]:
    overrides = [
        {"predicted": None},
        {"split_name": "test"},
        {"predicted": "a"},
        {"id": -1},
        {"trial_id": -1},
    ]
    validation_rows = [row for row in rows if row["split_name"] == "validation"]
    return rows[:3] + [
        row | override | {"scored_at": row["scored_at"] + timedelta(days=99)}
        for row, override in zip(validation_rows, overrides)
    ]


def write_edge_case_tables(source: Path, target: Path) -> None:
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    votes = [("B", -1.0), ("A", -1.0), (None, 5.0), ("C", -3.0), ("C", NAN)]
    edge_cases = {
        "train_raw": _raw(rows["train_raw"], 10**12),
        "test_raw": _raw(rows["test_raw"], 10**12),
        "train_prepared": _prepared(rows["train_prepared"], 0),
        "test_prepared": _prepared(rows["train_prepared"], 0)[-4:],
        "csv_lines": _csv_lines(),
        "score_logs": _score_logs(),
        "trial_log": rows["trial_log"][:4],
        "trial_predictions": _rescored_predictions(rows["trial_predictions"]),
        "member_votes": [
            {
                "ensemble_id": -1,
                "member_no": i,
                "id": 10**12,
                "vote": vote,
                "in_bag": i < 2,
                "member_weight": weight,
            }
            for i, (vote, weight) in [*enumerate(votes)] * 2
        ],
        "leaderboard_scores": [
            {
                "series_name": "made",
                "submission_no": submission_no,
                "public_score": score,
                "private_score": NAN,
            }
            for submission_no, score in [
                (3, 0.5),
                (1, 0.5),
                (1, 0.5),
                (2, NAN),
                (4, None),
            ]
        ],
    }
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name] + edge_cases.get(name, []), table.schema),
            target / f"{name}.parquet",
        )

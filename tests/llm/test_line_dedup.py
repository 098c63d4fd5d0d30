import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm.edits import hash_deletion_variants, is_within_edit_distance
from ratemill.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_rows,
    random_text,
    table,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for i, b in enumerate(right):
            row.append(min(prev_row[i] + (a != b), prev_row[i + 1] + 1, row[i] + 1))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_length):
    def is_near_duplicate(line, other):
        comparable = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
        )
        return comparable and edit_distance(line, other) <= max_edits

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            if not line.encode().strip():
                kept_lines.append(line)
            elif line not in seen:
                kept_lines += (
                    []
                    if any(is_near_duplicate(line, other) for other in seen)
                    else [line]
                )
                seen.add(line)
        result.append(
            (doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines))
        )
    return result


def add_typos(rng, line):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def collect_result_counts(df):
    rows = collect_rows(df)
    assert_extra_columns_preserved(rows)
    return Counter((row["doc_id"], row["text"], row["lines_removed"]) for row in rows)


@pytest.mark.parametrize("edits, min_length", [(1, 8), (2, 1)])
def test_matches_brute_force(spark, edits, min_length):
    rng = random.Random(edits)
    originals = [
        "",
        *(
            "".join(rng.choices("aaab é", k=length))
            for length in (2, 7, 8, 9, 12, 16, 21)
        ),
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(add_typos(rng, rng.choice(originals)) for _ in range(6))
        for _ in range(70)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    deduped = dedup_lines(table(spark, rows), max_edits=edits, min_length=min_length)
    assert collect_result_counts(deduped) == Counter(
        brute_force_line_dedup(rows, edits, min_length)
    )


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = random_text(random.Random(1), 50_000)
    char_run = "a" * 200_000
    short_line = "short enough"
    two_edits_away = f"?{long_line[1:-1]}?"
    rows = [
        *[(1, f"{long_line}\n{char_run}\n{short_line}")] * 2,
        (
            2,
            f"{long_line[:-9]}?{long_line[-8:]}\n\n{char_run}a\n{short_line}s\n{two_edits_away}",
        ),
        (3, short_line),
        (None, f"{short_line}\n{short_line}"),
    ]
    expected = [
        *[(*rows[0], 0)] * 2,
        (2, f"\n{short_line}s\n{two_edits_away}", 2),
        (3, "", 1),
        (*rows[-1], 0),
    ]
    assert collect_result_counts(
        dedup_lines(table(spark, rows).selectExpr("*", "'old' AS lines_removed"))
    ) == Counter(expected)


@settings(deadline=None)
@given(st.text("ab😀", max_size=7), st.text("ab😀", max_size=7), st.integers(0, 3))
def test_deletion_variants_and_edit_distance_match_brute_force(left, right, max_edits):
    def enumerate_variants(line):
        variants = {line}
        for _ in range(max_edits):
            variants |= {
                variant[:i] + variant[i + 1 :]
                for variant in variants
                for i in range(len(variant))
            }
        return variants

    hashes = [
        {key for keys, _ in hash_deletion_variants(line, max_edits) for key in keys}
        for line in (left, right)
    ]
    assert len(hashes[0]) == len(enumerate_variants(left))
    assert len(hashes[0] & hashes[1]) == len(
        enumerate_variants(left) & enumerate_variants(right)
    )
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )

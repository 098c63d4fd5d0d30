"""Check that each job with a reference SQL query matches its results and avoids unscalable plan operators."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ratemill.__main__ import discover_jobs
from tests.comparison import assert_same_rows, run_sql
from tests.support import Job

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def jobs_with_reference_sql():
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if find_spec(module) and hasattr(import_module(module), name.upper()):
            yield pytest.param(
                Job(job), getattr(import_module(module), name.upper()), id=name
            )


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_reference_sql()))
def test_job_matches_reference_sql(run, sql, capsys):
    assert_same_rows(run.rows, run_sql(run.tables, sql))
    run.result.explain()
    plan = capsys.readouterr().out
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan]

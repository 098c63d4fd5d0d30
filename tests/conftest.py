"""Spark session and test data fixtures. End-to-end tests are parametrized by job, and the jobs run concurrently."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from ratemill.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import Job


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(Path(small_tables), data_dir)
    return str(data_dir)


class JobRun(NamedTuple):
    """A completed job's result DataFrame, collected rows, input directory and output directory."""

    result: DataFrame
    rows: pd.DataFrame
    tables: str
    output: Path

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(Path(self.tables, f"{name}.parquet"))


@pytest.fixture(scope="module")
def started_jobs(request, spark, odd_tables, medium_tables, tmp_path_factory):
    """Run the module's selected jobs concurrently, since query planning dominates runtime on tables this small."""

    def run_job(job: Job, output_dir: Path) -> JobRun:
        data_dir = medium_tables if job.medium else odd_tables
        options = dict(job.options)
        if "output_dir" in inspect.signature(job.function).parameters:
            options["output_dir"] = str(output_dir)
        result_df = job.function(spark, data_dir, **options)
        return JobRun(result_df, result_df.toArrow().to_pandas(), data_dir, output_dir)

    items = (
        item
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in items)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(run_job, job, tmp_path_factory.mktemp("output"))
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(started_jobs, job) -> JobRun:
    return started_jobs[job].result()

"""Shared fixtures for the Spark session and input table directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from adloom.catalog import jobs
from adloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.plans import plan_recording, create_plan_recording_session
from tests.support import write_tables

# The tests run many short queries, so tune the JVM for fast startup rather than peak throughput.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition in the reporting period, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("adloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def job_runs(request):
    """Yield futures for the result and query plans of each selected test's job, keyed by ``(tables, job_name)``.

    Small jobs spend most of their time waiting, so they run in the background alongside other tests.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if "job_name" in item.fixturenames
    ]
    shared_session = request.getfixturevalue("spark").newSession() if cases else None
    jobs_by_name = jobs()

    def run_job(name, input_dir, record_plans):
        session, plans = (
            create_plan_recording_session(shared_session)
            if record_plans
            else (shared_session, [])
        )
        result_df = jobs_by_name[name](session, input_dir)
        return result_df.toArrow(), [
            *plans,
            result_df._jdf.queryExecution().executedPlan().toString(),
        ]

    with plan_recording(), ThreadPoolExecutor(max_workers=5) as pool:
        keys = [(case["tables"], case["job_name"]) for case in cases]
        yield {
            (tables, name): pool.submit(
                run_job, name, request.getfixturevalue(tables), tables == "awkward"
            )
            for tables, name in keys
        }
        pool.shutdown(cancel_futures=True)

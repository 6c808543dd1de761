import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bellwright.cli import JOBS
from bellwright.operators.hot_keys import SEGMENT_ROWS_SETTING
from bellwright.session import build_session, changed_settings
from tests.awkward_site import write_edge_case_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The test data spans a DST transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_site(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory) -> str:
    return write_edge_case_site(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_segments(spark):
    """Lower the segment size so that even small logs trigger hot-key handling."""
    with changed_settings(spark, {SEGMENT_ROWS_SETTING: "5"}):
        yield


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Yield a function that submits a test's parametrized jobs and returns a result future per job.

    Query planning dominates runtime on small tables, so running jobs concurrently is much faster.
    """

    def run_job(job: str, site: str, job_settings: dict[str, str]):
        session = spark.newSession()
        with changed_settings(session, job_settings):
            return JOBS[job](session, site).toArrow()

    def submit_jobs(test_func, site: str, job_settings: dict[str, str] | None = None):
        selected = [
            item for item in request.session.items if item.function is test_func
        ]
        jobs = [item.callspec.params["job"] for item in selected]
        return {
            job: pool.submit(run_job, job, site, job_settings or {}) for job in jobs
        }

    pool = ThreadPoolExecutor(4)
    yield submit_jobs
    pool.shutdown(cancel_futures=True)

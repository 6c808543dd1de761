"""Verify that every job succeeds and returns an empty result when a site's logs are empty."""

import pytest

from bellwright.cli import JOBS
from tests.support import SCHEMAS, write_tables


@pytest.fixture(scope="module")
def results(start_jobs, tmp_path_factory):
    empty_site = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    return start_jobs(test_no_records_give_no_rows, empty_site)


@pytest.mark.parametrize("job", JOBS)
def test_no_records_give_no_rows(results, job):
    assert results[job].result().num_rows == 0

"""Verify that every job with a SQL equivalent returns exactly the same result as that query."""

import importlib
import pkgutil

import pytest

import bellwright
from bellwright.operators.hot_keys import SEGMENT_ROWS_SETTING
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in pkgutil.walk_packages(bellwright.__path__, "bellwright.")
    if module.name.endswith("_sql")
    and module.name.split(".")[1] in ("plans", "streaming")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def awkward_results(start_jobs, awkward_site):
    return start_jobs(
        test_awkward_site_with_keys_cut, awkward_site, {SEGMENT_ROWS_SETTING: "5"}
    )


@pytest.fixture(scope="module")
def sample_results(start_jobs, sample_site):
    return start_jobs(test_sample_site, sample_site)


@pytest.mark.parametrize("job", STATEMENTS)
def test_awkward_site_with_keys_cut(awkward_site, awkward_results, job):
    expected = run_sql(awkward_site, STATEMENTS[job])
    assert expected.num_rows > 0
    assert_same_table(awkward_results[job].result(), expected)


@pytest.mark.parametrize("job", STATEMENTS)
def test_sample_site(sample_site, sample_results, job):
    assert_same_table(
        sample_results[job].result(), run_sql(sample_site, STATEMENTS[job])
    )

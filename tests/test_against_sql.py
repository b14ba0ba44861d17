"""Tests that each job matches its reference SQL, where it has one, and that jobs handle empty feeds."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from closebell.cli import jobs
from closebell.plans import sql
from tests.support import assert_same_rows, get_data_dir, run_reference_sql

JOBS = jobs()
CASES = [
    (feeds, name)
    for feeds in ("generated", "messy")
    for name in JOBS
    if sql.has_statement(name)
]
EMPTY_CASES = [
    ("empty", name) for name, job in JOBS.items() if ".steps." not in job.__module__
]


@pytest.fixture(scope="module")
def results(request, spark, spread_out, messy_source, empty_source):
    """Map each selected case to a future. Jobs run concurrently because a small job leaves most cores idle."""
    inputs = {
        "generated": (spark, get_data_dir("sf0.01")),
        "messy": (spread_out, messy_source),
        "empty": (spark, empty_source),
    }

    def run_job(feeds, name):
        return JOBS[name](*inputs[feeds]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    cases = dict.fromkeys((case["feeds"], case["name"]) for case in selected_params)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("feeds", "name"), CASES + EMPTY_CASES)
def test_job_returns_expected_rows(results, messy_source, empty_source, feeds, name):
    source = {
        "generated": get_data_dir("sf0.01"),
        "messy": messy_source,
        "empty": empty_source,
    }[feeds]
    result = results[feeds, name].result()
    if sql.has_statement(name):
        assert_same_rows(result, run_reference_sql(source, name))
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize(("feeds", "name"), EMPTY_CASES)
def test_output_columns_match_documentation(results, feeds, name):
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    returns_match = re.search(
        rf"^### {name}$.*?^Returns ([^.]+)", job_docs, re.MULTILINE | re.DOTALL
    )
    assert (
        re.findall(r"\w+", returns_match[1])
        == results[feeds, name].result().column_names
    )

"""Verify that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from karyoflow.queries import (
    alleles,
    bam,
    catalog,
    copy_number,
    coverage,
    loci,
    logr,
    quality,
    steps,
    streams,
)
from karyoflow.queries.definitions import sql_definitions
from tests.support.compare import assert_same_rows, connect

DEFINITIONS = sql_definitions()
QUERIES = {
    name: function
    for module in (
        alleles,
        bam,
        catalog,
        copy_number,
        coverage,
        loci,
        logr,
        quality,
        steps,
        streams,
    )
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
}


def check(spark, name, data_dir):
    expected = connect(data_dir).sql(DEFINITIONS[name]).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.fixture(scope="module")
def checks_on_odd_rows(request, spark, odd_dir):
    """Run the selected checks concurrently, since query planning dominates runtime on this small dataset."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.obj is test_on_odd_rows
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, odd_dir) for name in query_names}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_on_odd_rows(checks_on_odd_rows, name):
    checks_on_odd_rows[name].result()

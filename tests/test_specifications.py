"""Test that every query with a SQL specification returns exactly the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow as pa
import pytest

from forecourt import catalog
from forecourt.rules import AS_OF
from forecourt.specs import build_spec_sql, list_spec_names
from tests import datasets
from tests.comparison import assert_same_table, run_sql
from tests.helpers import LARGE_SCALE_CONF, settings

QUERIES = catalog.queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in list_spec_names()]
AS_OF_QUERIES = [
    name
    for name in QUERIES_WITH_SPECS
    if "as_of" in inspect.signature(QUERIES[name]).parameters
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
FOUR_YEARS = timedelta(days=4 * 365 + 1)


def run_selected_checks(request, check):
    """Run ``check`` on the query name of each selected test that uses the requesting fixture.

    Checks run concurrently because single-threaded planning dominates small query runtimes.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in names}


def assert_matches_spec(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_same_table(result, run_sql(data_dir, build_spec_sql(name)))
    return result


def shift_dates_by_four_years(records):
    return [
        {
            key: value + FOUR_YEARS if isinstance(value, date) else value
            for key, value in row.items()
        }
        for row in records
    ]


@pytest.fixture(scope="module")
def realistic_runs(request, spark, sample_dir):
    return run_selected_checks(
        request, lambda name: assert_matches_spec(spark, sample_dir, name)
    )


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    def check(name):
        plan = (
            assert_matches_spec(spark, awkward_dir, name)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    with settings(spark, LARGE_SCALE_CONF):
        return run_selected_checks(request, check)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    def check(name):
        if name in QUERIES_WITH_SPECS:
            assert_matches_spec(spark, empty_dir, name)
        else:
            assert QUERIES[name](spark, empty_dir).collect() == []

    return run_selected_checks(request, check)


@pytest.fixture(scope="module")
def later_runs(request, spark, awkward_dir, tmp_path_factory):
    tables = {
        name: shift_dates_by_four_years(rows)
        for name, rows in datasets.generate_edge_case_tables().items()
    }
    shifted_dir = datasets.write_tables(tmp_path_factory.mktemp("later"), tables)

    def check(name):
        original = run_sql(awkward_dir, build_spec_sql(name))
        expected = pa.Table.from_pylist(
            shift_dates_by_four_years(original.to_pylist()), original.schema
        )
        assert_same_table(
            QUERIES[name](spark, shifted_dir, as_of=AS_OF + FOUR_YEARS), expected
        )

    return run_selected_checks(request, check)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_realistic_tables(realistic_runs, name):
    realistic_runs[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_edge_case_tables_with_hot_keys(awkward_runs, name):
    awkward_runs[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_runs, name):
    empty_runs[name].result()


@pytest.mark.parametrize("name", AS_OF_QUERIES)
def test_shifting_input_dates_and_as_of_only_shifts_output_dates(later_runs, name):
    later_runs[name].result()

"""Test every built-in query against its reference SQL and on empty tables."""

import re

import pytest

from foliomill.plans import books_sql, metrics_sql, newspapers_sql, streams_sql
from foliomill.plans.directory import all_queries
from tests.building import LARGE_DATA_CONF
from tests.comparing import assert_same_rows, run_sql, get_sample_dir

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (books_sql, metrics_sql, newspapers_sql, streams_sql)
    if hasattr(module, name.upper())
}
EMPTY_INPUT_ROW_COUNTS = {
    "ocr_audit_report": 1,
    "book_ingest_report": 1,
    "quality_rollup": 1,
    "holdings_by_decade_and_place": 1,
    "metrics_profile": 9,
    "metrics_correlations": 9,
    "catalogue_field_profile": 14,
}


def assert_scalable(plans):
    """Assert that the physical plans avoid operators that scale poorly.

    Rejects Cartesian and nested loop joins, Python UDFs, and single-partition shuffles
    of scanned rows that have not been aggregated or limited.
    """
    for plan in plans:
        assert not re.search("Cartesian|NestedLoop|EvalPython|MapInArrow", plan)
        for subplan in re.findall(
            r"(?s)Exchange SinglePartition(?=(.*?)FileScan)", plan
        ):
            assert re.search("Aggregate|Limit|TakeOrdered", subplan), plan


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(runner, request, name):
    data_dir = get_sample_dir("sf0.01")
    rows, plans = runner.outcome(request.node, lambda _: data_dir)
    assert_same_rows(rows, run_sql(SQL_STATEMENTS[name], data_dir))
    assert_scalable(plans)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_large_data_conf(
    runner, request, odd_folder, name
):
    rows, plans = runner.outcome(request.node, lambda _: odd_folder, LARGE_DATA_CONF)
    assert_same_rows(rows, run_sql(SQL_STATEMENTS[name], odd_folder))
    assert_scalable(plans)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(runner, request, empty_folder, name):
    rows, _ = runner.outcome(request.node, lambda _: empty_folder)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

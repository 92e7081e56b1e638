"""Test that each query with a DuckDB reference statement returns exactly the same rows."""

import importlib
import pkgutil
from collections.abc import Callable

import pytest

from clickmill import queries
from tests.compare import assert_same_rows, run_sql


def _collect_sql_statements() -> dict[Callable, str]:
    sql_by_query = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, member in members.items():
            if callable(member) and f"{name.upper()}_SQL" in members:
                sql_by_query[member] = members[f"{name.upper()}_SQL"]
    return sql_by_query


SQL_STATEMENTS = _collect_sql_statements()

pytestmark = pytest.mark.parametrize("query", SQL_STATEMENTS)


@pytest.fixture(scope="module")
def on_given_tables(ahead, spark, tiny_dir):
    return ahead(lambda query: query(spark, tiny_dir).toArrow())


@pytest.fixture(scope="module")
def on_odd_tables(ahead, strained, odd_dir):
    return ahead(lambda query: query(strained, odd_dir).toArrow())


@pytest.fixture(scope="module")
def on_empty_tables(ahead, spark, empty_dir):
    return ahead(lambda query: query(spark, empty_dir).toArrow())


def test_matches_sql_on_sample_tables(query, on_given_tables, tiny_dir):
    assert_same_rows(
        on_given_tables[query].result(), run_sql(SQL_STATEMENTS[query], tiny_dir)
    )


def test_matches_sql_on_edge_cases_with_split_hot_keys_and_salted_joins(
    query, on_odd_tables, odd_dir
):
    expected = run_sql(SQL_STATEMENTS[query], odd_dir)
    assert expected.num_rows
    assert_same_rows(on_odd_tables[query].result(), expected)


def test_matches_sql_on_empty_tables(query, on_empty_tables, empty_dir):
    assert_same_rows(
        on_empty_tables[query].result(), run_sql(SQL_STATEMENTS[query], empty_dir)
    )

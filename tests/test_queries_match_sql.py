"""Tests that queries expressible in SQL exactly match their DuckDB reference results."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from loglantern.queries import examples, sql
from loglantern.queries.catalog import get_all_queries, get_module_queries
from tests.building import LARGE_DATA_SETTINGS
from tests.comparing import assert_matches_sql, get_physical_plan, rows

QUERIES = get_all_queries() | get_module_queries(examples)
NON_DATA_DIR_QUERIES = {"profile_history_export", "raw_logs_retention"}
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - {*sql.names(), *NON_DATA_DIR_QUERIES})

# Spark settings to use with each data directory fixture.
SETTINGS_BY_DATA_DIR = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_with_sql(
        name: str, data_dir: str, settings: dict[str, str]
    ) -> tuple[int, str]:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        return assert_matches_sql(
            result_df, data_dir, sql.build_statement(name)
        ), get_physical_plan(result_df)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(
            compare_with_sql,
            name,
            request.getfixturevalue(folder),
            SETTINGS_BY_DATA_DIR[folder],
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert rows(QUERIES[name](spark, empty_dir)) == []

"""Tests that every query matches its reference SQL and scans only the ledger columns it uses or returns."""

from __future__ import annotations

from itertools import filterfalse

import pytest

from tests.columns import copy_with_unused_columns_corrupted
from tests.compare import assert_equals_sql, sql_of
from tieout.plans.catalog import all_queries
from tieout.plans.seeding import unique_amount_match

pytestmark = pytest.mark.concurrent

WITH_SQL, WITHOUT_SQL = (
    list(filter_fn(sql_of, all_queries().values()))
    for filter_fn in (filter, filterfalse)
)


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_sql_on_supplied_tables(spark, data_dir, query):
    assert_equals_sql(query(spark, data_dir), data_dir, sql_of(query))


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_sql_on_edge_cases_and_prunes_unused_columns(
    spark, odd_dir, tmp_path, query
):
    assert_equals_sql(
        query(
            spark, copy_with_unused_columns_corrupted(odd_dir, tmp_path, query.__name__)
        ),
        odd_dir,
        sql_of(query),
    )


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_without_sql_prunes_unused_columns(spark, odd_dir, tmp_path, query):
    assert query(
        spark, copy_with_unused_columns_corrupted(odd_dir, tmp_path, query.__name__)
    ).collect()

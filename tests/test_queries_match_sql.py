"""Check that each query with a DuckDB reference statement returns the same rows as that SQL."""

import pytest

from latewing.queries.catalog import all_queries, get_query_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}
QUERIES_REQUIRING_FULL_YEARS = (
    "year_split",
    "category_codes",
    "model_input",
    "feature_drift",
    "mean_predictions",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_small_tables(spark, small_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, small_dir),
        small_dir,
        get_query_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_skewed_and_dirty_tables(spark, damaged_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, damaged_dir),
        damaged_dir,
        get_query_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_SQL if name not in QUERIES_REQUIRING_FULL_YEARS],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, empty_dir),
        empty_dir,
        get_query_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_FULL_YEARS)
def test_train_test_split_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(ValueError, match="3 full years"):
        QUERIES_WITH_SQL[name](spark, empty_dir)

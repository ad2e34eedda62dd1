import pytest

from tests.comparison import assert_same_rows, run_sql
from wattloom.catalog import discover_queries
from wattloom.sqlfiles import has_sql, render_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, awkward_dir, name):
    expected = run_sql(render_sql(name), awkward_dir)
    assert expected.num_rows > 0, "an empty result would prove little"
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)

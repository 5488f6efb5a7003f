"""Every query that has a SQL statement of what it returns must give exactly those rows."""

import pytest

from callfold import jobs
from callfold.plans import expected_sql, expected_sql_names
from tests.rows import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql_names())
def test_query_matches_sql(spark, data_dir, duck_tables, name, folder):
    root = f"{data_dir}/{folder}"
    names, expected = duck_tables.rows(root, expected_sql(name))
    result = getattr(jobs, name)(spark, root)
    assert_same_rows(result, names, expected, f"{name} on {folder}")
